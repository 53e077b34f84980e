"""Load job inputs from a data directory.

A data directory is either a set of feed tables, which are cleaned on the fly, or a warehouse, whose
stored tables are read directly. Only jobs that use arrival times or landed files require the feeds.

Pass ``catalog:`` followed by a namespace prefix instead of a directory to read the bronze and silver
tables from the catalog by their standard names, regardless of which process wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.plans import gold, silver, tables
from streetdues.policy import Period, Policy
from streetdues.sources import catalog
from streetdues.sources.feeds import BUSINESS_PAGES, RAW_CLOSURES, Feed, read_feeds
from streetdues.sources.folders import Folder
from streetdues.sources.warehouse import LAYERS, Table, Warehouse

CATALOG_PREFIX = "catalog:"


def contains_feed(spark: SparkSession, data_dir: str, feed: Feed) -> bool:
    """Return True if ``data_dir`` contains ``feed``, or False if it is a warehouse or the catalog."""
    if data_dir.startswith(CATALOG_PREFIX):
        return False
    if Folder(spark, feed.location(data_dir)).exists():
        return True
    if not any(map(Folder(spark, data_dir).exists, LAYERS)):
        raise FileNotFoundError(
            f"{feed.location(data_dir)} is missing, and {data_dir} is no warehouse"
        )
    return False


def load_closure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw closure rows, with every column as a string."""
    if contains_feed(spark, data_dir, RAW_CLOSURES):
        return RAW_CLOSURES.read(spark, data_dir)
    return _read_table(spark, data_dir, tables.BRONZE_CLOSURES)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw business register responses, each with its ``features`` array."""
    if contains_feed(spark, data_dir, BUSINESS_PAGES):
        return BUSINESS_PAGES.read(spark, data_dir)
    return _read_table(spark, data_dir, tables.BRONZE_BUSINESSES)


def load_closures(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load the cleaned closures. If ``period`` is given, those that cannot overlap it may be filtered out."""
    if not contains_feed(spark, data_dir, RAW_CLOSURES):
        return _read_table(spark, data_dir, tables.SILVER_CLOSURES)
    raw_closures = RAW_CLOSURES.read(spark, data_dir)
    return silver.clean_closures(
        silver.prefilter_by_year(raw_closures, period) if period else raw_closures
    )


def load_closure_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the two street codes and names of each cleaned closure."""
    if contains_feed(spark, data_dir, RAW_CLOSURES):
        return silver.clean_closure_streets(RAW_CLOSURES.read(spark, data_dir))
    return load_closures(spark, data_dir).select(*silver.REQUIRED_CLOSURE_COLUMNS)


def load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all versions of every business."""
    return silver.extract_business_versions(load_documents(spark, data_dir))


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each business."""
    if contains_feed(spark, data_dir, BUSINESS_PAGES):
        return silver.clean_businesses(BUSINESS_PAGES.read(spark, data_dir))
    return _read_table(spark, data_dir, tables.SILVER_BUSINESSES)


def load_silver(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> silver.SilverTables:
    """Load both silver tables; see ``load_closures`` for ``period``."""
    silver_tables = silver.SilverTables(
        load_businesses(spark, data_dir), load_closures(spark, data_dir, period)
    )
    if contains_feed(spark, data_dir, BUSINESS_PAGES):
        return silver_tables._replace(
            addresses=silver.extract_register_addresses(
                BUSINESS_PAGES.read(spark, data_dir)
            )
        )
    return silver_tables


def store_silver(warehouse: Warehouse, data_dir: str) -> silver.SilverTables:
    """Return both stored silver tables. Feed inputs are first cleaned and written to ``warehouse``."""
    if not contains_feed(warehouse.spark, data_dir, RAW_CLOSURES):
        return load_silver(warehouse.spark, data_dir)
    silver.publish_silver(warehouse, *read_feeds(warehouse.spark, data_dir))
    return silver.read_silver(warehouse)


def load_paid(spark: SparkSession, data_dir: str, policy: Policy) -> DataFrame:
    """Load the businesses paid under ``policy``, with compensation columns added."""
    return gold.paid_businesses(load_silver(spark, data_dir, policy.period), policy)


def load_paid_and_unpaid(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    """Load all businesses with a ``Paid`` flag and, where paid under ``policy``, their compensation."""
    return gold.paid_and_unpaid_businesses(
        load_silver(spark, data_dir, policy.period), policy
    )


def _read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    if data_dir.startswith(CATALOG_PREFIX):
        return catalog.read_table(
            spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}{table.layer}.{table.name}"
        )
    return Warehouse(spark, data_dir).read_table(table)
