"""Jobs that read a data directory and write the tables of the daily pipeline.

``target`` is the warehouse directory. If it is omitted, the stages of the daily job overwrite the
published tables (see ``Warehouse``), and all other jobs use private tables not registered in the catalog.
If the data directory is a warehouse, the silver and gold jobs read its stored tables, so a
scheduler can run each stage as a separate task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streetdues.operators.nested import explode_features, flatten_features
from streetdues.plans import (
    backfill,
    bronze,
    gold,
    incremental,
    merges,
    refresh,
    silver,
    tables,
)
from streetdues.plans.inputs import (
    load_closure_lines,
    load_documents,
    load_silver,
    store_silver,
)
from streetdues.policy import STANDARD, Policy
from streetdues.session import run_concurrently
from streetdues.sources.business_json import sent_members
from streetdues.sources.closure_csv import DOUBLED_QUOTES, read_closure_files
from streetdues.sources.export import export_csv, read_csv_export
from streetdues.sources.feeds import (
    BUSINESS_FILES,
    BUSINESS_PAGES,
    CLOSURE_FILES,
    RAW_CLOSURES,
    read_feeds,
)
from streetdues.sources.scratch import materialize, new_scratch_path
from streetdues.sources.warehouse import Table, Warehouse

# Date of the initial financial close for 2023. Data received on or after it is late-arriving.
DEFAULT_CUTOFF = date(2024, 1, 1)

PAYOUT_CHANGES = Table("gold", "payout_changes")


def bronze_closures(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace_prefix: str = "",
) -> DataFrame:
    """Ingest the closure CSV files as strings, rejecting files with an unexpected header."""
    warehouse = Warehouse(spark, target, namespace_prefix)
    raw_closures = bronze.land_closures(warehouse, CLOSURE_FILES.location(data_dir))
    tables.log_table_summary(warehouse, tables.BRONZE_CLOSURES)
    return raw_closures


def bronze_businesses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace_prefix: str = "",
) -> DataFrame:
    """Ingest each register response as one nested row, and return the flattened features."""
    documents = _ingest_businesses(Warehouse(spark, target, namespace_prefix), data_dir)
    return flatten_features(
        explode_features(documents, ["FileId"]), ["FileId", "Position"]
    )


def bronze_member_recovery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace_prefix: str = "",
) -> DataFrame:
    """Ingest the register responses, and recover every original JSON member from the bronze table."""
    return sent_members(
        _ingest_businesses(Warehouse(spark, target, namespace_prefix), data_dir)
    )


def silver_closures(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace_prefix: str = "",
) -> DataFrame:
    """Write the typed closures that have both streets, and report those that end before they start."""
    warehouse = Warehouse(spark, target, namespace_prefix)
    closures = silver.publish_closures(warehouse, load_closure_lines(spark, data_dir))
    silver.report_inverted_closures(warehouse)
    return closures


def silver_businesses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace_prefix: str = "",
) -> DataFrame:
    """Write the latest version of every business in the register."""
    warehouse = Warehouse(spark, target, namespace_prefix)
    businesses = silver.publish_businesses(warehouse, load_documents(spark, data_dir))
    tables.log_table_summary(warehouse, tables.SILVER_BUSINESSES)
    return businesses


def gold_business_compensation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
    namespace_prefix: str = "",
) -> DataFrame:
    """Write both silver tables and the per-business compensation derived from them."""
    warehouse = Warehouse(spark, target, namespace_prefix)
    return gold.publish_business_totals(
        warehouse, store_silver(warehouse, data_dir), policy
    )


def gold_street_compensation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
    namespace_prefix: str = "",
) -> DataFrame:
    """Write the compensation totals per street."""
    streets = gold.street_compensation(
        load_silver(spark, data_dir, policy.period), policy
    )
    warehouse = Warehouse(spark, target, namespace_prefix)
    return warehouse.overwrite_table(streets, tables.gold_streets(policy.period))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
    csv_options: Mapping[str, str] | None = None,
    namespace_prefix: str = "",
) -> DataFrame:
    """Rebuild all six tables from the landed files, and return the gold business table."""
    warehouse = Warehouse(spark, target, namespace_prefix)
    refresh.run_refresh(
        warehouse, *_file_locations(data_dir), policy, csv_options=csv_options
    )
    return warehouse.read_table(tables.gold_businesses(policy.period))


def csv_quoting_impact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
    csv_options: Mapping[str, str] = DOUBLED_QUOTES,
) -> DataFrame:
    """Refresh unpublished tables with ``csv_options``, and compare payouts with those from the default options."""
    trial_warehouse = Warehouse(spark, target, namespace_prefix=None)
    refresh.run_refresh(
        trial_warehouse, *_file_locations(data_dir), policy, csv_options=csv_options
    )
    default_rows = read_closure_files(spark, CLOSURE_FILES.location(data_dir)).rows
    default_silver = silver.read_silver(trial_warehouse)._replace(
        closures=silver.clean_closures(default_rows)
    )
    trial_payouts = trial_warehouse.read_table(tables.gold_businesses(policy.period))
    return refresh.beside_default(
        trial_payouts, gold.business_compensation(default_silver, policy)
    )


def daily_refresh_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
    cutoff: date = DEFAULT_CUTOFF,
    namespace_prefix: str = "",
) -> DataFrame:
    """Refresh as of ``cutoff`` and again with all data, then write the payout changes."""
    warehouse = Warehouse.private_unless_at(spark, target, namespace_prefix)
    on_time_feeds, _ = _split_feeds(spark, data_dir, cutoff)
    before, _ = refresh.refresh_from_feeds(warehouse, *on_time_feeds, policy)
    after, _ = refresh.refresh_from_feeds(
        warehouse, *read_feeds(spark, data_dir), policy
    )
    return warehouse.overwrite_table(
        refresh.payout_changes(before, after), PAYOUT_CHANGES
    )


def incremental_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
    cutoff: date = DEFAULT_CUTOFF,
    namespace_prefix: str = "",
) -> DataFrame:
    """Build the tables as of ``cutoff``, apply late-arriving data, and return the gold street table."""
    warehouse = Warehouse.private_unless_at(spark, target, namespace_prefix)
    on_time_feeds, late_feeds = _split_feeds(spark, data_dir, cutoff)
    refresh.refresh_from_feeds(warehouse, *on_time_feeds, policy, for_updates=True)
    incremental.apply_update(warehouse, *late_feeds, f"since-{cutoff}", policy)
    return warehouse.read_table(tables.gold_streets(policy.period))


def business_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    namespace_prefix: str = "",
) -> DataFrame:
    """Load the register as of ``cutoff`` and upsert later pages in quarterly batches."""
    warehouse = Warehouse.private_unless_at(spark, target, namespace_prefix)
    pages = BUSINESS_PAGES.read(spark, data_dir)
    for batch_id, batch_df in merges.iter_quarterly_batches(
        pages, BUSINESS_PAGES, cutoff
    ):
        merges.merge_business_pages(warehouse, batch_df, batch_id)
    return warehouse.read_table(merges.CURRENT_BUSINESSES)


def closure_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    namespace_prefix: str = "",
) -> DataFrame:
    """Load the closures as of ``cutoff`` and merge later corrections in quarterly batches."""
    warehouse = Warehouse.private_unless_at(spark, target, namespace_prefix)
    raw_closures = RAW_CLOSURES.read(spark, data_dir)
    for batch_id, batch_df in merges.iter_quarterly_batches(
        raw_closures, RAW_CLOSURES, cutoff
    ):
        merges.merge_closure_corrections(warehouse, batch_df, batch_id)
    return warehouse.read_table(merges.CURRENT_CLOSURES)


def yearly_compensation_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: Sequence[int] = (2022, 2023, 2024),
    rerun: Sequence[int] = (2023,),
    namespace_prefix: str = "",
) -> DataFrame:
    """Backfill compensation for ``years`` into a partitioned table, then overwrite the years in ``rerun``."""
    warehouse = Warehouse.private_unless_at(spark, target, namespace_prefix)
    inputs = gold.checkpoint_inputs(load_silver(spark, data_dir))
    backfill.backfill_years(warehouse, inputs, years)
    return backfill.backfill_years(warehouse, inputs, rerun)


def gold_csv_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Export both gold tables as CSV under ``target``, and return the rows read back from the exports."""
    export_dir = target or new_scratch_path(spark, "export")

    def round_trip(df: DataFrame, table: Table) -> DataFrame:
        export_csv(df, f"{export_dir}/{table.name}")
        return read_csv_export(spark, f"{export_dir}/{table.name}", df.schema)

    totals = materialize(
        gold.business_compensation(load_silver(spark, data_dir, policy.period), policy)
    )
    businesses, streets = run_concurrently(
        spark,
        partial(round_trip, totals, tables.gold_businesses(policy.period)),
        partial(
            round_trip,
            gold.aggregate_by_street(totals),
            tables.gold_streets(policy.period),
        ),
    )
    amount_cols = ["TotalCompensation", "CostPerArea"]
    business_rows = businesses.selectExpr(
        "'business' AS Export",
        "BusinessId",
        "StreetName",
        "Area",
        "CompensatedDays AS Days",
        *amount_cols,
    )
    street_rows = streets.selectExpr(
        "'street'",
        "NULL",
        "StreetName",
        "TotalBusinessArea",
        "CompensatedBusinessDays",
        *amount_cols,
    )
    return business_rows.union(street_rows)


def _ingest_businesses(warehouse: Warehouse, data_dir: str) -> DataFrame:
    documents = bronze.land_businesses(warehouse, BUSINESS_FILES.location(data_dir))
    tables.log_table_summary(warehouse, tables.BRONZE_BUSINESSES)
    return documents


def _split_feeds(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split both feeds into rows that arrived before ``cutoff`` and late-arriving rows."""
    on_time_filters = [
        feed.arrived_before(cutoff) for feed in (RAW_CLOSURES, BUSINESS_PAGES)
    ]
    feeds = list(zip(read_feeds(spark, data_dir), on_time_filters))
    return [df.filter(is_on_time) for df, is_on_time in feeds], [
        df.filter(~is_on_time) for df, is_on_time in feeds
    ]


def _file_locations(data_dir: str) -> tuple[str, str]:
    return CLOSURE_FILES.location(data_dir), BUSINESS_FILES.location(data_dir)
