"""Silver and gold stages that run as standalone tasks on catalog tables.

Each stage takes two- or three-part table names and reads the current contents of its inputs, regardless of
which job wrote them. It fails before writing if an input is missing, and creates missing namespaces.
Outputs are managed tables. Whether an overwrite is atomic depends on ``file_format``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from streetdues.plans import gold, silver
from streetdues.policy import STANDARD, Policy
from streetdues.sources import catalog

log = logging.getLogger(__name__)


def closure_stage(
    spark: SparkSession, source: str, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Clean the raw closures in ``source`` and overwrite ``target``, rejecting schema changes."""
    closures_df = silver.clean_closures(catalog.read_table(spark, source))
    stored_df = catalog.overwrite_table(closures_df, target, file_format)
    if inverted_count := silver.find_inverted_closures(stored_df).count():
        log.warning("%d closures in %s end before they start", inverted_count, target)
    return stored_df


def business_stage(
    spark: SparkSession, source: str, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Clean the register responses in ``source`` and replace the data and schema of ``target``."""
    return catalog.replace_table(
        silver.clean_businesses(catalog.read_table(spark, source)), target, file_format
    )


def gold_stage(
    spark: SparkSession,
    closures: str,
    businesses: str,
    business_target: str,
    street_target: str,
    file_format: str = "parquet",
    policy: Policy = STANDARD,
) -> tuple[DataFrame, DataFrame]:
    """Build both gold compensation tables from silver. If either has a schema mismatch, neither is written."""
    silver_tables = silver.SilverTables(
        catalog.read_table(spark, businesses), catalog.read_table(spark, closures)
    )
    compensation_df = gold.business_compensation(silver_tables, policy)
    if table_metadata := catalog.describe_table(spark, street_target):
        catalog.enforce_schema(
            gold.aggregate_by_street(compensation_df),
            table_metadata.columns,
            street_target,
        )
    stored_df = catalog.overwrite_table(compensation_df, business_target, file_format)
    return stored_df, catalog.overwrite_table(
        gold.aggregate_by_street(stored_df), street_target, file_format
    )
