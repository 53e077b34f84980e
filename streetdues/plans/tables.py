"""Table definitions for the daily pipeline."""

from __future__ import annotations

import logging

from streetdues.policy import Period
from streetdues.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

BRONZE_CLOSURES = Table("bronze", "street_bronze")
BRONZE_BUSINESSES = Table("bronze", "business_bronze")
REJECTED_CLOSURE_FILES = Table("bronze", "refused_closure_files")
REJECTED_BUSINESS_FILES = Table("bronze", "refused_business_files")

SILVER_CLOSURES = Table("silver", "street_closures_silver")
SILVER_BUSINESSES = Table("silver", "business_silver", bucket_by="BusinessId")
INVERTED_CLOSURES = Table("silver", "inverted_closures")


def gold_businesses(period: Period) -> Table:
    return Table(
        "gold", f"annual_business_compensation_{period.label}", bucket_by="StreetName"
    )


def gold_streets(period: Period) -> Table:
    return Table(
        "gold", f"annual_street_compensation_{period.label}", bucket_by="StreetName"
    )


def log_table_summary(warehouse: Warehouse, table: Table) -> int:
    """Log the row count and schema of a stored table, and return the count."""
    df = warehouse.read_table(table)
    row_count = df.count()
    log.info(
        "%s: %d rows of %s",
        warehouse.catalog_name(table),
        row_count,
        df.schema.simpleString(),
    )
    return row_count


def warn_if_not_empty(warehouse: Warehouse, table: Table, description: str) -> int:
    """Log a warning if a table of flagged records is not empty, and return its row count."""
    if row_count := warehouse.read_table(table).count():
        log.warning(
            "%d %s; see %s", row_count, description, warehouse.catalog_name(table)
        )
    return row_count
