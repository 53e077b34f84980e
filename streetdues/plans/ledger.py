"""Daily ledger: compensation at daily granularity, for auditing totals.

The ledger has up to a year's worth of rows per business, so the gold tables do not depend on it. It is
built only when day-level detail is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from streetdues.functions.daysets import DaySets
from streetdues.operators.intervals import explode_days
from streetdues.plans.gold import to_business_table, paid_businesses
from streetdues.plans.silver import SilverTables
from streetdues.policy import STANDARD, Policy
from streetdues.session import input_bytes, num_partitions_for_size


def explode_closure_days(paid_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Explode each business into one row per ``ClosureDate`` in its street's ``Calendar`` column.

    Calendar days are unique, so no deduplication is needed. Businesses are repartitioned by ID
    before the explode to avoid skew, spreading a busy street's rows across all tasks.
    """
    day_sets = DaySets(policy.period)
    repartitioned = paid_df.repartition(
        num_partitions_for_size(paid_df.sparkSession, input_bytes(paid_df)),
        "BusinessId",
    )
    exploded = explode_days(
        repartitioned,
        day_sets.earliest("Calendar"),
        day_sets.latest("Calendar"),
        "ClosureDate",
    )
    return exploded.filter(day_sets.contains("Calendar", "ClosureDate"))


def build_daily_ledger(silver: SilverTables, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per business and compensated day, with its daily amount."""
    daily_rows = explode_closure_days(paid_businesses(silver, policy), policy)
    return daily_rows.select(
        "BusinessId", "StreetName", "Area", "ClosureDate", "DailyCompensation"
    )


def deduplicate_business_days(
    ledger: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Deduplicate a ledger on ``BusinessId`` and ``ClosureDate``, keeping the highest amount.

    This enforces one payment per day in ledgers combined from several sources, such as a pipeline
    run and days granted on appeal. Ties are broken by area, then street name, both descending.
    Days outside the policy period are dropped.
    """
    period = policy.period
    return (
        ledger.filter(col("ClosureDate").between(period.first_day, period.last_day))
        .groupBy("BusinessId", "ClosureDate")
        .agg(F.max(struct("DailyCompensation", "Area", "StreetName")).alias("Highest"))
        .select("BusinessId", "ClosureDate", "Highest.*")
    )


def aggregate_by_business(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Aggregate a ledger by business and street, taking the maximum area. Duplicate days are paid once."""
    totals = (
        deduplicate_business_days(ledger, policy)
        .groupBy("BusinessId", "StreetName")
        .agg(
            F.max("Area").alias("Area"),
            count("*").alias("CompensatedDays"),
            F.sum("DailyCompensation").alias("TotalCompensation"),
        )
    )
    return to_business_table(totals)
