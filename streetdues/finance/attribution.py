"""Attribution of compensation costs to the closures that caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    lit,
    map_from_entries,
    struct,
    when,
)

from streetdues.functions.money import sum_or_zero
from streetdues.operators.joins import salted_join
from streetdues.operators.nested import unpivot_endpoints
from streetdues.operators.ranking import top_n_per_key
from streetdues.plans import calendars
from streetdues.plans.gold import street_exposure
from streetdues.plans.silver import STREET_NAMES, SilverTables
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import materialize_all


def closure_cost_attribution(
    silver: SilverTables, policy: Policy = STANDARD
) -> DataFrame:
    """Return the cost attributed to each closure id and the amount that cancelling it would save."""
    attributed = _attribute_costs(
        calendars.select_payable_periods(silver.closures, policy),
        silver.businesses,
        policy,
    )
    return attributed.groupBy("StreetClosureId").agg(
        count("*").alias("Streets"),
        F.sum("Days").alias("StreetDays"),
        sum_or_zero("AttributedCost").alias("AttributedCost"),
        sum_or_zero("SoleCost").alias("SoleCost"),
    )


def closure_type_costs(silver: SilverTables, policy: Policy = STANDARD) -> DataFrame:
    """Aggregate the attributed cost of payable periods by the ``ClosureTypeName`` of their source rows.

    If several rows report the same period, the type whose name sorts first is used.
    """
    period_cols = [*calendars.PERIOD_KEY, *calendars.PERIOD_DATES]
    closures = calendars.closures_in_period(silver.closures, policy)
    periods = unpivot_endpoints(
        closures, ["*"], STREET_NAMES, "ClosedStreetName"
    ).select(*period_cols, "ClosureTypeName")
    sort_order = [*map(asc, calendars.PERIOD_DATES), asc_nulls_last("ClosureTypeName")]
    payable_periods = top_n_per_key(
        periods,
        period_cols if policy.all_periods else calendars.PERIOD_KEY,
        sort_order,
        1,
        "Choice",
    )
    return (
        _attribute_costs(payable_periods, silver.businesses, policy)
        .groupBy("ClosureTypeName")
        .agg(
            count_distinct(struct("StreetClosureId")).alias("Closures"),
            F.sum("Days").alias("StreetDays"),
            sum_or_zero("AttributedCost").alias("AttributedCost"),
        )
    )


def _attribute_costs(
    periods: DataFrame, businesses: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``Days``, ``AttributedCost`` and ``SoleCost`` (the cost of non-overlapping days) to each period.

    A street's daily cost is split evenly among the periods covering that day. Each street gets a map
    from date to a prefix sum of attributed days. A period's share is then the difference of two
    lookups, regardless of its length or how many other periods it overlaps.
    """
    periods, exposure = materialize_all(periods, street_exposure(businesses, policy))
    cumulative_maps = _build_cumulative_day_maps(periods).join(exposure, "StreetName")
    ranges = calendars.add_street_ranges(periods)
    return salted_join(
        ranges, cumulative_maps, ["StreetName"], ["StreetClosureId"], "left"
    ).selectExpr(
        "*",
        "Meter[FirstDate] AS Before",
        "Meter[date_add(LastDate, 1)] AS After",
        "(After.Shared - Before.Shared) * DailyCost AS AttributedCost",
        "nullif(After.Sole - Before.Sole, 0) * DailyCost AS SoleCost",
    )


def _build_cumulative_day_maps(periods: DataFrame) -> DataFrame:
    """Build a per-street map from each period boundary date to the cumulative day counts before it.

    ``Shared`` weights a day covered by n periods as 1/n, and ``Sole`` counts only days covered by
    exactly one. The map size is bounded by the number of days in the policy period plus one.
    """
    preceding_window = (
        Window.partitionBy("StreetName")
        .orderBy("From")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    length = datediff("Until", "From")
    depth = col("Depth")
    attributed_days = {
        "Shared": when(depth > 0, length / depth),
        "Sole": when(depth == 1, length),
    }
    cumulative_days = struct(
        *(
            coalesce(F.sum(days).over(preceding_window), lit(0)).alias(name)
            for name, days in attributed_days.items()
        )
    )
    return (
        calendars.closure_overlaps(periods)
        .withColumn("Reading", cumulative_days)
        .groupBy("StreetName")
        .agg(map_from_entries(collect_list(struct("From", "Reading"))).alias("Meter"))
    )
