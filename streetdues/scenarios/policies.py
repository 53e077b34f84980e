"""Compute and compare the costs of multiple compensation policies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    element_at,
    explode,
    expr,
    get,
    lit,
    when,
)

from streetdues.functions.money import daily_amount, sum_or_zero
from streetdues.operators.cleaning import drop_if_all_null
from streetdues.operators.intervals import clip_to_period, count_covered_days
from streetdues.operators.nested import unpivot_endpoints
from streetdues.plans import calendars
from streetdues.plans.silver import END, START, STREET_NAMES, SilverTables
from streetdues.policy import Period, Policy

POLICIES_PER_PASS = 32

_RESULT_SCHEMA = (
    "PolicyId bigint, PolicyName string, Businesses bigint, Streets bigint,"
    " CompensatedBusinessDays bigint, TotalCompensation double"
)


class Scenario(NamedTuple):
    id: int
    name: str
    policy: Policy


def read_scenarios(policies_df: DataFrame) -> Iterator[Scenario]:
    """Yield a scenario per policy row. Rows are read on the driver to build query plans, not joined as data."""
    for row in policies_df.toLocalIterator():
        policy = Policy(
            Period(row.first_day, row.last_day),
            rate=row.area_rate,
            cap=row.daily_cap,
            whole_last_day=row.whole_last_day,
            pay_unknown_area=row.pay_unknown_area,
            drop_inverted=row.drop_inverted,
            all_periods=row.all_periods,
        )
        yield Scenario(row.policy_id, row.policy_name, policy)


def cost_scenarios(
    silver: SilverTables,
    scenarios: Iterable[Scenario],
    per_pass: int = POLICIES_PER_PASS,
) -> DataFrame:
    """Return one row per scenario with its compensated businesses, streets, business days and total cost.

    Up to ``per_pass`` scenarios share the same scans and shuffles. Each adds a column instead of
    duplicating rows, and scenarios that differ only in pricing also share their closed-day counts.
    """
    empty_df = silver.closures.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)
    batch_dfs = (
        _cost_scenario_batch(silver, batch) for batch in batched(scenarios, per_pass)
    )
    return reduce(DataFrame.unionByName, batch_dfs, empty_df)


def _cost_scenario_batch(
    silver: SilverTables, scenarios: Sequence[Scenario]
) -> DataFrame:
    day_rules = [
        replace(s.policy, rate=0, cap=0, pay_unknown_area=True) for s in scenarios
    ]
    rule_columns = {rule: f"Rule{i}" for i, rule in enumerate(dict.fromkeys(day_rules))}
    street_costs_df = silver.businesses.groupBy("StreetName").agg(
        count("*").alias("Businesses"),
        array(*(F.sum(daily_amount(col("Area"), s.policy)) for s in scenarios)).alias(
            "Costs"
        ),
    )
    scenario_indices_by_rule = create_map(
        *(
            lit(value)
            for rule, name in rule_columns.items()
            for value in (
                name,
                [
                    i
                    for i, scenario_rule in enumerate(day_rules)
                    if scenario_rule == rule
                ],
            )
        )
    )
    paid_streets_df = (
        _count_closed_days_by_rule(silver.closures, rule_columns)
        .join(street_costs_df, "StreetName")
        .withColumn("Index", explode(element_at(scenario_indices_by_rule, col("Rule"))))
        .selectExpr("Index", "Businesses", "Days", "Costs[Index] AS Cost")
    )
    scenario_indices_df = silver.closures.sparkSession.range(
        len(scenarios), numPartitions=1
    ).selectExpr("int(id) AS Index")
    return (
        paid_streets_df.unionByName(scenario_indices_df, allowMissingColumns=True)
        .groupBy("Index")
        .agg(
            get(lit([s.id for s in scenarios]), "Index").cast("long").alias("PolicyId"),
            get(lit([s.name for s in scenarios]), "Index").alias("PolicyName"),
            sum_or_zero("Businesses").alias("Businesses"),
            count("Days").alias("Streets"),
            sum_or_zero(expr("Businesses * Days")).alias("CompensatedBusinessDays"),
            sum_or_zero(expr("Cost * Days")).alias("TotalCompensation"),
        )
        .drop("Index")
    )


def _count_closed_days_by_rule(
    closures_df: DataFrame, rule_columns: dict[Policy, str]
) -> DataFrame:
    """Count closed ``Days`` per ``StreetName`` and ``Rule``, where ``Rule`` holds the rule's column name."""

    def count_days_for_rules(all_periods: bool) -> DataFrame:
        packed_cols = {
            name: _packed_dates_for_rule(rule)
            for rule, name in rule_columns.items()
            if rule.all_periods == all_periods
        }
        eligible_df = drop_if_all_null(
            closures_df.withColumns(packed_cols), packed_cols
        )
        periods_df = unpivot_endpoints(
            eligible_df, ["StreetClosureId", *packed_cols], STREET_NAMES, "StreetName"
        )
        if not all_periods:
            earliest_aggs = (F.min(name).alias(name) for name in packed_cols)
            periods_df = periods_df.groupBy("StreetClosureId", "StreetName").agg(
                *earliest_aggs
            )
        range_cols = {name: (f"{name}Start", f"{name}End") for name in packed_cols}
        unpacked_cols = (
            date_col
            for name, bounds in range_cols.items()
            for date_col in calendars.unpack_dates(name, bounds)
        )
        counts_df = count_covered_days(
            periods_df.select("StreetName", *unpacked_cols), ["StreetName"], range_cols
        )
        return counts_df.unpivot(
            "StreetName", list(packed_cols), "Rule", "Days"
        ).filter("Days > 0")

    return reduce(
        DataFrame.unionByName,
        map(count_days_for_rules, sorted({rule.all_periods for rule in rule_columns})),
    )


def _packed_dates_for_rule(rule: Policy) -> Column:
    """Return a closure's packed dates clipped to the rule's period, or null if the closure is ineligible."""
    clipped_dates = clip_to_period(START, END, rule.period)
    return when(calendars.is_eligible(rule), calendars.pack_dates(*clipped_dates))
