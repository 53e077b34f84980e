"""Tests for the compensation rules, using a small dataset with hand-calculated results."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from streetdues.plans import calendars, gold
from streetdues.plans.ledger import build_daily_ledger, aggregate_by_business
from streetdues.plans.silver import (
    clean_businesses,
    clean_closures,
    find_inverted_closures,
    prefilter_by_year,
)
from streetdues.policy import STANDARD, Period, Policy
from streetdues.scenarios.policies import Scenario, cost_scenarios
from tests.building import (
    make_closure,
    make_feature,
    frame,
    make_pages_df,
    raw_closures,
    make_silver,
)
from tests.comparing import assert_rows, collect_rows

CLOSURES = [
    # Two closures that overlap on 3 March; the second has a space-padded name and runs overnight.
    make_closure(101, "Alder", "01/03 7:00", "03/03 18:00", to="Birch"),
    make_closure(102, " Alder ", "03/03 22:00", "04/03 5:00"),
    # Closures that cross each year boundary.
    make_closure(103, "Birch", "30/12/2022 8:00", "02/01 8:00", to="Cedar"),
    make_closure(104, "Cedar", "30/12 8:00", "05/01/2024 8:00", to="הדקל"),
    # Within the last day of the period; null end time; end before start.
    make_closure(105, "Alder", "31/12 9:00", "31/12 17:00", to="Birch"),
    make_closure(106, "Birch", "10/05", None, to="Elm"),
    make_closure(107, "Cedar", "12/06", "10/06"),
    # Missing street code; placeholder street name; blank street name.
    make_closure(108, "Alder", "01/07", "02/07", to="Birch", me_k_rechov="00"),
    make_closure(109, "Alder", "03/07", "04/07", to=" 0 "),
    make_closure(110, "  ", "05/07", "06/07", to="Birch"),
    # In another year; null start time; a second phase of closure 101.
    make_closure(111, "Alder", "01/06/2022 9:00", "02/06/2022 9:00", to="Birch"),
    make_closure(112, "Alder", None, "01/08", to="Birch"),
    make_closure(101, "Alder", "01/09", "02/09", to="Birch"),
]
BUSINESSES = [
    # Deduplication keeps the latest import; the highest OBJECTID only breaks ties.
    make_feature(1, " Alder ", 50, version=2, OBJECTID=1),
    make_feature(1, "Birch", 30, OBJECTID=2),
    make_feature(2, "Alder", 90, OBJECTID=3),
    make_feature(2, "Alder", 250, OBJECTID=4),
    make_feature(2, "Alder", 10, OBJECTID=5, date_import=None),
    make_feature(3, "Birch", 100),
    make_feature(4, "Birch", None),
    make_feature(5, "Cedar", 0),
    make_feature(6, "Cedar", -2),
    make_feature(None, "הדקל", 10, OBJECTID=10),
    make_feature(None, "הדקל", 20, OBJECTID=11),
    # Street name case mismatch; all fields null except IDs; blank name, which counts as non-null.
    make_feature(7, "alder", 40),
    make_feature(8, None, None, date_import=None),
    make_feature(9, " ", None, date_import=None),
]
GRAND_TOTALS = {
    STANDARD: 182_600,
    Policy(whole_last_day=True): 217_600,
    Policy(pay_unknown_area=False): 122_600,
    Policy(drop_inverted=True): 183_200,
    Policy(all_periods=True): 252_600,
    Policy(rate=10, cap=1_000): 18_260,
    Policy(Period(date(2023, 3, 2), date(2023, 3, 31))): 85_000,
    Policy(Period(date(2023, 3, 3), date(2023, 3, 2))): 0,
}


@pytest.fixture(scope="module")
def silver(spark):
    return make_silver(spark, CLOSURES, BUSINESSES)


def test_cleaning_keeps_usable_rows(silver):
    assert_rows(
        silver.closures.select("StreetClosureId"),
        [(n,) for n in (*range(101, 108), 111, 112, 101)],
    )
    assert_rows(
        silver.businesses.select("BusinessId"), [(n,) for n in (*range(1, 8), 9, None)]
    )
    assert_rows(
        find_inverted_closures(silver.closures).select("StreetClosureId"), [(107,)]
    )


def test_closed_days_per_street(silver):
    closed_days_df = calendars.build_street_calendars(silver.closures).select(
        "StreetName", "ClosedDays"
    )
    assert_rows(
        closed_days_df,
        [("Alder", 4), ("Birch", 6), ("Cedar", 7), ("Elm", 1), ("הדקל", 2)],
    )


def test_business_compensation(silver):
    expected = [
        (1, "Alder", 50, 4, 20_000, 400, 5_000),
        (2, "Alder", 250, 4, 40_000, 160, 10_000),
        (3, "Birch", 100, 6, 60_000, 600, 10_000),
        (4, "Birch", None, 6, 60_000, None, 10_000),
        (5, "Cedar", 0, 7, 0, None, 0),
        (6, "Cedar", -2, 7, -1_400, None, -200),
        (None, "הדקל", 20, 2, 4_000, 200, 2_000),
    ]
    assert_rows(gold.business_compensation(silver), expected)


def test_street_compensation_matches_business_rollup(silver):
    expected = [
        ("Alder", 2, 300, 8, 60_000, 200, 30_000),
        ("Birch", 2, 100, 12, 120_000, 1_200, 60_000),
        ("Cedar", 2, -2, 14, -1_400, None, -700),
        ("הדקל", 0, 20, 2, 4_000, 200, None),
    ]
    assert_rows(gold.street_compensation(silver), expected)
    assert_rows(gold.aggregate_by_street(gold.business_compensation(silver)), expected)


def test_ledger_has_one_row_per_business_and_date(silver):
    ledger = collect_rows(
        build_daily_ledger(silver), "BusinessId", "ClosureDate", "DailyCompensation"
    )
    assert len(ledger) == len({row[:2] for row in ledger}) == 36
    assert sum(row[2] for row in ledger) == GRAND_TOTALS[STANDARD]


def test_aggregation_deduplicates_days_across_ledgers(spark, silver):
    ledger_df = build_daily_ledger(silver)
    assert_rows(
        aggregate_by_business(ledger_df.union(ledger_df)),
        gold.business_compensation(silver),
    )

    appeal_dates = [
        date(2023, 3, 4),
        date(2023, 3, 5),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    appeals_df = frame(
        spark,
        ledger_df.schema.toDDL(),
        [(1, "Alder", 50.0, day, 5_000.0) for day in appeal_dates],
    )
    totals_df = aggregate_by_business(ledger_df.union(appeals_df))
    assert_rows(
        totals_df.filter("BusinessId = 1"), [(1, "Alder", 50, 6, 30_000, 600, 5_000)]
    )


def test_aggregation_keeps_max_amount_for_duplicate_day(spark, silver):
    entries = [
        (None, "Alder", area, date(2023, 3, day), 100 * area)
        for day, area in [(1, 50.0), (1, 60.0), (2, 50.0)]
    ]
    totals_df = aggregate_by_business(
        frame(spark, build_daily_ledger(silver).schema.toNullable().toDDL(), entries)
    )
    assert_rows(totals_df, [(None, "Alder", 60, 2, 11_000, 11_000 / 60, 5_500)])


def test_year_prefilter_keeps_all_eligible_closures(spark):
    invalid_times = [None, "99/99/2020 8:00", "99/99/2023 8:00"]
    times = [*invalid_times, *(f"15/06/{year} 8:00" for year in range(2021, 2027))]
    raw_df = raw_closures(
        spark,
        [make_closure(1, "Alder", start, end) for start in times for end in times],
    )
    for policy, count in [
        (STANDARD, 33),
        (Policy(Period(date(2023, 4, 1), date(2024, 9, 30))), 42),
    ]:
        filtered_df = prefilter_by_year(raw_df, policy.period)
        assert filtered_df.count() == count
        assert_rows(
            *(
                calendars.closures_in_period(clean_closures(df), policy)
                for df in (filtered_df, raw_df)
            )
        )


@pytest.mark.parametrize("policy", GRAND_TOTALS)
def test_total_compensation_per_policy(silver, policy):
    total = (
        gold.business_compensation(silver, policy)
        .agg(F.sum("TotalCompensation"))
        .first()[0]
    )
    assert (total or 0) == GRAND_TOTALS[policy]


def test_batched_scenarios_match_single_policy_totals(silver):
    scenarios = [
        Scenario(n, f"policy {n}", policy) for n, policy in enumerate(GRAND_TOTALS)
    ]
    costs_df = cost_scenarios(silver, scenarios, per_pass=5)
    assert_rows(
        costs_df.select("PolicyId", "TotalCompensation"),
        list(enumerate(GRAND_TOTALS.values())),
    )
    assert cost_scenarios(silver, []).dtypes == costs_df.dtypes


def test_rankings_break_ties_by_id_and_name(silver):
    businesses_df = gold.rank_businesses_by_compensation(
        gold.business_compensation(silver)
    )
    assert_rows(
        businesses_df.select("Position", "BusinessId"),
        list(enumerate([3, 4, 2, 1, None, 5, 6], 1)),
    )
    streets_df = gold.rank_streets_by_compensation(gold.street_compensation(silver))
    assert_rows(
        streets_df.select("Position", "StreetName", "RunningCompensation"),
        [
            (1, "Birch", 120_000),
            (2, "Alder", 180_000),
            (3, "הדקל", 184_000),
            (4, "Cedar", 182_600),
        ],
    )


def test_compensation_ignores_input_duplicates_and_order(spark, silver):
    duplicated_silver = make_silver(spark, CLOSURES[::-1] * 2, BUSINESSES[::-1] * 3)
    assert_rows(
        gold.business_compensation(duplicated_silver),
        gold.business_compensation(silver),
    )


def test_deduplication_is_deterministic_for_tied_versions(spark):
    tied = [make_feature(1, "Alder", area) for area in range(20)]
    assert_rows(
        clean_businesses(make_pages_df(spark, tied)),
        clean_businesses(make_pages_df(spark, tied[::-1])),
    )


def test_nan_area_is_treated_as_unknown(spark):
    silver = make_silver(spark, CLOSURES, [make_feature(1, "Elm", math.nan)])
    assert_rows(
        gold.business_compensation(silver),
        [(1, "Elm", math.nan, 1, 10_000, math.nan, 10_000)],
    )
    unpaid_df = gold.business_compensation(
        silver, replace(STANDARD, pay_unknown_area=False)
    )
    assert_rows(unpaid_df, [(1, "Elm", math.nan, 1, None, None, None)])


def test_ledger_is_independent_of_session_time_zone(spark, silver, settings):
    utc_rows = collect_rows(build_daily_ledger(silver))
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_rows(build_daily_ledger(make_silver(spark, CLOSURES, BUSINESSES)), utc_rows)
