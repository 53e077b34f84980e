"""Tests for DaySets operations, using Python sets as the reference."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from streetdues.functions.daysets import DaySets
from streetdues.policy import Period
from tests.building import frame
from tests.comparing import assert_rows

PERIODS = [
    Period.year(2024),
    Period(date(2023, 5, 5), date(2023, 5, 5)),
    Period(date(1969, 11, 1), date(1969, 11, 1) + timedelta(days=127)),
]


def date_range(start: date, end: date) -> set[date]:
    return {start + timedelta(days=offset) for offset in range((end - start).days + 1)}


@pytest.mark.parametrize("period", PERIODS, ids=lambda period: period.label)
def test_operations_match_python_sets(spark, period):
    rng, day_sets = random.Random(3), DaySets(period)

    def random_date() -> date:
        offset = rng.choice(
            [0, 63, 64, 127, 128, period.days - 1, *rng.sample(range(400), 9)]
        )
        return period.first_day + timedelta(days=offset % period.days)

    ranges = [
        (key, *sorted([random_date(), random_date()]), random_date(), random_date())
        for key in range(60)
        for _ in range(rng.randint(1, 3))
    ]
    bounds = (
        period.first_day - timedelta(days=70),
        period.first_day + timedelta(days=64),
    )
    sets_df = (
        frame(spark, "key int, a date, b date, c date, d date", ranges)
        .groupBy("key")
        .agg(
            day_sets.union_of_ranges("a", "b").alias("one"),
            day_sets.union_of_ranges("c", "d").alias("two"),
        )
        .withColumns(
            {
                "only": day_sets.difference("one", "two"),
                "both": day_sets.either("one", "two"),
                "cut": day_sets.between("one", *bounds),
            }
        )
    )
    result_df = sets_df.select(
        "key",
        *map(day_sets.dates, ("one", "only", "both", "cut")),
        *(
            day_sets.count("both"),
            day_sets.count_between("two", *bounds),
            day_sets.count_runs("only"),
        ),
        *(day_sets.earliest("only"), day_sets.latest("only")),
    )

    def build_expected_row(key: int) -> tuple:
        left = set().union(*(date_range(a, b) for k, a, b, _, _ in ranges if k == key))
        right = set().union(*(date_range(c, d) for k, _, _, c, d in ranges if k == key))
        difference = left - right
        n_runs = sum(day - timedelta(days=1) not in difference for day in difference)
        return (
            key,
            *map(sorted, (left, difference, left | right, left & date_range(*bounds))),
            *(len(left | right), len(right & date_range(*bounds)), n_runs),
            *(min(difference, default=None), max(difference, default=None)),
        )

    assert_rows(result_df, [build_expected_row(key) for key in range(60)])
    all_dates = set().union(*(date_range(a, b) for _, a, b, _, _ in ranges))
    assert_rows(
        sets_df.agg(day_sets.union("one").alias("all")).select(day_sets.count("all")),
        [(len(all_dates),)],
    )
