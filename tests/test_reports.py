"""Tests for reports with no plain SQL reference, using hand-computed cases or brute-force calculations."""

from __future__ import annotations

import math
import random
from datetime import datetime, time, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit
from streetdues.plans.gold import paid_businesses
from streetdues.review.anomalies import PRIOR_WEIGHT
from streetdues.review.jobs import payout_anomaly_scores
from streetdues.review.payouts import draw_monetary_unit_sample
from streetdues.scenarios import hours
from streetdues.scenarios.budget import find_max_affordable_rates
from streetdues.scenarios.jobs import hours_prorated_compensation
from streetdues.sources.feeds import OPENING_HOURS
from tests.building import (
    make_closure,
    append_input_file,
    make_feature,
    frame,
    make_page,
    make_silver,
)
from tests.comparing import assert_rows, collect_rows


def test_parses_descriptions_and_night_flags_into_minute_intervals(spark):
    cases = {
        ("07:00-19:00", "1"): [(420, 1140)],
        ("9:10 - 16:31", None): [(550, 991)],
        ("22:00-05:00", "0"): [(1320, 300)],
        ("07:00-10:00, 16:00-24:00", "0"): [(420, 600), (960, 1440)],
        ("words " * 2_000 + "06:00-07:00", "0"): [(360, 420)],
        ("All day", "1"): [hours.ALL_DAY],
        ("כל היום", "כן"): [hours.ALL_DAY],
        ("nights, one lane open", "0"): [hours.NIGHT],
        ("weekdays until dusk", "0"): [hours.DAYLIGHT],
        ("for a fortnight, 25:00-26:00", "N"): [hours.ALL_DAY],
        (None, "Y"): [hours.NIGHT],
        (None, None): [hours.ALL_DAY],
    }
    input_df = frame(spark, "ClosureDescription string, NightClosureRaw string", cases)
    assert_rows(
        hours.parse_schedules(input_df).select(*input_df.columns, "Daily"),
        [(*case, list(span)) for case, spans in cases.items() for span in spans],
    )


def test_lost_trading_hours_match_brute_force_reference(spark):
    rng = random.Random(5)
    minute = timedelta(minutes=1)
    schedule_predicates = {
        "all day": lambda ts: True,
        "9:10-16:31": lambda ts: time(9, 10) <= ts.time() < time(16, 31),
        "19:00-02:00": lambda ts: not 2 <= ts.hour < 19,
        "weekdays until dusk": lambda ts: ts.weekday() not in (4, 5)
        and 6 <= ts.hour < 18,
    }
    closures, closed_minutes = [], set()
    for closure_id in range(30):
        street, schedule, duration = (
            rng.choice("ABC"),
            rng.choice(list(schedule_predicates)),
            rng.randint(1, 6_000),
        )
        start = datetime(2023, 3, 1) + rng.randrange(45_000) * minute
        bounds = (f"{ts:%d/%m/%Y %H:%M}" for ts in (start, start + duration * minute))
        closures.append(make_closure(closure_id, street, *bounds, shaot=schedule))
        timestamps = (start + n * minute for n in range(duration))
        closed_minutes |= {
            (street, ts) for ts in timestamps if schedule_predicates[schedule](ts)
        }
    # A later phase of the first closure is not compensated, so it adds no lost hours either.
    closures.append(
        {**closures[0], "tr_from": "01/09/2023 0:00", "tr_to": "09/09/2023 0:00"}
    )

    spans = [
        (day, *span)
        for day in (4, 5, 6)
        for span in [(0, 95), (1085, 1300), (1200 + day, 1440)]
    ]
    trading_minutes = {
        "bar": {
            day: {m for d, *span in spans if d == day for m in range(*span)}
            for day in range(1, 8)
        },
        None: dict.fromkeys(range(1, 8), range(*hours.DEFAULT_TRADING_WINDOW)),
    }
    premises = list(
        enumerate(
            (street, usage) for street in "ABC" for usage in ("bar", "unlisted", None)
        )
    )
    silver = make_silver(
        spark,
        closures,
        [make_feature(n, street, 10, shimush=usage) for n, (street, usage) in premises],
    )
    expected = []
    for business_id, (street, usage) in premises:
        minutes_by_weekday = trading_minutes.get(usage, trading_minutes[None])
        candidates = [
            (minutes_by_weekday[ts.isoweekday()], ts)
            for name, ts in closed_minutes
            if name == street
        ]
        day_fractions = [
            1 / len(minutes)
            for minutes, ts in candidates
            if 60 * ts.hour + ts.minute in minutes
        ]
        expected.append(
            (business_id, len(day_fractions) / 60, sum(day_fractions) * 1_000)
        )
    opening_hours = frame(
        spark, OPENING_HOURS.schema, [(n, "bar", *span) for n, span in enumerate(spans)]
    )
    actual_df = hours.prorated_compensation(silver, opening_hours)
    assert_rows(
        actual_df.select("BusinessId", "LostTradingHours", "ProratedCompensation"),
        expected,
    )


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = random.Random(2)

    def make_kiosk(business_id, area=12.0, version=1, street="Alder", owner="1"):
        return make_feature(
            business_id,
            street,
            area,
            version,
            shimush="kiosk",
            ms_mezahe_machzik_rashi=owner,
        )

    features = [
        *(
            make_kiosk(business_id, rng.uniform(8, 16))
            for business_id in range(100, 200)
        ),
        *(
            make_feature(n, "Alder", rng.uniform(800, 1_600), shimush="hotel")
            for n in range(200, 230)
        ),
        make_kiosk(1, area=900.0),
        *(
            make_kiosk(2, version=n, street=street)
            for n, street in enumerate(["Elm", "Fir", "Oak", "Alder"], 1)
        ),
        *(make_kiosk(3, version=n, owner=str(n)) for n in range(1, 5)),
        *(make_kiosk(4, area=0.1), make_kiosk(4, version=2)),
        *(
            make_kiosk(5, street="ALDER"),
            make_kiosk(5, version=2),
            make_kiosk(None, area=None),
        ),
    ]
    append_input_file(tmp_path, "business_pages", [make_page(features)])
    append_input_file(
        tmp_path, "raw_closures", [make_closure(1, "Alder", "01/03", None)]
    )
    scored_df = payout_anomaly_scores(spark, str(tmp_path))
    scores = collect_rows(scored_df, "AnomalyScore", "BusinessId", "MainSign", "Moves")
    top_scores = sorted(scores, key=lambda row: -row[0])[:4]
    assert len(scores) == 136
    main_signals = {row[1]: row[2] for row in top_scores}
    assert main_signals == {1: "area", 2: "moves", 3: "owner_changes", 4: "area_growth"}
    assert {row[1]: row[3] for row in scores if row[3]} == {2: 3}


def test_anomaly_scores_match_python_reference(spark, tmp_path):
    rng = random.Random(4)

    def make_random_version() -> tuple:
        area = rng.choice([None, 0.0, -3.0, *(rng.uniform(5, 90) for _ in range(12))])
        return (
            rng.choice(["Alder"] * 6 + ["Elm", "", None]),
            rng.choice(["1", "1", "2", None]),
            area,
        )

    histories = {
        business_id: [make_random_version() for _ in range(rng.randint(1, 5))]
        for business_id in range(250)
    }
    usages = {
        business_id: rng.choice(["shop", "kiosk", "", None] * 6 + ["hotel"])
        for business_id in histories
    }
    features = [
        make_feature(
            business_id,
            street,
            area,
            n,
            shimush=usages[business_id],
            ms_mezahe_machzik_rashi=owner,
        )
        for business_id, history in histories.items()
        for n, (street, owner, area) in enumerate(history, 1)
    ]
    append_input_file(tmp_path, "business_pages", [make_page(features * 2)])
    append_input_file(
        tmp_path, "raw_closures", [make_closure(1, "Alder", "01/03", None)]
    )

    paid_histories = {
        key: history for key, history in histories.items() if history[-1][0] == "Alder"
    }
    log_areas = {
        key: math.log(history[-1][2])
        for key, history in paid_histories.items()
        if (history[-1][2] or 0) > 0
    }

    def get_transitions(business_id: int, field: int) -> list[tuple]:
        return [
            (a[field], b[field])
            for a, b in pairwise(paid_histories[business_id])
            if a[field] and b[field]
        ]

    def score_changes(business_id: int, field: int) -> float:
        counts = {
            key: sum(a != b for a, b in get_transitions(key, field))
            for key in paid_histories
        }
        return counts[business_id] * math.log(1 + len(counts) / sum(counts.values()))

    def score_area(business_id: int) -> float:
        peers = sorted(
            value
            for key, value in log_areas.items()
            if usages[business_id] and usages[key] == usages[business_id]
        )
        groups = [(sorted(log_areas.values()), PRIOR_WEIGHT), (peers, len(peers))]
        q1, median, q3 = (
            sum(
                weight * values[math.ceil(quantile * len(values)) - 1]
                for values, weight in groups
                if weight
            )
            / (PRIOR_WEIGHT + len(peers))
            for quantile in (0.25, 0.5, 0.75)
        )
        return (
            abs(log_areas.get(business_id, median) - median)
            / ((q3 - q1) / 2)
            * math.log(2)
        )

    def score_business(business_id: int) -> float:
        growth = max(
            [1, *(b / a for a, b in get_transitions(business_id, 2) if a > 0 and b > 0)]
        )
        change_score = score_changes(business_id, 0) + score_changes(business_id, 1)
        return score_area(business_id) + math.log(growth) + change_score

    actual_df = payout_anomaly_scores(spark, str(tmp_path)).select(
        "BusinessId", "AnomalyScore"
    )
    assert_rows(
        actual_df,
        [(business_id, score_business(business_id)) for business_id in paid_histories],
    )


def test_rate_that_exactly_meets_budget_is_affordable(spark):
    features = [make_feature(n, "Alder", 0.07 * n) for n in range(1, 200)]
    paid_df = paid_businesses(
        make_silver(spark, [make_closure(1, "Alder", "01/03", "03/03")], features)
    )
    assert_rows(
        find_max_affordable_rates(paid_df).select("BudgetPercent", "Rate"),
        [(n, n) for n in (25, 50, 75, 90)],
    )


def test_monetary_unit_sample_counts_selection_points_per_payout(spark):
    totals = [(None, 4.5), (1, 9.4), (2, -7.0), (3, 0.5), (4, 25.0), (5, 0.4), (6, 4.0)]
    paid_df = frame(spark, "BusinessId long, TotalCompensation double", totals)
    sample_df = draw_monetary_unit_sample(
        paid_df.withColumn("StreetName", lit("A")), 10, 5
    )
    assert_rows(
        sample_df.drop("StreetName"), [(None, 5, 5, 1), (3, 1, 15, 1), (4, 25, 40, 2)]
    )
