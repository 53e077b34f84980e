"""Tests for generic operators, using brute-force references. Low thresholds force the large-data code paths."""

from __future__ import annotations

import itertools
import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    date_add,
    date_sub,
    desc,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from streetdues.operators import cleaning, intervals, sketches
from streetdues.operators.changes import diff_rows
from streetdues.operators.components import connected_components
from streetdues.operators.history import build_change_history
from streetdues.operators.joins import lookup, salted_join
from streetdues.operators.proximity import find_neighbours_within
from streetdues.operators.ranking import (
    latest_per_key,
    add_row_numbers,
    add_running_totals,
)
from streetdues.operators.typos import join_on_single_edit
from tests.building import frame
from tests.comparing import assert_rows


@pytest.fixture
def chance():
    return random.Random(7)


def test_trimming_removes_only_spaces(spark):
    df = frame(spark, "text string, n int", [(" a ", 1), ("  ", 2), ("\ta\xa0", 3)])
    assert_rows(
        cleaning.trim_columns(df, ["text"]), [("a", 1), ("", 2), ("\ta\xa0", 3)]
    )
    assert_rows(cleaning.blank_to_null(df), [("a", 1), (None, 2), ("\ta\xa0", 3)])


def test_nan_and_empty_string_are_not_treated_as_null(spark):
    df = frame(
        spark,
        "a string, b double",
        [("", None), (None, math.nan), (None, None), ("x", 1.0)],
    )
    assert_rows(
        cleaning.drop_if_all_null(df, "ab"), [("", None), (None, math.nan), ("x", 1.0)]
    )
    assert_rows(cleaning.drop_if_any_null(df, "ab"), [("x", 1.0)])


def test_latest_row_ranks_nulls_lowest_and_groups_null_keys(spark):
    rows = [(1, None, 9), (1, 2, 1), (1, 2, None), (None, 1, 1), (None, 1, 2)]
    latest_df = latest_per_key(
        frame(spark, "key int, a int, b int", rows), ["key"], ["a", "b"]
    )
    assert_rows(latest_df, [(1, 2, 1), (None, 1, 2)])


def test_lookup_matches_null_keys_only_when_null_safe(spark):
    df = frame(spark, "key int, a int", [(1, 10), (None, 20), (3, 30)])
    lookup_df = frame(spark, "key int, b int", [(1, 11), (None, 21)])
    assert_rows(
        lookup(df, lookup_df, ["key"], "left"),
        [(1, 10, 11), (None, 20, None), (3, 30, None)],
    )
    assert_rows(
        lookup(df, lookup_df, ["key"], null_safe=True), [(1, 10, 11), (None, 20, 21)]
    )
    assert_rows(lookup(df, lookup_df, ["key"], "left_anti", null_safe=True), [(3, 30)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_even_with_wrong_skew_estimate(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN -5 ELSE int(id % 50) END AS key"
    df = spark.range(12_000).selectExpr(key_expr, "id")
    lookup_df = frame(
        spark, "key int, b int", [(1, 11), (1, 12), (7, 71), (None, 0), (99, 99)]
    )
    for key_sample_df in (None, spark.range(9_000).selectExpr("7 AS key")):
        assert_rows(
            salted_join(df, lookup_df, ["key"], ["id"], how, key_sample_df),
            df.join(lookup_df, "key", how),
        )


def test_diff_rows_detects_inserts_updates_and_deletes(spark):
    old_df = frame(
        spark,
        "key int, value double",
        [(None, 1.0), (1, math.nan), (2, 2.0), (3, None)],
    )
    new_df = frame(
        spark,
        "key int, value double",
        [(None, 5.0), (1, math.nan), (3, None), (4, 4.0)],
    )
    changes_df = diff_rows(old_df, new_df, ["key"]).select("Old.*", "New.*")
    assert_rows(
        changes_df, [(None, 1.0, None, 5.0), (2, 2.0, None, None), (None, None, 4, 4.0)]
    )


def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, settings, chance
):
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [(key, chance.choice([5, 5, 5, -3, 40, None])) for key in range(300)]
    totals = {"position": lit(1), "so_far": col("amount")}
    input_df = frame(spark, "key int, amount int", rows)
    order_by = [desc("amount"), asc("key")]
    result_df = add_running_totals(input_df, order_by, totals)

    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    running_sums = itertools.accumulate(amount or 0 for _, amount in sorted_rows)
    assert_rows(
        result_df,
        [
            (*row, n, total)
            for n, (row, total) in enumerate(zip(sorted_rows, running_sums), 1)
        ],
    )
    assert_rows(
        add_row_numbers(input_df, order_by, "position"),
        [(*row, n) for n, row in enumerate(sorted_rows, 1)],
    )


def test_overlaps_and_covered_days_match_brute_force(spark, chance):
    starts = [(chance.randrange(4), chance.randrange(-150, 150)) for _ in range(40)]
    spans = [
        (key, start, start + chance.choice([0, 1, 5, 70])) for key, start in starts
    ]
    epoch = date(1970, 1, 1)
    date_ranges = [
        (key, epoch + timedelta(first), epoch + timedelta(last))
        for key, first, last in spans
    ]
    ranges_df = frame(spark, "key int, first date, last date", date_ranges)
    depths = [
        (key, epoch + timedelta(day), depth)
        for key, day in itertools.product(range(4), range(-150, 250))
        if (depth := sum(k == key and first <= day <= last for k, first, last in spans))
    ]

    segments_df = intervals.compute_overlap_segments(
        ranges_df, ["key"], col("first"), date_add("last", 1)
    )
    days_df = intervals.explode_days(
        segments_df.filter("Depth > 0"), "From", date_sub("Until", 1), "day"
    )
    assert_rows(days_df.select("key", "day", "Depth"), depths)
    assert_rows(
        intervals.count_covered_days(
            ranges_df, ["key"], {"days": ("first", "last"), "back": ("last", "first")}
        ),
        [(key, *[sum(row[0] == key for row in depths)] * 2) for key in range(4)],
    )


def test_slices_cover_range_without_gaps_or_overlaps(spark):
    ranges_df = frame(
        spark, "key int, start long, stop long", [(1, -3, 21), (2, 10, 20), (3, 4, 5)]
    )
    slices_df = intervals.slice_ranges(
        ranges_df, ["key"], *map(timestamp_seconds, ("start", "stop")), 10
    )
    assert_rows(
        slices_df.select("key", "Slice", unix_seconds("Start"), unix_seconds("Stop")),
        [
            (1, -1, -3, 0),
            (1, 0, 0, 10),
            (1, 1, 10, 20),
            (1, 2, 20, 21),
            (2, 1, 10, 20),
            (3, 0, 4, 5),
        ],
    )


@pytest.mark.parametrize(
    "limits", [(0, 1), (0, 7), (5, 7), (0, 10_000), (10_000, 7)], ids=str
)
def test_change_history_is_independent_of_time_slicing(spark, chance, limits):
    versions = [
        (key, datetime.fromtimestamp(second, UTC).replace(tzinfo=None), state)
        for key, count in enumerate([1, 2, 9, 150])
        for second in sorted(chance.sample(range(-100, 200), count))
        for state in chance.choices([None, math.nan, 1.0], [1, 1, 6])
    ]
    expected = []
    for key, key_versions in itertools.groupby(versions, lambda version: version[0]):
        changes = [
            next(run)
            for _, run in itertools.groupby(
                key_versions, lambda version: repr(version[2])
            )
        ]
        ends = [time for _, time, _ in changes[1:]] + [None]
        numbered = enumerate(zip(changes, ends), 1)
        expected += [
            (key, n, state, time, end) for n, ((_, time, state), end) in numbered
        ]

    input_df = frame(spark, "key int, time timestamp, state double", versions)
    assert_rows(
        build_change_history(input_df, "key", "time", ["state"], *limits), expected
    )


@pytest.mark.parametrize("edges_per_task", [0, 40, 10_000])
def test_connected_components_on_paths_stars_self_loops_and_random_graphs(
    spark, chance, edges_per_task
):
    nodes = [f"{letter}{i}" for letter in "aZא🌳～" for i in range(24)]
    path = chance.sample(nodes, len(nodes))
    edges = [
        *((1, a, b) for a, b in itertools.pairwise(path)),
        *((2, nodes[50], node) for node in nodes[10:90]),
        *((3, chance.choice(nodes), chance.choice(nodes)) for _ in range(70)),
        *[(4, "alone", "alone")] * 2,
    ]
    labels = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    for _ in nodes:
        for graph, a, b in edges:
            labels[graph, a] = labels[graph, b] = min(
                labels[graph, a], labels[graph, b]
            )

    edges_df = frame(spark, "graph int, a string, b string", edges)
    result_df = connected_components(edges_df, "a", "b", ["graph"], edges_per_task)
    assert_rows(result_df, [(*node, label) for node, label in labels.items()])


@pytest.mark.parametrize("points_per_visit", [1, 32, 10_000])
def test_neighbours_match_brute_force(spark, chance, points_per_visit):
    def generate_points(
        count: int, centre: float, width: float
    ) -> list[tuple[float, float]]:
        return [
            tuple(centre + round(chance.uniform(-width, width), 1) for _ in "xy")
            for _ in range(count)
        ]

    boundary_points = [
        (1030.0, 1040.0),
        (970.0, 1040.0),
        (1050.0000004, 1000.0),
        (1000.0, 1050.000001),
    ]
    locations = [
        *generate_points(150, 0, 400),
        *generate_points(400, 128, 20),
        *[(60.0, 60.0)] * 80,
        *boundary_points,
        (1e300, 5.0),
    ]
    points = list(enumerate(chance.sample(locations, len(locations))))
    queries = {
        *generate_points(80, 0, 400),
        *generate_points(80, 128, 70),
        (60.0, 60.0),
        (1000.0, 1000.0),
        (1e300, 9.0),
    }
    expected = []
    for query in queries:
        distances = [
            (round(math.dist(query, location), 6), point_id)
            for point_id, location in points
        ]
        if neighbours := [pair for pair in distances if pair[0] <= 50]:
            expected.append((*query, len(neighbours), *reversed(min(neighbours))))

    result_df = find_neighbours_within(
        frame(spark, "X double, Y double", [*queries, *queries]),
        frame(
            spark,
            "Id int, X double, Y double",
            [(point_id, *location) for point_id, location in points],
        ),
        50,
        points_per_visit,
    )
    assert_rows(result_df, expected)


def test_fuzzy_join_returns_exactly_the_pairs_at_edit_distance_one(spark, chance):
    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    def generate_strings(*extra: str) -> set[str]:
        return {
            "".join(chance.choices("aA א🌳", k=chance.randrange(5))) for _ in range(90)
        } | set(extra)

    left = generate_strings("x" * 900 + "y")
    right = generate_strings("x" * 901, "x" * 900, "x" * 899)
    left_df = frame(spark, "a string", zip(left))
    right_df = frame(spark, "b string", zip(right))
    result_df = join_on_single_edit(left_df, "a", right_df, "b")
    assert_rows(
        result_df,
        [pair for pair in itertools.product(left, right) if is_one_edit_apart(*pair)],
    )


@pytest.mark.parametrize(("n_rows", "n_hot"), [(0, 0), (60_000, 0), (60_000, 20_000)])
def test_merged_sketches_report_heavy_hitter_only_when_present(
    spark, monkeypatch, n_rows, n_hot
):
    monkeypatch.setattr(sketches, "_TASKS_PER_LANE", 2)
    value = greatest("id", lit(n_hot - 1))
    top_values, total = sketches.approx_top_values(
        spark.range(n_rows, numPartitions=8), value, 100
    ).first()
    assert total == n_rows
    assert [tuple(row) for row in top_values] == [
        (n_hot - 1, pytest.approx(n_hot, abs=n_rows / 50))
    ] * bool(n_hot)
