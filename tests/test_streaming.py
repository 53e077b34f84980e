"""Micro-batch tests for the streaming jobs. Each step restarts the stream from its persisted state."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from streetdues.plans.gold import business_compensation
from streetdues.plans.incremental import periods_table, premises_table
from streetdues.plans.silver import clean_businesses
from streetdues.policy import Policy
from streetdues.streaming import announcements, payouts
from streetdues.streaming.runtime import await_streams
from tests.building import (
    make_closure,
    append_input_file,
    make_feature,
    make_page,
    make_pages_df,
    make_silver,
)
from tests.comparing import assert_rows
from tests.counting import count_rows_read
from tests.failing import FailingWarehouse


@pytest.fixture
def inbox(tmp_path):
    """Provide a helper that writes closure lines and business records as input files and returns the data directory."""

    def write_inputs(lines=(), features=()) -> str:
        append_input_file(tmp_path / "inbox", "raw_closures", lines)
        append_input_file(
            tmp_path / "inbox", "business_pages", [make_page(list(features))]
        )
        return str(tmp_path / "inbox")

    return write_inputs


def run_until_failure(start, warehouse, table, *args) -> None:
    """Run a stream until it hits an injected failure just before publishing ``table``."""
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        await_streams(
            start(FailingWarehouse(warehouse.spark, warehouse.root, table), *args)
        )


@pytest.mark.parametrize(
    "failing",
    [announcements.ANNOUNCED_DAYS, announcements.ANNOUNCED_CALENDARS],
    ids=lambda table: table.name,
)
def test_announces_each_day_exactly_once_after_crash(warehouse, inbox, failing):
    start = announcements.start_closed_street_days
    await_streams(start(warehouse, inbox([make_closure(1, "Alder", "02/03", "03/03")])))
    run_until_failure(
        start, warehouse, failing, inbox([make_closure(1, "Alder", "01/03", "04/03")])
    )
    await_streams(start(warehouse, inbox([make_closure(2, "Alder", "05/03", "03/03")])))
    expected = [("Alder", date(2023, 3, day)) for day in range(1, 6)]
    assert_rows(warehouse.read_table(announcements.ANNOUNCED_DAYS), expected)


@pytest.mark.parametrize(
    ("all_periods", "days"), [(False, [5, 5, 3]), (True, [5, 5, 6])]
)
def test_street_totals_are_correct_after_each_batch(
    spark, warehouse, inbox, all_periods, days
):
    businesses_df = clean_businesses(
        make_pages_df(
            spark, [make_feature(1, "Alder", 10), make_feature(2, "Birch", 10)]
        )
    )
    closure_lines = [
        make_closure(1, "Alder", "10/03", "14/03"),
        make_closure(2, "Alder", "11/03", "12/03"),
        make_closure(1, "Alder", "01/02", None),
    ]
    policy = Policy(all_periods=all_periods)
    for line, closed_days in zip(closure_lines, days):
        await_streams(
            payouts.start_street_compensation(
                warehouse, inbox([line]), businesses_df, policy=policy
            )
        )
        totals_df = warehouse.read_table(payouts.STREET_PAYOUTS).select(
            "StreetName", "TotalCompensation"
        )
        assert_rows(totals_df, [("Alder", closed_days * 1_000)])


def test_business_totals_update_when_either_source_has_new_data(warehouse, inbox):
    def run_and_assert_totals(data_dir: str, expected: list[tuple]) -> None:
        await_streams(payouts.start_business_compensation(warehouse, data_dir))
        totals_df = warehouse.read_table(payouts.BUSINESS_PAYOUTS)
        assert_rows(
            totals_df.select("BusinessId", "StreetName", "TotalCompensation"), expected
        )

    run_and_assert_totals(inbox(features=[make_feature(1, "Alder", 10)]), [])
    run_and_assert_totals(
        inbox([make_closure(1, "Alder", "01/03", "02/03", to="Birch")]),
        [(1, "Alder", 2_000)],
    )
    updated_features = [
        make_feature(None, "Birch", 20),
        make_feature(1, "Alder", 30, 2),
    ]
    run_and_assert_totals(
        inbox(features=updated_features), [(1, "Alder", 6_000), (None, "Birch", 4_000)]
    )
    data_dir = inbox(
        [make_closure(2, "Birch", "01/04", None)], [make_feature(1, "Open", 30, 3)]
    )
    run_until_failure(
        payouts.start_business_compensation,
        warehouse,
        payouts.BUSINESS_PAYOUTS,
        data_dir,
    )
    run_and_assert_totals(data_dir, [(None, "Birch", 6_000)])

    # A closure that adds no new days must not rewrite any business rows.
    files_before = warehouse.read_table(payouts.BUSINESS_PAYOUTS).inputFiles()
    run_and_assert_totals(
        inbox([make_closure(3, "Birch", "01/04", None)]), [(None, "Birch", 6_000)]
    )
    assert warehouse.read_table(payouts.BUSINESS_PAYOUTS).inputFiles() == files_before


def test_business_totals_first_batch_writes_one_file_per_bucket(
    warehouse, inbox, new_scratch
):
    lines = [make_closure(i, f"Street {i}", "01/03", None) for i in range(200)]
    features = [make_feature(i, f"Street {i}", 10) for i in range(200)]
    await_streams(
        payouts.start_business_compensation(warehouse, inbox(lines, features))
    )
    totals_table = payouts.BUSINESS_PAYOUTS
    for table in (
        totals_table,
        periods_table(totals_table),
        premises_table(totals_table),
    ):
        assert len(warehouse.read_table(table).inputFiles()) == 16
    totals_df = warehouse.read_table(totals_table).select(
        "BusinessId", "TotalCompensation"
    )
    assert_rows(totals_df, [(i, 1_000) for i in range(200)])
    assert not new_scratch()


def test_business_totals_batch_reads_periods_once_and_handles_nulls_and_duplicates(
    spark, warehouse, inbox, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    warehouse.buckets = 2
    initial_lines = [make_closure(None, "Street 1", "01/02", "03/02")]
    initial_features = [make_feature(i, f"Street {i}", 10) for i in range(10)]
    initial_features += [make_feature(None, "Street 1", 10), make_feature(10, None, 10)]
    await_streams(
        payouts.start_business_compensation(
            warehouse, inbox(initial_lines, initial_features)
        )
    )

    new_lines = [
        make_closure(i or None, f"Street {i % 10}", "01/03", None) for i in range(1_000)
    ] * 2
    new_features = [
        make_feature(i, f"Street {i % 10}", None, 2) for i in range(5, 15)
    ] * 2
    new_features += [
        make_feature(None, "Street 2", 20, 2),
        make_feature(1, None, 10, 2),
    ]
    data_dir = inbox(new_lines, new_features)
    rows_read = count_rows_read(
        spark,
        lambda: await_streams(payouts.start_business_compensation(warehouse, data_dir)),
    )

    full_silver = make_silver(
        spark, initial_lines + new_lines, initial_features + new_features
    )
    assert_rows(
        warehouse.read_table(payouts.BUSINESS_PAYOUTS),
        business_compensation(full_silver),
    )
    # Each closure line is read once from the source, then once as a period for each of its two streets.
    assert 3 * len(new_lines) <= rows_read < 4 * len(new_lines)


def test_street_totals_recover_from_crash_between_table_writes(spark, warehouse, inbox):
    businesses_df = clean_businesses(
        make_pages_df(spark, [make_feature(1, "Alder", 10)])
    )
    start = payouts.start_street_compensation
    data_dir = inbox([make_closure(1, "Alder", "10/03", "14/03")])
    run_until_failure(
        start, warehouse, periods_table(payouts.STREET_PAYOUTS), data_dir, businesses_df
    )
    await_streams(
        start(
            warehouse,
            inbox([make_closure(2, "Alder", "14/03", "15/03")]),
            businesses_df,
        )
    )
    assert_rows(
        warehouse.read_table(payouts.STREET_PAYOUTS).select("TotalCompensation"),
        [(6_000,)],
    )


def test_stream_rejects_restart_with_different_policy(warehouse, inbox):
    start = announcements.start_closed_street_days
    for same_rate in (100, 100.0):
        await_streams(start(warehouse, inbox(), policy=Policy(rate=same_rate)))
    with pytest.raises(ValueError, match="other payment rules"):
        start(warehouse, inbox(), policy=Policy(drop_inverted=True))
