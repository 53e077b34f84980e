"""Tests for the daily job, incremental updates and merges, including reruns and failures."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from streetdues.plans import gold, jobs, merges
from streetdues.plans.incremental import apply_update
from streetdues.plans.ledger import build_daily_ledger
from streetdues.quality.accounting import (
    ReconciliationError,
    reconcile,
    assert_reconciled,
)
from streetdues.sources.warehouse import Warehouse
from tests.building import (
    make_closure,
    to_csv_text,
    append_input_file,
    make_feature,
    make_pages_df,
    raw_closures,
    make_silver,
)
from tests.comparing import assert_rows, collect_rows
from tests.counting import count_rows_read


@pytest.fixture
def landing(tmp_path):
    """Create landing directories for both feeds. Alder is closed for three days and has one business."""
    closures_dir = tmp_path / "closures"
    businesses_dir = tmp_path / "businesses"
    closures_dir.mkdir()
    businesses_dir.mkdir()
    (closures_dir / "a.csv").write_text(
        to_csv_text(make_closure(1, "Alder", "01/03", "03/03", k_sug="n/a"))
    )
    (closures_dir / "error.csv").write_text(
        "<html>\n" + to_csv_text(make_closure(2, "Alder", "01/04", None))
    )
    document = {
        "features": [make_feature(1, "Alder", 20), make_feature(2, "Birch", 30)]
    }
    (businesses_dir / "a.json").write_text(json.dumps(document, indent=2))
    return str(closures_dir), str(businesses_dir)


EARLY_BATCH = (
    [
        make_closure(n, street, "10/03", "14/03")
        for n, street in enumerate(["Alder", "Birch", "Cedar", "Elm"])
    ],
    [
        make_feature(1, "Alder", 10),
        make_feature(2, "Birch", 10),
        make_feature(None, "Cedar", 10),
        make_feature(4, "Elm", 10, 5),
    ],
)
LATE_BATCH = (
    # An earlier, shorter period replaces Alder's, and Fir is closed for the first time.
    [make_closure(0, "Alder", "01/02", None), make_closure(9, "Fir", "01/02", None)],
    # One business moves to an open street, one moves to Fir, and one record is a stale version.
    [
        make_feature(2, "Open", 10, 2),
        make_feature(None, "Fir", 30, 2),
        make_feature(4, "Alder", 99, 2),
    ],
)


def test_business_merge_ignores_replayed_and_stale_records(spark, warehouse):
    batches = {
        "early": EARLY_BATCH[1],
        "late": LATE_BATCH[1],
        "late again": LATE_BATCH[1],
        "early again": EARLY_BATCH[1],
    }
    for batch_id, features in batches.items():
        merges.merge_business_pages(warehouse, make_pages_df(spark, features), batch_id)
    assert_rows(
        warehouse.read_table(merges.CURRENT_BUSINESSES).select(
            "BusinessId", "StreetName", "LastBatch"
        ),
        [
            (1, "Alder", "early"),
            (2, "Open", "late"),
            (None, "Fir", "late"),
            (4, "Elm", "early"),
        ],
    )


def test_corrections_merge_is_order_independent_and_idempotent(spark, warehouse):
    first_ts = datetime(2023, 3, 1)
    second_ts = datetime(2023, 4, 1)
    null_id_record = make_closure(2, "Elm", "01/03", None, ID=None)
    original = [
        make_closure(1, "Alder", "01/03", "09/03", landed_at=first_ts),
        null_id_record,
    ]
    corrected = [make_closure(1, "Alder", "01/03", "02/03", landed_at=second_ts)]
    for batch_id, records in [
        ("second", corrected),
        ("first", original),
        ("first", original),
    ]:
        merges.merge_closure_corrections(
            warehouse, raw_closures(spark, records), batch_id
        )
    current_df = warehouse.read_table(merges.CURRENT_CLOSURES)
    assert_rows(
        current_df.select(
            "ObjectId", "ClosureEndTimestamp", "LandedAt", "FirstLandedAt"
        ),
        [(1, datetime(2023, 3, 2, 9), second_ts, first_ts)],
    )
    assert_rows(
        warehouse.read_table(merges.CLOSURES_WITHOUT_ID).select("FromStreetName"),
        [("Elm",)],
    )


def test_corrections_merge_reaggregates_only_affected_keys(
    spark, warehouse, settings, monkeypatch
):
    first_ts = datetime(2023, 3, 1)
    second_ts = datetime(2023, 4, 1)
    original = [
        make_closure(n, "Alder", "01/03", None, ID=str(n), landed_at=first_ts)
        for n in range(1_000)
    ]
    corrected = [
        make_closure(n, "Birch", "01/03", None, ID=str(n), landed_at=second_ts)
        for n in range(950, 1_050)
    ]
    merges.merge_closure_corrections(warehouse, raw_closures(spark, original), "first")
    input_counts = []
    current_closures = merges.current_closures

    def spy_current_closures(df):
        input_counts.append(df.count())
        return current_closures(df)

    monkeypatch.setattr(merges, "current_closures", spy_current_closures)
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    expected = [(n, "Alder", first_ts, first_ts) for n in range(950)]
    expected += [
        (n, "Birch", second_ts, first_ts if n < 1_000 else second_ts)
        for n in range(950, 1_050)
    ]
    for _ in range(2):
        merges.merge_closure_corrections(
            warehouse, raw_closures(spark, corrected), "second"
        )
        current_df = warehouse.read_table(merges.CURRENT_CLOSURES)
        assert_rows(
            current_df.select(
                "ObjectId", "FromStreetName", "LandedAt", "FirstLandedAt"
            ),
            expected,
        )
    assert input_counts == [150, 200]


def test_corrections_merge_scans_target_once_for_keys_and_once_in_full(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    warehouse.buckets = 1
    first_ts = datetime(2023, 3, 1)
    second_ts = datetime(2023, 4, 1)

    def merge_and_count_reads(
        batch_id: str, street: str, landed_at: datetime, ids: list[str | None]
    ) -> int:
        raw_df = raw_closures(
            spark,
            [
                make_closure(1, street, None, None, ID=key, landed_at=landed_at)
                for key in ids
            ],
        )
        return count_rows_read(
            spark, lambda: merges.merge_closure_corrections(warehouse, raw_df, batch_id)
        )

    assert (
        merge_and_count_reads(
            "first", "Alder", first_ts, [*map(str, range(1_000)), "7", None]
        )
        == 0
    )
    assert (
        1_000
        <= merge_and_count_reads(
            "second", "Birch", second_ts, ["7", "7", "1000", None, None]
        )
        < 2_100
    )
    merge_and_count_reads("empty", "Cedar", second_ts, [])

    expected = {n: (n, "Alder", first_ts, first_ts) for n in range(1_000)}
    expected |= {
        7: (7, "Birch", second_ts, first_ts),
        1_000: (1_000, "Birch", second_ts, second_ts),
    }
    current_df = spark.table(warehouse.catalog_name(merges.CURRENT_CLOSURES))
    assert_rows(
        current_df.select("ObjectId", "FromStreetName", "LandedAt", "FirstLandedAt"),
        list(expected.values()),
    )
    null_id_df = warehouse.read_table(merges.CLOSURES_WITHOUT_ID)
    assert_rows(
        null_id_df.select("FromStreetName"), [("Alder",), ("Birch",), ("Birch",)]
    )


def test_merge_rerun_after_new_files_matches_full_rebuild(spark, warehouse, tmp_path):
    def append_closures(day: int, *ids: str | None) -> None:
        records = [
            make_closure(
                day, "Alder", "01/03", None, ID=key, landed_at=datetime(2024, 2, day)
            )
            for key in ids
        ]
        append_input_file(tmp_path, "raw_closures", records)

    def run_merge(target: Warehouse) -> list[list[tuple]]:
        jobs.closure_corrections_merge(
            spark,
            str(tmp_path),
            target.root,
            namespace_prefix=warehouse.namespace_prefix,
        )
        return [
            collect_rows(target.read_table(table))
            for table in (merges.CURRENT_CLOSURES, merges.CLOSURES_WITHOUT_ID)
        ]

    append_closures(1, "1", None)
    run_merge(warehouse)
    append_closures(20, "1", "2", None)
    rerun_result = run_merge(warehouse)
    assert rerun_result == run_merge(Warehouse(spark, str(tmp_path / "fresh")))
    assert [[row[:2] for row in rows] for rows in rerun_result] == [
        [(1, 20), (2, 20)],
        [(None, 1), (None, 20)],
    ]


def test_reconciliation_fails_on_mismatched_or_missing_streets(spark):
    silver = make_silver(spark, *EARLY_BATCH)
    businesses = gold.business_compensation(silver)
    tampered_df = (
        gold.aggregate_by_street(businesses)
        .filter("StreetName != 'Alder'")
        .selectExpr(
            "StreetName",
            "CompensatedBusinessDays + int(StreetName = 'Birch') AS CompensatedBusinessDays",
            "TotalCompensation + IF(StreetName = 'Cedar', 0.02, 0.005) AS TotalCompensation",
        )
    )
    comparison = reconcile(build_daily_ledger(silver), businesses, tampered_df)
    assert_rows(comparison.filter("Balanced").select("StreetName"), [("Elm",)])
    with pytest.raises(ReconciliationError, match="3 streets.*Alder"):
        assert_reconciled(comparison)
