"""Tests for warehouse tables: overwrites, merges, validation and recovery from failed writes."""

from __future__ import annotations

from functools import partial

import pytest

from streetdues.operators.joins import lookup
from streetdues.operators.sieve import build_bloom_filter, split_by_bloom_filter
from streetdues.sources import catalog
from streetdues.sources.catalog import SchemaMismatchError
from streetdues.sources.warehouse import MAX_FILES_PER_BUCKET, Table, Warehouse
from tests.building import frame
from tests.comparing import assert_rows

PLAIN_TABLE = Table("silver", "plain")
BUCKETED_TABLE = Table("silver", "keyed", bucket_by="id")
PARTITIONED_TABLE = Table("gold", "yearly", partition_by="Year")


@pytest.fixture
def rows(spark):
    return partial(frame, spark, "id int, name string")


def assert_table(warehouse: Warehouse, table: Table, expected: list[tuple]) -> None:
    """Assert that this warehouse, a reopened warehouse and the catalog all return the expected rows."""
    stored_df = warehouse.read_table(table)
    reopened = Warehouse(
        warehouse.spark, warehouse.root, file_format=warehouse.file_format
    )
    catalog_df = warehouse.spark.table(warehouse.catalog_name(table))
    assert sorted(catalog_df.columns) == sorted(stored_df.columns)
    for actual_df in (
        stored_df,
        reopened.read_table(table),
        catalog_df.select(*stored_df.columns),
    ):
        assert_rows(actual_df, expected)


def upsert(warehouse: Warehouse, rows, table: Table = BUCKETED_TABLE) -> None:
    warehouse.open_buckets(table, rows).upsert(rows)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_all_rows_and_preserves_earlier_snapshot(
    warehouse, rows, file_format
):
    warehouse.file_format = file_format
    snapshot_df = warehouse.overwrite_table(rows([(1, "a"), (2, "b")]), PLAIN_TABLE)
    assert_table(warehouse, PLAIN_TABLE, [(1, "a"), (2, "b")])
    warehouse.overwrite_table(
        snapshot_df.filter("id = 2").select("name", "id"), PLAIN_TABLE
    )
    assert_table(warehouse, PLAIN_TABLE, [(2, "b")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])


def test_schema_change_is_rejected_by_overwrite_but_allowed_by_replace(warehouse, rows):
    warehouse.overwrite_table(rows([(1, "a")]), PLAIN_TABLE)
    changed_df = rows([(2, "b")]).selectExpr("bigint(id) AS id", "true AS flag")
    with pytest.raises(
        SchemaMismatchError, match="id is int.*bigint.*name is string.*flag is absent"
    ):
        warehouse.overwrite_table(changed_df, PLAIN_TABLE)
    assert_table(warehouse, PLAIN_TABLE, [(1, "a")])
    warehouse.replace_table(changed_df, PLAIN_TABLE)
    assert_table(warehouse, PLAIN_TABLE, [(2, True)])


@pytest.mark.parametrize("write", [Warehouse.overwrite_table, upsert])
def test_failed_write_leaves_table_unchanged(spark, warehouse, rows, write):
    write(warehouse, rows([(1, "a")]), BUCKETED_TABLE)
    failing_df = spark.range(4).selectExpr(
        "int(id) AS id", "IF(id = 3, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(Exception, match="lost"):
        write(warehouse, failing_df, BUCKETED_TABLE)
    assert_table(warehouse, BUCKETED_TABLE, [(1, "a")])
    write(warehouse, rows([(1, "b")]), BUCKETED_TABLE)
    assert_table(warehouse, BUCKETED_TABLE, [(1, "b")])


def test_buckets_support_inserts_updates_and_deletes(warehouse, rows):
    batches = [
        [(1, "a"), (None, "b"), (9, None)],
        [(None, "c"), (2, "d")],
        [(1, None), (2, "e")],
        [(2, None), (None, None)],
        [(1, "f")],
    ]
    expected = {}
    for batch in batches:
        buckets = warehouse.open_buckets(BUCKETED_TABLE, rows(batch))
        buckets.replace(
            buckets.rows.exceptAll(buckets.matching(rows(batch))).union(
                rows(batch).dropna(subset="name")
            )
        )
        expected.update(batch)
        assert_table(
            warehouse, BUCKETED_TABLE, [row for row in expected.items() if row[1]]
        )


def test_upsert_reads_and_writes_only_affected_bucket(warehouse, rows):
    warehouse.replace_buckets(
        rows((n, "old") for n in range(320)), BUCKETED_TABLE, "load"
    )
    files_before = set(warehouse.read_table(BUCKETED_TABLE).inputFiles())
    update_df = rows([(7, "new")])
    buckets = warehouse.open_buckets(BUCKETED_TABLE, update_df)
    with pytest.raises(ValueError, match="not opened"):
        buckets.replace(rows((n, "stray") for n in range(9)))
    buckets.upsert(update_df)
    files_after = set(warehouse.read_table(BUCKETED_TABLE).inputFiles())
    assert (
        len(files_before) == len(files_after) == 16
        and len(files_after - files_before) == 1
    )
    assert set(buckets.rows.inputFiles()) == files_before - files_after
    assert_table(
        warehouse, BUCKETED_TABLE, [(n, "new" if n == 7 else "old") for n in range(320)]
    )

    replaced_dir, orphaned_dir = (
        folder.removeprefix("file:") for folder in warehouse.superseded_folders()
    )
    assert replaced_dir in buckets.rows.inputFiles()[0]
    assert not any(
        folder in path
        for folder in (f"{replaced_dir}/", orphaned_dir)
        for path in files_after
    )


def test_upsert_rebuckets_table_that_is_unbucketed_or_has_too_few_buckets(
    warehouse, rows
):
    warehouse.overwrite_table(rows((n, "x") for n in range(400)), BUCKETED_TABLE)
    for warehouse.buckets, expected_file_count in ((None, 16), (20, 20)):
        upsert(warehouse, rows([(400, "x")]))
        assert (
            len(warehouse.read_table(BUCKETED_TABLE).inputFiles())
            == expected_file_count
        )
    assert_table(warehouse, BUCKETED_TABLE, [(n, "x") for n in range(401)])


def test_upsert_limits_file_count_and_splits_skewed_bucket_without_aqe(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 4_000, 1, 8).selectExpr(
        "int(IF(id % 2 = 0, 0, id)) AS id", "string(id) AS name"
    )
    upsert(warehouse, skewed_df)
    assert len(warehouse.read_table(BUCKETED_TABLE).inputFiles()) < 2 * 16
    assert (
        len(
            warehouse.open_buckets(
                BUCKETED_TABLE, skewed_df.filter("id = 0")
            ).rows.inputFiles()
        )
        > 4
    )
    assert_rows(warehouse.read_table(BUCKETED_TABLE), skewed_df)


@pytest.mark.parametrize(("words", "most"), [(1, 2_001), (1_024, 210)])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_all_rows(
    rows, words, most
):
    stored_df = rows([(None, "x"), *((n % 1_000, "x") for n in range(2_000))])
    matching_df = stored_df.filter("id IS NULL OR id % 10 = 0")
    bloom_filter = build_bloom_filter(matching_df, "id", words)
    candidate_df, unmatched_df = split_by_bloom_filter(
        stored_df, "id", bloom_filter, words
    )
    assert bloom_filter.count() <= words and candidate_df.count() <= most
    assert_rows(matching_df.exceptAll(candidate_df), [])
    assert_rows(candidate_df.union(unmatched_df), stored_df)


def test_upserts_into_large_buckets_replace_matching_rows_and_limit_file_count(
    spark, warehouse, rows, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"})
    warehouse.buckets = 1
    initial_df = spark.range(3_000).selectExpr(
        "int(id) AS id", "sha2(string(id), 256) AS name"
    )
    upsert(warehouse, initial_df)
    expected = dict(initial_df.collect())
    file_counts = []
    for n in range(MAX_FILES_PER_BUCKET):
        batch = [(None, f"version {n}"), (n, "changed"), (-1 - n, "added")]
        upsert(warehouse, rows(batch))
        expected.update(batch)
        file_counts.append(len(warehouse.read_table(BUCKETED_TABLE).inputFiles()))
    assert file_counts[0] == 2 and max(file_counts) <= MAX_FILES_PER_BUCKET
    assert_table(warehouse, BUCKETED_TABLE, list(expected.items()))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_rows_deleted_by_merge_are_not_visible(warehouse, rows, settings, file_format):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    warehouse.file_format, warehouse.buckets = file_format, 1
    remaining_rows = [(None, "a"), (1, "b"), (1, "b"), (2, None)]
    upsert(warehouse, rows(remaining_rows))
    for deleted_id in (3, 1, None, 2):
        keys_df = rows([(deleted_id, None)])
        buckets = warehouse.open_buckets(BUCKETED_TABLE, keys_df)
        assert buckets.worth_sifting
        buckets.merge(
            keys_df,
            partial(
                lookup,
                table=keys_df.select("id"),
                keys=["id"],
                how="left_anti",
                null_safe=True,
            ),
        )
        remaining_rows = [row for row in remaining_rows if row[0] != deleted_id]
        assert_table(warehouse, BUCKETED_TABLE, remaining_rows)
        active_files = warehouse.read_table(BUCKETED_TABLE).inputFiles()
        superseded_dirs = [
            folder.removeprefix("file:") for folder in warehouse.superseded_folders()
        ]
        assert not any(
            f"{folder}/" in path for folder in superseded_dirs for path in active_files
        )


def test_append_batch_is_idempotent(warehouse, rows):
    for batch_id, name in [(1, "a"), (2, "b"), (2, "again"), (1, "again")]:
        warehouse.append_batch(rows([(batch_id, name)]), PLAIN_TABLE, batch_id)
    assert_table(warehouse, PLAIN_TABLE, [(1, "a"), (2, "b")])
    assert not list(warehouse.superseded_folders())


def test_partition_overwrite_replaces_only_given_partitions_even_with_empty_input(
    spark, warehouse, rows
):
    warehouse.overwrite_parts(
        {year: rows([(year % 10, "old")]) for year in (2022, 2023, 2024)},
        PARTITIONED_TABLE,
    )
    untouched_files = {
        path
        for path in warehouse.read_table(PARTITIONED_TABLE).inputFiles()
        if "/2022/" in path
    }
    warehouse.overwrite_parts(
        {2023: rows([(7, "new")]), 2024: rows([])}, PARTITIONED_TABLE
    )
    assert_table(warehouse, PARTITIONED_TABLE, [(2022, 2, "old"), (2023, 7, "new")])
    assert untouched_files and untouched_files <= set(
        warehouse.read_table(PARTITIONED_TABLE).inputFiles()
    )
    assert (
        spark.sql(
            f"SHOW PARTITIONS {warehouse.catalog_name(PARTITIONED_TABLE)}"
        ).count()
        == 3
    )


@pytest.mark.parametrize("kind", ["MANAGED", "EXTERNAL"])
def test_existing_catalog_table_with_different_schema_is_not_overwritten(
    spark, warehouse, rows, tmp_path, kind
):
    table_name = warehouse.catalog_name(PLAIN_TABLE)
    catalog.ensure_namespace(spark, table_name.partition(".")[0])
    write_options = {"path": str(tmp_path / "theirs")} if kind == "EXTERNAL" else {}
    rows([(1, "theirs")]).drop("id").write.saveAsTable(table_name, **write_options)
    for writer in (warehouse, Warehouse(spark, None, warehouse.namespace_prefix)):
        with pytest.raises(SchemaMismatchError, match="id is absent in the table"):
            writer.overwrite_table(rows([(2, "ours")]), PLAIN_TABLE)
        assert not writer.exists(PLAIN_TABLE)
    assert_rows(spark.table(table_name), [("theirs",)])


def test_overwriting_managed_table_preserves_type_and_format(spark, warehouse, rows):
    warehouse.namespace_prefix = f"spark_catalog.{warehouse.namespace_prefix}"
    catalog.overwrite_table(
        rows([(1, "theirs")]), warehouse.catalog_name(PLAIN_TABLE), "orc"
    )
    warehouse.overwrite_table(rows([(2, "ours")]), PLAIN_TABLE)
    assert_table(warehouse, PLAIN_TABLE, [(2, "ours")])
    assert catalog.describe_table(spark, warehouse.catalog_name(PLAIN_TABLE))[1:3] == (
        "MANAGED",
        "orc",
    )


def test_run_without_root_does_not_relocate_published_table(spark, warehouse, rows):
    warehouse.overwrite_table(rows([(1, "published")]), PLAIN_TABLE)
    Warehouse.private_unless_at(
        spark, None, warehouse.namespace_prefix
    ).overwrite_table(rows([(2, "trial")]), PLAIN_TABLE)
    assert_table(warehouse, PLAIN_TABLE, [(1, "published")])
    Warehouse(spark, None, warehouse.namespace_prefix).overwrite_table(
        rows([(3, "next")]), PLAIN_TABLE
    )
    assert_table(warehouse, PLAIN_TABLE, [(3, "next")])


def test_missing_table_and_invalid_names_raise_errors(warehouse, rows):
    with pytest.raises(FileNotFoundError):
        warehouse.read_table(PLAIN_TABLE)
    with pytest.raises(ValueError, match="name of a part"):
        warehouse.overwrite_parts({"../elsewhere": rows([])}, PLAIN_TABLE)
    with pytest.raises(ValueError, match="needs a namespace"):
        catalog.replace_table(rows([]), "bare")
