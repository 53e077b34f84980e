"""Tests for reading landed files and writing exports. The malformed files are synthetic."""

from __future__ import annotations

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from streetdues.sources.export import export_csv, read_csv_export
from streetdues.sources.scratch import new_scratch_path, get_scratch_root
from tests.building import append_input_file, frame, make_archive_rows
from tests.comparing import collect_rows


def write_archive(data_dir: Path, feed, *bodies: str) -> str:
    append_input_file(data_dir, feed.name, make_archive_rows(bodies))
    return feed.location(str(data_dir))


def unpack_archive(spark, data_dir: str, feed, output_dir: Path) -> str:
    for name, body in collect_rows(feed.read(spark, data_dir), "file_name", "body"):
        (output_dir / name).write_bytes(body.encode())
    return str(output_dir)


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    names = [
        'say "no"',
        '"',
        "a,b",
        "\tpadded\xa0",
        " spaced ",
        "back\\",
        "#1",
        "הדקל",
        None,
    ]
    names += ["two\nlines", "cr\rlf\r\n"]
    numbers = [0.1 + 0.2, 1e-300, math.nan, math.inf, -math.inf, None]
    schema = "name string, number double"
    df = frame(
        spark,
        schema,
        [(name, number) for name in names for number in numbers if name or number],
    )
    export_csv(
        frame(spark, schema, [("earlier", float(n)) for n in range(99)]).repartition(5),
        str(tmp_path),
    )
    export_csv(df.repartition(3), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        export_csv(
            spark.range(1).selectExpr("string(raise_error('lost')) AS name"),
            str(tmp_path),
        )
    assert repr(collect_rows(read_csv_export(spark, str(tmp_path), schema))) == repr(
        collect_rows(df)
    )
    assert [part.read_bytes().split(b"\n")[0] for part in tmp_path.rglob("[!.]*")] == [
        b"name,number"
    ] * 5


def test_scratch_paths_are_unique_and_under_scratch_root(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path and first_path.startswith(get_scratch_root(spark))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
