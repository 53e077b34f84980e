"""Tests for WARC bundles: lossless round trips, random access and standard Zstandard decoder compatibility."""

from __future__ import annotations

import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col

from streetdues.llm.seekable import BundleReader, BundleWriter
from streetdues.llm.warc import read_archive, write_archive
from tests.building import frame
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def test_reading_record_decompresses_only_its_frame():
    rng = random.Random(1)
    sink = pa.BufferOutputStream()
    records = [rng.randbytes(rng.choice([1, 30, 70, 500])) for _ in range(60)]
    writer = BundleWriter(sink, frame_bytes=100)
    locations = [(*writer.add(record), len(record)) for record in records]
    writer.finish()
    content = bytearray(sink.getvalue())
    content[12] ^= 0xFF
    reader = BundleReader(pa.BufferReader(content))
    with pytest.raises(zstandard.ZstdError):
        reader.read(*locations[0])
    assert all(
        reader.read(*loc) == record
        for loc, record in zip(locations[::-1], records[::-1])
        if loc[0]
    )
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(content[:-1]))


def test_archive_round_trips_pages_and_deduplicates_payloads(spark, tmp_path):
    shared_html, small_html = "é" * 50, "x" * 99
    responses = [
        *((2, "http://a.example/", shared_html), (2, "http://a.example/", shared_html)),
        *((4, None, small_html), (5, "", small_html), (6, "u", None), (7, "u", "")),
        *(
            (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
            (None, "u", generate_text(1, 50_000)),
        ),
    ]
    revisits = [(3, "http://b.example/", shared_html), (None, "u", shared_html)]
    pages_df = with_conflicting_columns(
        frame(
            spark,
            PAGES_SCHEMA,
            [*revisits, *responses, (9, "a b\r\nWARC-Type: forged", "")],
        )
    )
    write_archive(
        pages_df, str(tmp_path), datetime(2024, 5, 6, tzinfo=UTC), frame_bytes=1_000
    )
    # Simulate an orphaned bundle left by a task attempt whose executor was lost.
    (tmp_path / "bundles" / "000000-lost.warc.zst").touch()

    records = collect_rows(read_archive(spark, str(tmp_path)))
    (original_id,) = {record[0] for record in records if record[2] == 2}
    expected = [
        ("response", page_id, url, None, (html or "").encode())
        for page_id, url, html in responses
    ]
    expected += [
        ("revisit", page_id, url, original_id, None) for page_id, url, _ in revisits
    ]
    expected += [("response", 9, "a%20b%0D%0AWARC-Type:%20forged", None, b"")]
    assert_rows([record[1:] for record in records], expected)
    assert_rows(
        read_archive(spark, str(tmp_path), col("page_id") == 4).select("payload"),
        [(small_html.encode(),)],
    )

    decoder = zstandard.ZstdDecompressor()
    bundles = (
        decoder.stream_reader(path.read_bytes(), read_across_frames=True)
        for path in tmp_path.rglob("*.zst")
    )
    assert sum(
        bundle.read().count(b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n")
        for bundle in bundles
    ) == len(expected)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
