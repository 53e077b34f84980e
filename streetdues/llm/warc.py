"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles, with payload deduplication.

An archive directory contains ``bundles/*.warc.zst`` and ``index``, a Parquet table that maps each record's
ID, page ID and URL to its bundle, frame, and offset and length within that frame. Fetching one record
only requires reading the bundle footer and one frame.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    md5,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from streetdues.llm import files
from streetdues.llm.arrays import split_by_size
from streetdues.llm.seekable import FRAME_BYTES, BundleReader, BundleWriter
from streetdues.llm.selection import broadcast_if_small
from streetdues.llm.tasks import MAX_SLICE_BYTES, Batches, map_batches, slice_batches
from streetdues.operators.joins import salted_join
from streetdues.session import num_partitions_for_size
from streetdues.sources.scratch import staged

MIN_DEDUP_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages_df: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
) -> None:
    """Write one WARC record per input row (integer ``page_id``, ``url``, ``html``) to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_dedup_bytes`` are
    deduplicated: the page with the smallest ID (nulls last) becomes a response record, and the others
    become revisit records that refer to it. Rows tied on the smallest ID are all responses, and duplicate
    rows produce identical records.

    Whitespace and control characters in URLs are percent-encoded, and the URI header is omitted for null
    URLs. Records are timestamped with ``captured_at``, which defaults to now. A record larger than
    ``frame_bytes`` gets its own frame. Other columns are ignored. Empty input produces an empty index.
    """
    location = files.qualify_path(pages_df.sparkSession, location)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages_df.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))
    df = df.withColumn("name", md5(to_json(struct("page_id", "url", "digest"))))

    def write_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches, "payload")
        if (first_slice := next(slices, None)) is None:
            return
        bundle = f"bundles/{files.make_attempt_filename('.warc.zst')}"
        with files.create(location, bundle) as sink:
            writer = BundleWriter(sink, frame_bytes)
            for batch in chain([first_slice], slices):
                index_rows = []
                for page in batch.to_pylist():
                    record = _format_record(date, **page)
                    position = (bundle, *writer.add(record), len(record))
                    index_rows.append(
                        (
                            _format_record_id(page["name"]),
                            page["page_id"],
                            page["url"],
                            *position,
                        )
                    )
                yield pa.record_batch(list(zip(*index_rows)), _INDEX_SCHEMA)
            writer.finish()

    dedup_candidates_df = df.where(F.length("payload") >= min_dedup_bytes).select(
        "page_id", "name", "digest"
    )
    with staged(dedup_candidates_df) as digests_df, staged(
        _find_revisits(digests_df)
    ) as revisits_df:
        records_df = df.join(broadcast_if_small(revisits_df), "name", "left")
        map_batches(
            records_df, write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{location}/index")


def read_archive(
    spark: SparkSession, location: str, predicate: Column | None = None
) -> DataFrame:
    """Read WARC records from an archive, optionally filtering the index with ``predicate``.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (the original record's ID,
    for revisits) and ``payload`` (null for revisits). A corrupt frame fails the job.
    """
    location = files.qualify_path(spark, location)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for bundle, group in groupby(
                zip(*batch.to_pydict().values()), key=itemgetter(0)
            ):
                yield from _read_records(
                    location, bundle, [position[1:] for position in group]
                )

    index_df = spark.read.parquet(f"{location}/index")
    positions_df = (
        index_df if predicate is None else index_df.where(predicate)
    ).select("bundle", "frame", "offset", "length")
    # Index rows are small but expensive to process, so set the partition count to stop Spark from coalescing.
    n_partitions = num_partitions_for_size(
        spark, positions_df.agg(F.sum("length")).first()[0]
    )
    partitioned_df = positions_df.repartition(
        n_partitions, "bundle", expr("frame div 4")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*positions_df.columns),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    """Map the ``name`` of each record with a duplicate payload to the name of its ``original`` record."""
    sort_key = struct(isnull("page_id"), "page_id", "name")
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_df = salted_join(digests_df, originals_df, ["digest"], ["name"]).where(
        "not page_id <=> first.page_id"
    )
    return duplicates_df.select("name", col("first.name").alias("original")).distinct()


def _format_record_id(name: str) -> str:
    return f"<{uuid.UUID(name, version=3).urn}>"


def _format_record(
    date: str,
    name: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: str | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block += _BLANK_LINE if original else _BLANK_LINE + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(name),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _format_record_id(original),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{field}: {value}" for field, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def _read_records(
    location: str, bundle: str, positions: list[tuple[int, int, int]]
) -> Iterator[pa.RecordBatch]:
    with files.open_for_seeking(location, bundle) as source:
        reader = BundleReader(source)
        for row_slice in split_by_size(
            [length for _, _, length in positions], MAX_SLICE_BYTES
        ):
            records = [
                _parse_record(reader.read(*position))
                for position in positions[row_slice]
            ]
            yield pa.record_batch(list(zip(*records)), _RECORD_SCHEMA)


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields.get("WARC-Target-URI"),
        fields.get("WARC-Refers-To"),
        payload if fields["WARC-Type"] == "response" else None,
    )
