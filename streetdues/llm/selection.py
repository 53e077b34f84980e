"""Filter documents by row identity, supporting arbitrary extra columns and null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from streetdues.operators.joins import lookup
from streetdues.operators.ranking import top_n_per_key

BROADCAST_ROWS = 200_000
BROADCAST_TEXT_BYTES = 16 << 20


def row_identity() -> Column:
    """Build a composite key that distinguishes documents even if their ids are null or duplicated.

    The key sorts by ``doc_id``, nulls last.
    """
    return struct(
        isnull("doc_id").alias("has_no_id"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def exclude_by_identity(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Drop documents whose ``row_identity`` is in ``identities``, a materialized single-column DataFrame."""
    return _join_on_identity(documents, identities, "left_anti").select("row.*")


def select_distinct_by_identity(
    documents: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return one document per ``row_identity`` in ``identities``, a materialized single-column DataFrame."""
    matched = _join_on_identity(documents, identities, "left_semi")
    return top_n_per_key(matched, ["identity"], [col("identity")], 1, "copy").select(
        "row.*"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the row count and total string bytes are within the broadcast limits."""
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    n_rows, text_bytes = df.agg(
        count("*"), zeroifnull(F.sum(sum(string_sizes, lit(0))))
    ).first()
    return n_rows <= BROADCAST_ROWS and text_bytes <= BROADCAST_TEXT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise leave it to be shuffled."""
    return broadcast(df) if is_broadcastable(df) else df


def _join_on_identity(
    documents: DataFrame, identities: DataFrame, how: str
) -> DataFrame:
    keyed_docs = documents.select(
        row_identity().alias("identity"), struct("*").alias("row")
    )
    return lookup(
        keyed_docs, broadcast_if_small(identities.toDF("identity")), ["identity"], how
    )
