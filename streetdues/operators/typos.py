"""An exact edit-distance join for strings that differ by one inserted, deleted or substituted code point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from streetdues.operators.joins import lookup


def join_on_single_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Join two DataFrames of distinct, non-null strings where the Levenshtein distance is exactly one.

    Each string generates signatures by deleting one position at a time. Two strings share a signature
    only if they are within one edit, so the join avoids large candidate groups even when most strings
    share a prefix or suffix. Signatures carry a hash instead of the string, which keeps the shuffle
    size linear in string length. The final distance check removes false positives from hash collisions.

    Both inputs are read twice, so they should be stored or checkpointed.
    """
    pairs = (
        _deletion_signatures(left, left_col, "_left", "_right")
        .join(_deletion_signatures(right, right_col, "_right", "_left"), "_signature")
        .select("_left", "_right")
        .distinct()
    )
    pairs = lookup(pairs, left.withColumn("_left", xxhash64(left_col)), ["_left"])
    pairs = lookup(pairs, right.withColumn("_right", xxhash64(right_col)), ["_right"])
    return pairs.filter(levenshtein(left_col, right_col, 1) == 1).drop(
        "_left", "_right"
    )


def _deletion_signatures(
    df: DataFrame, text_col: str, side: str, other_side: str
) -> DataFrame:
    """Generate hashed signatures for matching strings one edit apart.

    For a substitution, both strings share the prefix and suffix around the edit. For an insertion or
    deletion, the longer string's prefix and suffix concatenate to form the shorter string.
    """
    pos = col("_at")
    prefix = F.left(text_col, pos - 1)
    suffix = substr(text_col, pos + 1)
    full_signature = array(xxhash64(lit(other_side), text_col))
    edit_signatures = array(
        xxhash64(pos, prefix, suffix), xxhash64(lit(side), concat(prefix, suffix))
    )
    return df.select(
        text_col, explode(sequence(lit(0), length(text_col))).alias("_at")
    ).select(
        xxhash64(text_col).alias(side),
        explode(when(pos == 0, full_signature).otherwise(edit_signatures)).alias(
            "_signature"
        ),
    )
