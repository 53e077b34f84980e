"""Use a Bloom filter to separate rows that cannot match a set of keys, without shuffling them.

The filter is stored as a table of 64-bit words, and each key sets three bits in a single word.
It has at most ``n_words`` rows, so it can be broadcast regardless of the number of keys. More keys only
produce more false positives, which a downstream exact check must remove.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, equal_null, expr

BLOOM_FILTER_WORDS = 2**20

# Takes a DataFrame and its flag column name. Returns the flagged rows and either the rest or their location.
SplitFn = Callable[[DataFrame, str], tuple[DataFrame, Any]]


def build_bloom_filter(
    rows: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Build a Bloom filter over column ``key``. Null is treated as a regular value."""
    word_index, mask = _word_index_and_mask(key, n_words)
    return rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    rows: DataFrame,
    key: str,
    bloom_filter: DataFrame,
    n_words: int = BLOOM_FILTER_WORDS,
    split: SplitFn | None = None,
) -> tuple[DataFrame, Any]:
    """Split ``rows`` into possible matches and definite non-matches by testing ``key`` against the filter.

    ``n_words`` and the key type must match those used to build the filter. By default, each output
    scans all ``rows``. A custom ``split`` that writes them to separate locations needs only one scan.
    """
    word_index, mask = _word_index_and_mask(key, n_words)
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_contain = equal_null(col("_bits").bitwiseAND(mask), mask)
    return (split or _split_by_flag)(
        joined.select(*rows.columns, might_contain.alias("_passes")), "_passes"
    )


def _split_by_flag(rows: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    return rows.filter(col(flag)).drop(flag), rows.filter(~col(flag)).drop(flag)


def _word_index_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    # The extra constant decorrelates this hash from the one used for table bucketing.
    hash_sql = f"xxhash64(`{key}`, 1)"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return expr(f"pmod({hash_sql}, {n_words})"), expr(mask_sql)
