"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per inserted, updated or deleted key, with both versions as structs ``Old`` and ``New``.

    A struct is null if the key is absent on that side. Null keys match, and NaN equals NaN.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*keys).alias("_key"), struct(*new.columns).alias(alias))

    joined = to_keyed_struct(old, "Old").join(
        to_keyed_struct(new, "New"), "_key", "full"
    )
    return joined.filter("NOT Old <=> New").drop("_key")
