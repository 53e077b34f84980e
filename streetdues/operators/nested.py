"""Flatten nested documents and unpivot paired columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, posexplode


def explode_features(documents: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``features`` into one row per ``feature``, with its 1-based ``Position``.

    Null elements produce a row; null or empty arrays produce none.
    """
    exploded = documents.select(
        *keep_cols, posexplode("features").alias("Position", "feature")
    )
    return exploded.withColumn("Position", col("Position") + 1)


def flatten_features(features: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten each ``feature`` into its attribute columns, followed by its geometry coordinates."""
    return features.selectExpr(
        *keep_cols,
        "feature.attributes.*",
        "feature.geometry.x AS geometry_x",
        "feature.geometry.y AS geometry_y",
    )


def unpivot_endpoints(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    endpoint_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Unpivot ``endpoint_cols`` into ``output_col``, producing one row per input row and endpoint."""
    return df.select(*keep_cols, explode(array(*endpoint_cols)).alias(output_col))
