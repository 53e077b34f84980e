"""Resolve alternative spellings and former names of a street using the street codes in the closure feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from streetdues.operators.components import connected_components
from streetdues.operators.joins import lookup, salted_join
from streetdues.sources.scratch import materialize


def street_alias_groups(closures: DataFrame) -> DataFrame:
    """Return one row per street name with its alias group: the names transitively linked by shared codes.

    A group is identified by its lowest code, and its ``MainName`` is its most frequent name.
    Only names with multiple codes produce edges, so the graph is small relative to the data.
    """
    pair_counts = _count_mentions(closures)
    names = pair_counts.groupBy("StreetName").agg(
        F.sum("Mentions").alias("Mentions"), F.min("Code").alias("Node")
    )
    edges = lookup(pair_counts, names.drop("Mentions"), ["StreetName"]).filter(
        "Code != Node"
    )
    grouped_names = materialize(
        lookup(
            names, connected_components(edges, "Code", "Node"), ["Node"], "left"
        ).selectExpr("StreetName", "Mentions", "coalesce(Component, Node) AS GroupCode")
    )
    group_stats = grouped_names.groupBy("GroupCode").agg(
        count("*").alias("GroupNames"),
        _most_frequent("StreetName").alias("MainName"),
    )
    return salted_join(
        grouped_names, group_stats, ["GroupCode"], ["StreetName"]
    ).select("StreetName", "Mentions", "GroupCode", "GroupNames", "MainName")


def street_code_conflicts(closures: DataFrame) -> DataFrame:
    """Return the name and code pairs in which neither is the other's most frequent match.

    A former name still maps mostly to the street's code, and a secondary code still maps mostly to the
    street's name. If neither holds, the code is probably wrong and merges two streets into one
    alias group.
    """
    pair_counts = _count_mentions(closures)
    usual_codes = pair_counts.groupBy("StreetName").agg(
        _most_frequent("Code").alias("UsualCode")
    )
    usual_names = pair_counts.groupBy("Code").agg(
        _most_frequent("StreetName").alias("UsualName")
    )
    code_mismatches = lookup(pair_counts, usual_codes, ["StreetName"]).filter(
        "Code != UsualCode"
    )
    conflicts = lookup(code_mismatches, usual_names, ["Code"]).filter(
        "StreetName != UsualName"
    )
    return conflicts.select("StreetName", "Code", "Mentions", "UsualCode", "UsualName")


def _count_mentions(closures: DataFrame) -> DataFrame:
    mentions = closures.selectExpr(
        "stack(2, FromStreetName, FromStreetCode, ToStreetName, ToStreetCode) AS (StreetName, Code)"
    )
    return materialize(
        mentions.groupBy("StreetName", "Code").agg(count("*").alias("Mentions"))
    )


def _most_frequent(column: str) -> Column:
    """Aggregate to the value with the most ``Mentions``, breaking ties by the lowest value."""
    return min_by(column, struct(-col("Mentions"), column))
