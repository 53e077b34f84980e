"""Anomaly scoring of paid businesses, used to prioritize fraud review.

Four signals are each expressed as a surprisal: the negative log probability of observing a value
at least that extreme. Surprisals of independent signals are additive, so a business's score is
their sum. A score of 7 corresponds to a probability of about 1 in 1,000.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from streetdues.functions.money import is_positive_finite
from streetdues.operators.joins import salted_join
from streetdues.sources.scratch import materialize

# Per-usage quartiles are shrunk towards the global quartiles, which count as this many observations.
PRIOR_WEIGHT = 2

# Floor on the spread, so areas within about 5% of the peer median are never treated as outliers.
_MIN_SPREAD = 0.05
_QUARTILE_ACCURACY = 10_000


def summarize_register_changes(history_df: DataFrame) -> DataFrame:
    """Compute ``Moves``, ``OwnerChanges`` and ``AreaGrowth`` for each business with multiple revisions.

    ``AreaGrowth`` is the largest ratio of a revision's area to the previous one. Transitions to or
    from a missing value do not count as changes.
    """
    previous_df = history_df.selectExpr(
        "BusinessId",
        "Revision + 1 AS Revision",
        "struct(StreetName, MainOwnerId, Area) AS Before",
    )

    def count_changes(column: str) -> Column:
        return count_if(
            expr(
                f"{column} != '' AND Before.{column} != '' AND {column} != Before.{column}"
            )
        )

    area = col("Area")
    previous_area = col("Before.Area")
    growth = when(
        is_positive_finite(area) & is_positive_finite(previous_area),
        area / previous_area,
    )
    return (
        history_df.filter("Revision > 1")
        .join(previous_df, ["BusinessId", "Revision"])
        .groupBy("BusinessId")
        .agg(
            count_changes("StreetName").alias("Moves"),
            count_changes("MainOwnerId").alias("OwnerChanges"),
            F.max(growth).alias("AreaGrowth"),
        )
    )


def compute_anomaly_scores(
    payouts_df: DataFrame, history_df: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return each payout with its signals, ``AnomalyScore`` and top contributing signal.

    ``AreaDeviation`` is the deviation of the log area from the median for the same usage type, in
    semi-interquartile ranges. Businesses with unknown usage fall back to the global quartiles. Each
    unit of deviation halves the probability, as does each doubling of the area between revisions. Moves
    and owner changes are modelled as geometric distributions, using the mean over all payouts.
    """
    log_area = when(is_positive_finite(col("Area")), log("Area"))
    signals_df = materialize(
        payouts_df.join(
            summarize_register_changes(materialize(history_df)), "BusinessId", "left"
        ).select(
            "BusinessId",
            "StreetName",
            "Usage",
            "Area",
            "TotalCompensation",
            log_area.alias("LogArea"),
            greatest("AreaGrowth", lit(1.0)).alias("AreaGrowth"),
            zeroifnull("Moves").alias("Moves"),
            zeroifnull("OwnerChanges").alias("OwnerChanges"),
        )
    )
    quartiles = percentile_approx("LogArea", [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    global_quartiles, mean_moves, mean_owner_changes = signals_df.agg(
        quartiles, avg("Moves"), avg("OwnerChanges")
    ).first()
    peer_stats_df = (
        signals_df.filter("Usage != ''")
        .groupBy("Usage")
        .agg(quartiles.alias("Quartiles"), count("LogArea").alias("Peers"))
    )
    peer_weight = col("Peers") / (col("Peers") + prior_weight)
    q1, median, q3 = (
        global_quartile
        + zeroifnull(peer_weight * (col("Quartiles")[index] - global_quartile))
        for index, global_quartile in enumerate(global_quartiles or [0.0] * 3)
    )
    deviation = (col("LogArea") - median) / greatest((q3 - q1) / 2, lit(_MIN_SPREAD))
    surprisals = {
        "area": zeroifnull(F.abs("AreaDeviation")) * math.log(2),
        "area_growth": log("AreaGrowth"),
        "moves": col("Moves") * _surprisal_per_event(mean_moves),
        "owner_changes": col("OwnerChanges") * _surprisal_per_event(mean_owner_changes),
    }
    top_signal = greatest(
        *(
            struct(value.alias("Surprise"), lit(signal).alias("Sign"))
            for signal, value in surprisals.items()
        )
    )
    return (
        salted_join(signals_df, peer_stats_df, ["Usage"], ["BusinessId"], "left")
        .withColumn("AreaDeviation", deviation)
        .select(
            *(name for name in signals_df.columns if name != "LogArea"),
            "AreaDeviation",
            sum(surprisals.values()).alias("AnomalyScore"),
            when(top_signal["Surprise"] > 0, top_signal["Sign"]).alias("MainSign"),
        )
    )


def _surprisal_per_event(mean: float | None) -> float:
    """Return the surprisal per event of a geometric count, where each has probability ``mean / (1 + mean)``."""
    return math.log1p(1 / mean) if mean else 0.0
