"""Predict a closure's duration from the fields available when it is announced."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull, log, lower, when, xxhash64

from streetdues.functions import utc
from streetdues.models.learning import ModelResult, Target, learn, build_feature_tokens
from streetdues.plans.silver import END, START

LOG_HOURS = Target("closure duration", is_flag=False, prior=math.log(24))


def build_duration_examples(closures: DataFrame, cutoff: date) -> DataFrame:
    """Label deduplicated closures with their log duration in hours. No feature depends on the end time."""
    seconds = utc.seconds_between(START, END)
    hours = when(seconds > 0, seconds / utc.SECONDS_PER_HOUR)
    features = build_feature_tokens(
        type="ClosureTypeId",
        type_name=lower("ClosureTypeName"),
        extent="ClosureCode",
        night="NightClosureRaw",
        description=xxhash64("ClosureDescription"),
        start_hour=floor(utc.second_of_day(START) / utc.SECONDS_PER_HOUR),
    )
    is_before_cutoff = col(START) < utc.start_of_day(cutoff)
    return (
        closures.filter(isnotnull(START))
        .distinct()
        .select(
            "ObjectId",
            START,
            hours.alias("ActualHours"),
            features.alias("Traits"),
            log(hours).alias("Label"),
            (is_before_cutoff & isnotnull(hours)).alias("Training"),
        )
    )


def estimate_durations(
    closures: DataFrame, cutoff: date, model_path: str, refit: bool = True
) -> ModelResult:
    """Train on valid closures that start before ``cutoff``, and predict durations for the rest."""
    examples = build_duration_examples(closures, cutoff)
    estimates, evaluation = learn(examples, LOG_HOURS, model_path, refit)
    predictions = estimates.selectExpr(
        "ObjectId", START, "ActualHours", "exp(Estimate) AS EstimatedHours"
    )
    return ModelResult(predictions, evaluation)
