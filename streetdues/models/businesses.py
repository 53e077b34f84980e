"""Models that predict a business's floor area and whether it needs a licence."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, isnotnull, log, lower, when, year

from streetdues.functions.money import daily_amount, is_positive_finite
from streetdues.functions.utc import start_of_day
from streetdues.models.learning import ModelResult, Target, learn, build_feature_tokens
from streetdues.policy import STANDARD, Policy

LOG_AREA = Target("business area", is_flag=False, prior=math.log(50))
LICENSE_FLAG = Target("licence flag", is_flag=True, prior=0.5)


def build_area_examples(businesses: DataFrame, cutoff: date) -> DataFrame:
    """Build examples labelled with each business's log area. No feature depends on the area."""
    features = build_feature_tokens(
        use=lower("Usage"),
        licence="RequiresLicense",
        founded=floor(year("EstablishmentDate") / 20),
    )
    return _build_examples(businesses, "Area", features, _log_area(), cutoff)


def build_license_examples(businesses: DataFrame, cutoff: date) -> DataFrame:
    """Build examples labelled with the licence flag where it is 0 or 1. No feature depends on the flag."""
    flag = col("RequiresLicense")
    features = build_feature_tokens(use=lower("Usage"), size=floor(_log_area()))
    label = when(flag.isin(0, 1), flag.cast("double"))
    return _build_examples(businesses, "RequiresLicense", features, label, cutoff)


def estimate_areas(
    businesses: DataFrame,
    cutoff: date,
    model_path: str,
    policy: Policy = STANDARD,
    refit: bool = True,
) -> ModelResult:
    """Train on valid areas imported before ``cutoff``, and estimate area and daily amount for the rest."""
    estimates, evaluation = learn(
        build_area_examples(businesses, cutoff), LOG_AREA, model_path, refit
    )
    area = exp("Estimate")
    predictions = estimates.select(
        "BusinessId",
        "Area",
        area.alias("EstimatedArea"),
        daily_amount(area, policy).alias("EstimatedDailyAmount"),
    )
    return ModelResult(predictions, evaluation)


def estimate_license_flags(
    businesses: DataFrame, cutoff: date, model_path: str, refit: bool = True
) -> ModelResult:
    """Train on valid flags imported before ``cutoff``, and predict the licence probability for the rest."""
    examples = build_license_examples(businesses, cutoff)
    estimates, evaluation = learn(examples, LICENSE_FLAG, model_path, refit)
    predictions = estimates.selectExpr(
        "BusinessId", "RequiresLicense", "Estimate AS Probability"
    )
    return ModelResult(predictions, evaluation)


def _log_area() -> Column:
    return when(is_positive_finite(col("Area")), log("Area"))


def _build_examples(
    businesses: DataFrame,
    target_column: str,
    features: Column,
    label: Column,
    cutoff: date,
) -> DataFrame:
    is_before_cutoff = (col("ImportDate") < start_of_day(cutoff)).eqNullSafe(True)
    return businesses.select(
        "BusinessId",
        target_column,
        features.alias("Traits"),
        label.alias("Label"),
        (is_before_cutoff & isnotnull(label)).alias("Training"),
    )
