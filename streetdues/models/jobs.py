"""Entry points for the estimation jobs. Each runs on a data directory.

Models are saved at ``target``, or by default in a new directory under ``spark.checkpoint.dir``. A later
run with ``refit=False`` loads the model saved at ``target``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from streetdues.models import businesses, closures, forecast
from streetdues.plans.inputs import load_businesses, load_closures, load_silver
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import new_scratch_path

# Models are trained on data from before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 1, 1)

# Forecast horizon: the number of days in Q4.
FORECAST_DAYS = 92


def estimate_business_area(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = STANDARD,
    cutoff: date = TRAINING_CUTOFF,
    refit: bool = True,
) -> DataFrame:
    """Estimate floor areas, as a fairer basis than the cap for businesses whose area is unknown."""
    model_path = target or new_scratch_path(spark, "area-model")
    register = load_businesses(spark, data_dir)
    return businesses.estimate_areas(
        register, cutoff, model_path, policy, refit
    ).estimates


def estimate_license_flag(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    refit: bool = True,
) -> DataFrame:
    """Estimate the probability that a business needs a licence, to impute or validate its flag."""
    model_path = target or new_scratch_path(spark, "licence-model")
    register = load_businesses(spark, data_dir)
    return businesses.estimate_license_flags(
        register, cutoff, model_path, refit
    ).estimates


def estimate_closure_duration(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    refit: bool = True,
) -> DataFrame:
    """Estimate the duration in hours of new closures and those with a missing or invalid end time."""
    model_path = target or new_scratch_path(spark, "duration-model")
    return closures.estimate_durations(
        load_closures(spark, data_dir), cutoff, model_path, refit
    ).estimates


def forecast_street_cost(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Forecast each street's cost in the period's last quarter from the preceding days."""
    as_of_date = policy.period.last_day - timedelta(days=FORECAST_DAYS)
    silver = load_silver(spark, data_dir, policy.period)
    return forecast.forecast_street_cost(silver, as_of_date, policy).estimates
