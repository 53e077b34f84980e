"""Forecast each street's closed days, and their cost, for the rest of the period."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, zeroifnull

from streetdues.functions.daysets import DaySets
from streetdues.models.learning import ModelResult, evaluate, log_evaluation
from streetdues.plans.calendars import build_street_calendars
from streetdues.plans.gold import street_exposure
from streetdues.plans.silver import SilverTables
from streetdues.policy import STANDARD, Period, Policy
from streetdues.sources.scratch import materialize

LOOKBACK_DAYS = (1, 7, 30)

# Shrinks the learned correction towards zero, with roughly the weight of one extra street.
L2_PENALTY = 1.0

_NUM_FEATURES = 3 + len(LOOKBACK_DAYS)


def forecast_street_cost(
    silver: SilverTables, as_of_date: date, policy: Policy = STANDARD
) -> ModelResult:
    """Return forecast and actual closed days after ``as_of_date`` for each street with a closure by then.

    The forecast extrapolates each street's historical closure rate and adds a ridge regression correction.
    The regression is trained on a window shifted back in time, predicting the latest observed days from earlier
    ones, so no data after ``as_of_date`` leaks in. The baseline applies the mean historical rate to every street.
    """
    period = policy.period
    day_sets = DaySets(policy.period)
    history = Period(period.first_day, as_of_date)
    horizon = Period(as_of_date + timedelta(days=1), period.last_day)
    if not history.days or not horizon.days:
        raise ValueError(
            "the last known day must lie within the period, before its end"
        )

    streets = materialize(
        build_street_calendars(silver.closures, policy)
        .join(street_exposure(silver.businesses, policy), "StreetName", "left")
        .select(
            "StreetName",
            day_sets.count_between(
                "Calendar", history.first_day, history.last_day
            ).alias("PastDays"),
            day_sets.count_between(
                "Calendar", horizon.first_day, horizon.last_day
            ).alias("ActualDays"),
            zeroifnull("DailyCost").alias("DailyCost"),
            day_sets.between("Calendar", history.first_day, history.last_day).alias(
                "Known"
            ),
        )
    )
    features = _build_rate_features(streets, history, day_sets)
    training_window = Period(
        history.first_day, as_of_date - timedelta(days=horizon.days)
    )
    residual = expr("PastDays - SeenDays") - col("SeenDays") * horizon.days / max(
        training_window.days, 1
    )
    weights = _fit_ridge(
        _build_rate_features(streets, training_window, day_sets).withColumn(
            "Surplus", residual
        )
    )
    correction = sum(
        weight * col("Rates")[index] for index, weight in enumerate(weights)
    )
    predictions = features.withColumn(
        "prediction", col("PastDays") * horizon.days / history.days + correction
    )

    forecast = predictions.selectExpr(
        "StreetName",
        "PastDays",
        "ActualDays",
        "DailyCost",
        f"least(greatest(prediction, 0), {horizon.days}) AS ForecastDays",
        "ForecastDays * DailyCost AS ForecastCost",
    )
    baseline = (
        (features.agg(avg("PastDays")).first()[0] or 0) * horizon.days / history.days
    )
    labelled_estimates = forecast.selectExpr(
        "ForecastDays AS Estimate", "ActualDays AS Label"
    )
    evaluation = evaluate(labelled_estimates, baseline, squared=True)
    log_evaluation("closed days", evaluation)
    return ModelResult(forecast, evaluation)


def _fit_ridge(training: DataFrame) -> list[float]:
    """Return the ridge weights for ``Surplus`` on ``Rates``, aggregating the normal equations in Spark."""
    columns = [*(f"Rates[{index}]" for index in range(_NUM_FEATURES)), "Surplus"]
    products = (
        f"zeroifnull(sum({left} * {right}))"
        for left in columns[:-1]
        for right in columns
    )
    equations = np.reshape(training.selectExpr(*products).first(), (_NUM_FEATURES, -1))
    return np.linalg.solve(
        equations[:, :-1] + L2_PENALTY * np.eye(_NUM_FEATURES), equations[:, -1]
    ).tolist()


def _build_rate_features(
    streets: DataFrame, window: Period, day_sets: DaySets
) -> DataFrame:
    """Return the streets closed during ``window``, with ``Rates`` features computed from that window only.

    The features are an intercept, the closure rate, the rate of new closure runs and the recent closure rates.
    """
    window_days = max(window.days, 1)
    recent_rates = (
        day_sets.count_between(
            "Seen", window.last_day - timedelta(days=lookback - 1), window.last_day
        )
        / lookback
        for lookback in LOOKBACK_DAYS
    )
    rates = array(
        lit(1.0),
        day_sets.count("Seen") / window_days,
        day_sets.count_runs("Seen") / window_days,
        *recent_rates,
    )
    return (
        streets.withColumn(
            "Seen", day_sets.between("Known", window.first_day, window.last_day)
        )
        .withColumns({"SeenDays": day_sets.count("Seen"), "Rates": rates})
        .filter("SeenDays > 0")
    )
