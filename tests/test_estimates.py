"""Tests for sketches, clustering and models: error bounds, holdout accuracy and label leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, isnotnull, lit
from streetdues.geo.districts import assign_districts
from streetdues.models import businesses, closures, forecast
from streetdues.models.jobs import TRAINING_CUTOFF
from streetdues.models.learning import (
    Target,
    predict_with_saved_model,
    learn,
    build_feature_tokens,
)
from streetdues.plans.gold import paid_businesses
from streetdues.plans.inputs import load_silver
from streetdues.plans.silver import END, START, SilverTables
from streetdues.sources.scratch import materialize
from streetdues.streets.durations import find_frequent_streets
from tests.building import make_closure, make_feature, frame, make_silver
from tests.comparing import assert_rows, collect_rows

KNOWN_UNTIL = date(2023, 9, 30)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    silver = load_silver(spark, sample_dir)
    return SilverTables(silver.businesses.cache(), silver.closures.cache())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_column_arrays(df, *columns: str) -> np.ndarray:
    return np.array(collect_rows(df, *columns), dtype=float).T


def test_frequent_streets_meet_error_bounds_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    streets_df = spark.range(200_000, numPartitions=3).selectExpr(
        "CASE WHEN id < 2000 THEN 'just in' WHEN id < 3599 THEN 'just out'"
        " WHEN id >= 150000 THEN 'main' ELSE string(id) END AS FromStreetName",
        "string(-id) AS ToStreetName",
    )
    assert collect_rows(find_frequent_streets(streets_df)) == [
        ("just in", pytest.approx(2_000, abs=400), 400_000),
        ("main", pytest.approx(50_000, abs=400), 400_000),
    ]


def test_districts_are_independent_of_partitioning(sample, settings):
    paid_df = materialize(paid_businesses(sample))
    results = []
    for partitions in (4, 8, 200):
        settings({"spark.sql.shuffle.partitions": str(partitions)})
        results.append(
            collect_rows(assign_districts(paid_df.repartition(min(partitions, 11))))
        )
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("positions", [1, 3, 8, 9])
def test_district_count_matches_distinct_locations_up_to_limit(spark, positions):
    rows = [(n, 1.0 + min(n, positions - 1) ** 3, 5.0) for n in range(300)]
    locations_df = frame(
        spark, "BusinessId long, XCoordinate double, YCoordinate double", rows
    )
    districts_df = assign_districts(locations_df)
    assert_rows(
        districts_df.select("Cluster").distinct(), list(zip(range(min(positions, 8))))
    )


def test_outlier_is_assigned_its_own_district(spark):
    rows = [
        (n, 5e5 + n * 37 % 1_000 if n else 1e300, 2e5 + n * 91 % 1_000)
        for n in range(300)
    ]
    locations_df = frame(
        spark, "BusinessId long, XCoordinate double, YCoordinate double", rows
    )
    cluster_sizes = Counter(collect_rows(assign_districts(locations_df), "Cluster"))
    assert len(cluster_sizes) == 8 and cluster_sizes[(7,)] == 1


def test_area_model_beats_median_baseline_and_can_be_reloaded(sample, tmp_path):
    train_df = sample.businesses.filter("ImportDate < '2024-01-01' AND Area > 0")
    estimates_df, evaluation = businesses.estimate_areas(
        sample.businesses, TRAINING_CUTOFF, str(tmp_path)
    )
    area, estimated, amount = collect_column_arrays(
        estimates_df, "Area", "EstimatedArea", "EstimatedDailyAmount"
    )
    assert len(area) == sample.businesses.count() - train_df.count()
    assert np.allclose(amount, np.minimum(estimated * 100, 10_000))
    has_label = area > 0
    error = abs(np.log(estimated[has_label] / area[has_label])).mean()
    baseline = abs(
        np.log(np.median(collect_column_arrays(train_df, "Area")) / area[has_label])
    ).mean()
    assert error <= 0.7 * baseline
    assert evaluation == pytest.approx((has_label.sum(), error, baseline), rel=0.01)

    masked_df = businesses.build_area_examples(
        sample.businesses.withColumn("Area", lit(1.0)), TRAINING_CUTOFF
    )
    rescored_df = predict_with_saved_model(masked_df, str(tmp_path)).join(
        estimates_df, "BusinessId"
    )
    assert np.allclose(
        *collect_column_arrays(
            rescored_df.withColumn("Again", exp("Estimate")), "Again", "EstimatedArea"
        )
    )


def test_saved_model_is_reused_unless_refit_is_set(spark, tmp_path):
    def estimate_area(kiosk_area: float, refit: bool) -> float:
        kiosks = [
            make_feature(n, "Alder", kiosk_area, shimush="kiosk") for n in range(20)
        ]
        businesses_df = make_silver(
            spark, [], [*kiosks, make_feature(None, "Alder", None, shimush="kiosk")]
        ).businesses
        result = businesses.estimate_areas(
            businesses_df, TRAINING_CUTOFF, str(tmp_path), refit=refit
        )
        return result.estimates.first().EstimatedArea

    with pytest.raises(FileNotFoundError):
        estimate_area(12.0, refit=False)
    estimates = [
        estimate_area(12.0, refit=True),
        estimate_area(30.0, refit=False),
        estimate_area(30.0, refit=True),
    ]
    assert estimates == pytest.approx([12, 12, 30])


def test_model_learns_high_cardinality_features(spark, tmp_path):
    kind = col("id") % 1_500
    examples_df = spark.range(45_000).select(
        build_feature_tokens(kind=kind).alias("Traits"),
        (kind % 2 * 2.0).alias("Label"),
        (col("id") >= 1_500).alias("Training"),
    )
    _, evaluation = learn(
        examples_df, Target("parity", is_flag=False, prior=0.0), str(tmp_path)
    )
    assert (
        evaluation.rows == 1_500 and evaluation.error < 0.05 * evaluation.baseline_error
    )


def test_license_model_beats_base_rate_without_label_leakage(sample, tmp_path):
    train_df = sample.businesses.filter(
        "ImportDate < '2024-01-01' AND RequiresLicense IN (0, 1)"
    )
    estimates_df, _ = businesses.estimate_license_flags(
        sample.businesses, TRAINING_CUTOFF, str(tmp_path)
    )
    labels, probabilities = collect_column_arrays(
        estimates_df, "RequiresLicense", "Probability"
    )
    assert len(labels) == sample.businesses.count() - train_df.count()
    has_label = np.isin(labels, (0, 1))
    baseline = np.mean(
        (collect_column_arrays(train_df, "RequiresLicense").mean() - labels[has_label])
        ** 2
    )
    assert np.mean((probabilities - labels)[has_label] ** 2) <= 0.65 * baseline

    zero_label_df = sample.businesses.withColumn("RequiresLicense", lit(0))
    masked_df = businesses.build_license_examples(zero_label_df, TRAINING_CUTOFF)
    rescored_df = predict_with_saved_model(masked_df, str(tmp_path)).join(
        estimates_df, "BusinessId"
    )
    assert np.allclose(*collect_column_arrays(rescored_df, "Estimate", "Probability"))


def test_duration_model_beats_median_baseline_without_label_leakage(sample, tmp_path):
    examples_df = closures.build_duration_examples(sample.closures, TRAINING_CUTOFF)
    distinct_df = sample.closures.filter(isnotnull(START)).distinct()
    n_train = distinct_df.filter(f"{START} < '2024-01-01' AND {END} > {START}").count()
    estimates_df, _ = closures.estimate_durations(
        sample.closures, TRAINING_CUTOFF, str(tmp_path)
    )
    hours, estimated = collect_column_arrays(
        estimates_df, "ActualHours", "EstimatedHours"
    )
    assert len(hours) == distinct_df.count() - n_train
    median = np.median(
        collect_column_arrays(examples_df.filter("Training"), "ActualHours")
    )
    assert np.nanmean(abs(np.log(estimated / hours))) <= 0.65 * np.nanmean(
        abs(np.log(median / hours))
    )

    masked_df = closures.build_duration_examples(
        sample.closures.withColumn(END, col(START)), TRAINING_CUTOFF
    )
    assert_rows(
        masked_df.select("Traits").distinct(), examples_df.select("Traits").distinct()
    )


def test_forecast_extrapolates_current_rate_without_training_data(spark):
    silver = make_silver(spark, [make_closure(1, "Alder", "01/09", "30/09")], [])
    forecast_df, _ = forecast.forecast_street_cost(silver, KNOWN_UNTIL)
    assert_rows(forecast_df.select("ForecastDays"), [(30 * 92 / 273,)])
