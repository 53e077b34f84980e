"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces training to
a linear fit. The normal equations are accumulated per partition and only the partial sums are combined, so
all labelled rows are used. Isotonic regression then calibrates ridge scores into probabilities. It is fitted
on out-of-fold scores, which need no extra training pass because the equations are accumulated per fold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from streetdues.llm.selection import is_broadcastable
from streetdues.llm.statistics import STATISTIC_NAMES, compute_text_statistics
from streetdues.llm.tasks import Batches, of_text, sum_partition_vectors
from streetdues.sources.scratch import staged

THRESHOLD = 0.3

_N_FOLDS = 5
_ROW_BATCH_SIZE = 2048

# Bin edges for calibrating ridge scores, whose regression targets are 0 and 1.
_BIN_EDGES = np.linspace(-0.5, 1.5, 201)


@dataclass(frozen=True)
class FourierFeatures:
    """Random features approximating the kernel ``exp(-|x - y|^2 / 2)`` on ``(statistics - centre) / scale``."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, n_frequencies: int, seed: int
    ) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_frequencies)
        )
        return cls(centre, samples / scale[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack((np.cos(angles), np.sin(angles))) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string.

        For text unlike any training example, the ridge score falls back to the prior (the mean label).
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            ridge_scores = (
                self.prior
                + self.features(compute_text_statistics(texts)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return of_text(spark, predict_proba, "double", text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Train on all ``doc_id`` and ``text`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations. Other label values and null ids are
    excluded. Multiple labels for one id are averaged, and documents are not deduplicated.
    If there are no labelled rows, every text scores 0.5.
    """
    spark = documents.sparkSession
    statistics = of_text(
        spark,
        lambda texts: _to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    # Avoid shuffling text: broadcast a small label table, and otherwise shuffle only the statistics.
    if is_broadcastable(doc_labels):
        documents = documents.join(
            broadcast(doc_labels.select("doc_id")), "doc_id", "left_semi"
        )
    # Duplicates have identical statistics and hash to the same fold, which prevents leakage across folds.
    examples = documents.select("doc_id", statistics.alias("statistics")).join(
        doc_labels, "doc_id"
    )
    examples = examples.select(
        "statistics", "label", pmod(xxhash64("statistics"), lit(_N_FOLDS)).alias("fold")
    )
    with staged(examples) as staged_examples:
        prior, means, stddevs = _compute_moments(staged_examples)
        feature_map = FourierFeatures.draw(
            means, bandwidth * stddevs, n_frequencies, seed
        )
        equations = _build_normal_equations(staged_examples, feature_map, prior)
        total = equations.sum(axis=0)
        out_of_fold_weights = np.stack(
            [_solve_ridge(total - held_out, l2_penalty) for held_out in equations]
        )
        calibration_curve = _fit_calibration(
            staged_examples, feature_map, prior, out_of_fold_weights
        )
    return QualityModel(
        feature_map, prior, _solve_ridge(total, l2_penalty), *calibration_curve
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row, regardless of id.

    Scores depend only on the full text, so duplicate rows get the same score. Null is scored as an empty string.
    Other columns are ignored, and empty input returns no rows.
    """
    scored = documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_high_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, preserving all columns."""
    return documents.filter(model.score(documents.sparkSession) >= threshold)


def fit_isotonic_regression(
    weights: np.ndarray, xs: np.ndarray, ys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on points in ascending x order. Return each pool's weighted mean x and y."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack((weights, weights * xs, weights * ys)):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weight_sums, x_sums, y_sums = np.transpose(pools)
    return x_sums / weight_sums, y_sums / weight_sums


def _compute_moments(examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the positive class prior and the mean and standard deviation of each statistic."""
    columns = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    means_expr = array(*(zeroifnull(avg(column)) for column in columns))
    stddevs_expr = array(*(zeroifnull(stddev_pop(column)) for column in columns))
    prior, means, stddevs = examples.agg(
        coalesce(avg("label"), lit(0.5)), means_expr, stddevs_expr
    ).first()
    # Clamp the standard deviation so that a near-constant statistic cannot dominate the distance.
    return prior, np.array(means), np.maximum(stddevs, 0.03)


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix ``[Z.T @ Z | Z.T @ (y - prior)]`` for each fold."""
    n_features = 2 * feature_map.frequencies.shape[1]
    shape = (_N_FOLDS, n_features, n_features + 1)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for fold, features, labels in _iter_fold_batches(batches, feature_map):
            sums[fold] += features.T @ np.column_stack((features, labels - prior))
        return sums

    return sum_partition_vectors(
        examples, aggregate_partition, math.prod(shape)
    ).reshape(shape)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    prior: float,
    out_of_fold_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_bins = len(_BIN_EDGES) + 1

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros((n_bins, 3))
        for fold, features, labels in _iter_fold_batches(batches, feature_map):
            scores = prior + features @ out_of_fold_weights[fold]
            np.add.at(
                sums,
                np.digitize(scores, _BIN_EDGES),
                np.column_stack((np.ones_like(scores), scores, labels)),
            )
        return sums

    bins = sum_partition_vectors(examples, aggregate_partition, 3 * n_bins).reshape(
        n_bins, 3
    )
    counts, score_sums, label_sums = bins[bins[:, 0] > 0].T
    return (
        fit_isotonic_regression(counts, score_sums / counts, label_sums / counts)
        if len(counts)
        else (np.array([prior]),) * 2
    )


def _iter_fold_batches(
    batches: Batches, feature_map: FourierFeatures
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch[start : start + _ROW_BATCH_SIZE]
            features = feature_map(
                rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            )
            folds = rows["fold"].to_numpy()
            labels = rows["label"].to_numpy()
            for fold in np.unique(folds):
                yield fold, features[folds == fold], labels[folds == fold]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
