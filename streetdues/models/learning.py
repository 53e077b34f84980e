"""Train, save and evaluate models that predict one field of a record from its other fields.

Each record is represented by ``Traits``, a list of feature tokens such as ``use=kiosk``. Models are
L2-regularized linear or logistic regressions over hashed features, so model size is fixed, no feature
is dropped, and rare features have little effect. Records with identical features are first aggregated
into one weighted row, which gives the same fit: the data is read once, and the solver iterates over
the aggregated rows.

Input examples must have the columns ``Traits``, ``Label`` (null where unknown)
and ``Training``.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    percentile_approx,
)

from streetdues.sources.editions import TableVersion, VersionStore
from streetdues.sources.scratch import materialize, materialize_to_parquet

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 1 << 18

# Shrinks each coefficient towards zero, with the weight of this many examples.
L2_PENALTY = 1.0

# Labels are clipped to these quantiles so that outliers cannot distort the fit.
_CLIP_QUANTILES = (0.005, 0.995)


class Target(NamedTuple):
    """The target variable of a model.

    Attributes:
        is_flag: True for a binary label (squared error), False for a numeric label (absolute error).
        prior: The default prediction when there is no training data.
    """

    name: str
    is_flag: bool
    prior: float


class Evaluation(NamedTuple):
    """The mean errors of the model and of a constant baseline on labelled holdout rows."""

    rows: int
    error: float | None
    baseline_error: float | None


class ModelResult(NamedTuple):
    estimates: DataFrame
    evaluation: Evaluation


class _LabelStats(NamedTuple):
    """Training label statistics: the count, the clipping bounds and the best constant prediction."""

    count: int
    lowest: float
    highest: float
    typical: float


def build_feature_tokens(**values: Column | str) -> Column:
    """Build an array of ``name=value`` tokens. A null value yields just the name."""
    return array(*(concat_ws("=", lit(name), value) for name, value in values.items()))


def learn(
    examples: DataFrame, target: Target, model_path: str, refit: bool = True
) -> ModelResult:
    """Return the non-training rows with an ``Estimate`` column, along with evaluation metrics.

    Fits a model and saves it at ``model_path``. If ``refit`` is false, loads the model saved there instead.
    """
    examples = materialize_to_parquet(examples)
    training = examples.filter("Training")
    holdout = examples.filter("NOT Training")
    label_stats = _compute_label_stats(training, target)
    if refit:
        model = _fit(
            _aggregate_examples(training, label_stats, target),
            target,
            label_stats.count,
        )
        _save(model, VersionStore(examples.sparkSession, model_path))
        estimates = _predict(model, holdout)
    else:
        estimates = predict_with_saved_model(holdout, model_path)

    evaluation = evaluate(estimates, label_stats.typical, squared=target.is_flag)
    log_evaluation(target.name, evaluation)
    return ModelResult(estimates, evaluation)


def predict_with_saved_model(examples: DataFrame, model_path: str) -> DataFrame:
    """Add an ``Estimate`` column using the latest model saved at ``model_path``."""
    store = VersionStore(examples.sparkSession, model_path)
    return _predict(
        PipelineModel.load(f"{store.location}/{store.required().folder}"), examples
    )


def evaluate(estimates: DataFrame, baseline: float, squared: bool) -> Evaluation:
    """Compute the mean errors of ``Estimate`` and a constant baseline on rows with a non-null ``Label``."""

    def mean_error(prediction: Column) -> Column:
        return avg(F.abs(prediction - col("Label")) ** (2 if squared else 1))

    errors = estimates.agg(
        F.count("Label"), mean_error(col("Estimate")), mean_error(lit(baseline))
    )
    return Evaluation(*errors.first())


def log_evaluation(name: str, evaluation: Evaluation) -> None:
    log.info(
        "%s: on %d unseen rows the error is %s; a constant guess has %s",
        name,
        *evaluation,
    )


def _compute_label_stats(training: DataFrame, target: Target) -> _LabelStats:
    count, quantiles, mean = training.agg(
        F.count("Label"),
        percentile_approx("Label", [*_CLIP_QUANTILES, 0.5]),
        avg("Label"),
    ).first()
    if not count:
        return _LabelStats(0, target.prior, target.prior, target.prior)
    return (
        _LabelStats(count, 0.0, 1.0, mean)
        if target.is_flag
        else _LabelStats(count, *quantiles)
    )


def _aggregate_examples(
    training: DataFrame, label_stats: _LabelStats, target: Target
) -> DataFrame:
    """Group by features (and by class for binary targets) into an ``Examples`` count and mean clipped ``Label``."""
    if not label_stats.count:
        log.warning(
            "%s: no rows to learn from, so every estimate is the prior", target.name
        )
        weights = (
            {0.0: 1 - target.prior, 1.0: target.prior}
            if target.is_flag
            else {target.prior: 1.0}
        )
        rows = [([], *example) for example in weights.items()]
        return training.sparkSession.createDataFrame(
            rows, "Traits array<string>, Label double, Examples double"
        )
    clipped_label = least(
        greatest("Label", lit(label_stats.lowest)), lit(label_stats.highest)
    )
    grouped = training.groupBy("Traits", col("Label") * int(target.is_flag))
    return materialize(
        grouped.agg(F.count("*").alias("Examples"), avg(clipped_label).alias("Label"))
    )


def _fit(
    weighted_examples: DataFrame, target: Target, n_examples: int
) -> PipelineModel:
    encoder = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="Traits", outputCol="Encoded"
    )
    regression = (LogisticRegression if target.is_flag else LinearRegression)(
        featuresCol="Encoded",
        labelCol="Label",
        weightCol="Examples",
        regParam=L2_PENALTY / max(n_examples, 1),
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    return PipelineModel(
        [encoder, regression.fit(encoder.transform(weighted_examples))]
    )


def _predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    estimate = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*examples.columns, estimate.alias("Estimate"))


def _save(model: PipelineModel, store: VersionStore) -> None:
    version = TableVersion.whole(store.draft())
    model.save(f"{store.location}/{version.folder}")
    store.switch_to(version)
