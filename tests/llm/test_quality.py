"""Test the quality classifier's components against reference formulas, and its predictions on unseen texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from streetdues.llm.quality import (
    FourierFeatures,
    fit_isotonic_regression,
    filter_high_quality,
    train_quality_model,
    score_quality,
)
from streetdues.llm.statistics import STATISTIC_NAMES, compute_text_statistics
from tests.building import frame
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def example(number: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair. Every fourth example is one of three kinds of low-quality text."""
    rng = random.Random(number)
    length = rng.randint(30, 300)
    spam_texts = [
        f"{generate_text(number, 4)}\n" * length,
        " ".join(rng.choices(["$$", "12", "#7", "|"], k=length)),
    ]
    return (
        (generate_text(number, length), 1)
        if number % 4
        else (rng.choice([*spam_texts, generate_text(number, length).upper()]), 0)
    )


TEXTS, MARKS = zip(*map(example, range(500)))


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *enumerate(MARKS[:400]),
        (0, MARKS[0]),
        (None, 1),
        (401, None),
        (402, 7),
        (9_999, 0),
    ]
    return train_quality_model(
        documents(spark, [*enumerate(TEXTS), (None, "")]),
        with_conflicting_columns(frame(spark, LABELS_SCHEMA, labels)),
    )


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats = compute_text_statistics(
        pa.array(["", "Aé aé, 12.\nx x\nx x"])
    )
    byte_ratios = [count / 18 for count in (0, 7, 1, 2, 6, 1, 1)]
    word_stats = [math.log1p(12 / 7), 6 / 7, 1 / 7, 3 / 7, 3 / 7]
    assert text_stats == pytest.approx(
        [math.log1p(18), *byte_ratios, *word_stats, 3 / 18, 1]
    )
    assert empty_stats.tolist() == [0] * len(STATISTIC_NAMES)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = FourierFeatures.draw(np.ones(4), np.full(4, 2.0), 20_000, seed=1)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / 2).sum(axis=2) / 2)
    assert abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_matches_minimax_formula():
    rng = np.random.default_rng(2)
    weights = rng.uniform(1, 5, 25)
    xs = np.arange(25.0)
    ys = xs / 25 + rng.normal(0, 0.3, 25)

    def compute_minimax_fit(i: int) -> float:
        return max(
            min(np.average(ys[a:b], weights=weights[a:b]) for b in range(i + 1, 26))
            for a in range(i + 1)
        )

    assert fit_isotonic_regression(weights, xs, ys)[1] == pytest.approx(
        sorted(set(map(compute_minimax_fit, range(25))))
    )


def test_aggregated_normal_equations_match_ridge_solution(model):
    features = model.features(compute_text_statistics(pa.array(TEXTS[:400])))
    labels = np.array(MARKS[:400])
    dual_coef = np.linalg.solve(
        features @ features.T + 0.3 * np.eye(400), labels - labels.mean()
    )
    assert model.weights == pytest.approx(features.T @ dual_coef, abs=1e-8)


def test_filter_keeps_only_high_quality_held_out_rows(spark, model):
    held_out_rows = list(enumerate(TEXTS))[400:]
    assert_rows(
        filter_high_quality(documents(spark, held_out_rows), model),
        documents(spark, [row for row in held_out_rows if MARKS[row[0]]]),
    )


def test_edge_case_scores_are_probabilities_and_depend_only_on_text(spark, model):
    rows = with_edge_case_rows(TEXTS[:2])
    scored_rows = collect_rows(score_quality(documents(spark, rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored_rows
    )
    text_scores = collect_rows(
        documents(spark, rows).select("text", model.score(spark))
    )
    assert all(
        score == pytest.approx(dict(text_scores)[text or ""])
        for text, score in text_scores
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_too_few_labels_give_constant_score(spark, labels, score):
    trained_model = train_quality_model(
        documents(spark, [(1, None)] * len(labels)), frame(spark, LABELS_SCHEMA, labels)
    )
    assert_rows(
        score_quality(documents(spark, [(5, "text")]), trained_model).select("score"),
        [(score,)],
    )
