"""Tests for ROC AUC and score recalibration against reference implementations."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from clicksieve.operators.ranking import (
    estimate_roc_auc,
    compute_roc_auc,
    compute_roc_curve,
)
from clicksieve.plans.evaluation.holdout import approx_roc_auc, recalibrate_scores
from tests.checks import (
    pairwise_auc,
    reference_coefficients,
    collect_sorted,
    query_duckdb,
)
from tests.tables import make_dataframe

SCORES_SCHEMA = "model string, label int, score double"
VALID_SCORES_SQL = "SELECT * FROM holdout_scores WHERE score BETWEEN 0 AND 1"


@pytest.fixture(scope="module")
def hard_scores() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(2)
    labels = (rng.random(8000) < 0.25).astype(int)
    base_scores = rng.beta(2 + labels, 3)
    scores_by_model = {
        "smooth": base_scores,
        "crowded near 0": base_scores**60,
        "five values": np.round(base_scores * 4) / 4,
        "mostly one value": np.where(rng.random(8000) < 0.7, 0.5, base_scores),
        "others between two installs": np.where(
            labels, base_scores, 0.5 + base_scores * 1e-9
        ),
    }
    return {model: (labels, scores) for model, scores in scores_by_model.items()}


@pytest.fixture(scope="module")
def hard_frame(spark, hard_scores):
    rows = [
        (model, *row) for model, columns in hard_scores.items() for row in zip(*columns)
    ]
    return make_dataframe(spark, rows, SCORES_SCHEMA)


@pytest.mark.parametrize(
    ("scores", "labels", "area"),
    [
        ([0.1, 0.2, 0.8, 0.9], [0, 0, 1, 1], 1.0),
        ([0.9, 0.8, 0.2, 0.1], [0, 0, 1, 1], 0.0),
        ([0.5, 0.5, 0.5, 0.5], [0, 1, 0, 1], 0.5),
        ([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1], 0.75),
        ([0.1, 0.4], [1, 1], None),
        ([], [], None),
    ],
)
def test_auc_matches_hand_computed_values(spark, scores, labels, area):
    scores_df = make_dataframe(
        spark, list(zip(labels, scores)), "label int, score double"
    )
    assert compute_roc_auc(scores_df, []).first().auc == area


def test_exact_auc_matches_pairwise_auc(hard_frame, hard_scores):
    actual = dict(
        collect_sorted(compute_roc_auc(hard_frame, ["model"]).select("model", "auc"))
    )
    expected = {model: pairwise_auc(*columns) for model, columns in hard_scores.items()}
    assert actual == pytest.approx(expected, abs=1e-12)


def test_estimated_auc_is_within_error_bound(hard_frame, hard_scores):
    actual = dict(
        collect_sorted(
            estimate_roc_auc(hard_frame, ["model"]).select("model", "estimated_auc")
        )
    )
    expected = {model: pairwise_auc(*columns) for model, columns in hard_scores.items()}
    assert actual == pytest.approx(expected, abs=0.0011)


def test_area_under_roc_curve_matches_mllib(hard_frame):
    scores_df = hard_frame.where("model = 'mostly one value'")
    curve_df = compute_roc_curve(scores_df, ["model"]).select(
        "false_positive_rate", "true_positive_rate"
    )
    fpr, tpr = np.array([(0.0, 0.0), *collect_sorted(curve_df)]).T
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert np.diff(fpr) @ (tpr[1:] + tpr[:-1]) / 2 == pytest.approx(
        evaluator.evaluate(scores_df)
    )


def test_estimated_auc_handles_edge_case_scores(spark, awkward_dir):
    actual = {
        name: metrics
        for name, *metrics in collect_sorted(approx_roc_auc(spark, awkward_dir))
    }
    expected = {}
    for name, pdf in query_duckdb(awkward_dir, VALID_SCORES_SQL).groupby("model_name"):
        class_counts = [pdf.is_attributed.sum(), (1 - pdf.is_attributed).sum()]
        auc = pairwise_auc(pdf.is_attributed, pdf.score) if all(class_counts) else None
        expected[name] = [*class_counts, pytest.approx(auc, abs=0.0011)]
    assert actual == expected


def mean_loss(labels: np.ndarray, log_odds: np.ndarray) -> float:
    return np.logaddexp(0, np.where(labels, -log_odds, log_odds)).mean()


def test_recalibration_matches_maximum_likelihood_fit(spark, awkward_dir):
    actual = {
        name: metrics
        for name, *metrics in collect_sorted(recalibrate_scores(spark, awkward_dir))
    }
    expected = {}
    for name, pdf in query_duckdb(awkward_dir, VALID_SCORES_SQL).groupby("model_name"):
        labels = pdf.is_attributed.to_numpy()
        clipped = pdf.score.clip(1e-6, 0.999999).to_numpy()
        log_odds = np.log(clipped / (1 - clipped))
        intercept = slope = loss_after = None
        if name in ("smooth", "Smooth "):
            intercept, slope = reference_coefficients(log_odds, labels)
            loss_after = mean_loss(labels, intercept + slope * log_odds)
        metrics = [len(pdf), slope, intercept, mean_loss(labels, log_odds), loss_after]
        expected[name] = [
            metric and pytest.approx(metric, rel=1e-8) for metric in metrics
        ]
    assert actual == expected
