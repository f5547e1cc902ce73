"""Tests that logistic fits raise at the iteration limit, but not when no finite optimum exists."""

import pytest

from clicksieve.errors import ConvergenceError
from clicksieve.functions.constants import literal_dataframe
from clicksieve.operators import likelihood


def fit(spark, labels: list[int]) -> likelihood.LogisticFit:
    rows = [
        {"name": "all", "x": index, "positives": label, "negatives": 1 - label}
        for index, label in enumerate(labels)
    ]
    df = literal_dataframe(
        spark, rows, "name string, x double, positives int, negatives int"
    )
    return likelihood.fit_logistic_by_group(df, "name", ["x"])["all"]


def test_fit_raises_when_max_iterations_exceeded(spark, monkeypatch):
    overlapping_labels = [0, 0, 1, 0, 1, 1]
    assert fit(spark, overlapping_labels).is_reached
    monkeypatch.setattr(likelihood, "_MOST_PASSES", 2)
    with pytest.raises(ConvergenceError, match="still falls after 2 steps"):
        fit(spark, overlapping_labels)


def test_fit_finds_decision_boundary_for_separable_classes(spark):
    model = fit(spark, [0, 0, 0, 1, 1, 1])
    assert model.mean_loss < 1e-9 and 2 < -model.intercept / model.slopes[0] < 3
