"""Tests for online updates of the categorical model against the exact per-batch optimum."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.linear_model import LinearModel
from clicksieve.operators.online_learning import MODEL_SCHEMA, update_model
from clicksieve.schemas import CATEGORIES
from tests.checks import as_pandas, collect_sorted
from tests.tables import make_dataframe

CLICKS_SCHEMA = "app int, device int, os int, channel int, is_attributed int"


def batch(spark: SparkSession, installs_per_thousand: dict[int, int]) -> DataFrame:
    """Build a batch in which all four categorical columns share the same code.

    Perfectly correlated features are the worst case for simultaneous weight updates.
    """
    rows = [
        (code, code, code, code, int(n < installs))
        for code, installs in installs_per_thousand.items()
        for n in range(1000)
    ]
    return make_dataframe(spark, rows, CLICKS_SCHEMA)


def optimal_probabilities(model: pd.DataFrame, clicks: pd.DataFrame) -> np.ndarray:
    """Return probabilities from a full Newton fit with the model's weights and precisions as prior."""
    one_hot = pd.get_dummies(
        clicks[list(CATEGORIES)].astype(str), prefix_sep="="
    ).assign(intercept=1)
    params = model.set_index("term").reindex(one_hot.columns)
    features = one_hot.to_numpy(float)
    prior = params.weight.fillna(0).to_numpy()
    precision = params.precision.fillna(1).to_numpy()
    weights = prior.copy()
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (clicks.is_attributed - probs) - precision * (
            weights - prior
        )
        neg_hessian = (features.T * probs * (1 - probs)) @ features + np.diag(precision)
        weights += np.linalg.solve(neg_hessian, gradient)
    return probs


def test_update_uses_previous_model_as_prior(spark):
    model_df = make_dataframe(spark, [], MODEL_SCHEMA)
    for installs in ({1: 300, 2: 100}, {1: 400, 3: 200}, {2: 20, 3: 200}):
        clicks_df = batch(spark, installs)
        prior_pdf = as_pandas(model_df)
        model_df = update_model(model_df, clicks_df)
        scored_pdf = as_pandas(LinearModel(model_df).score(clicks_df))
        assert (
            np.abs(
                scored_pdf.probability - optimal_probabilities(prior_pdf, scored_pdf)
            ).max()
            < 0.01
        )
    assert model_df.count() == 1 + 3 * len(CATEGORIES)


def test_empty_batch_leaves_model_unchanged(spark):
    model_df = make_dataframe(spark, [("intercept", -2.0, 50.0)], MODEL_SCHEMA)
    assert collect_sorted(update_model(model_df, batch(spark, {}))) == collect_sorted(
        model_df
    )


def test_update_learns_many_new_codes_and_preserves_absent_terms(spark):
    model_df = make_dataframe(spark, [("os=7", 0.5, 9.0)], MODEL_SCHEMA)
    new_app_rows = [(app, 1, 1, 1, int(app % 50 == 0)) for app in range(25_000)]
    updated_df = update_model(
        model_df, make_dataframe(spark, new_app_rows, CLICKS_SCHEMA)
    )
    terms = {term: values for term, *values in collect_sorted(updated_df)}
    assert len(terms) == 25_005 and terms["os=7"] == [0.5, 9.0]
    assert terms["app=50"][0] > 0 > terms["app=51"][0]
