"""Online logistic regression on category codes, updated one batch of clicks at a time.

Each weight has a precision (inverse variance). An update fits the batch with a precision-weighted
penalty towards the prior weights, then adds the batch's curvature to the precisions. Earlier
batches are never reread (Chapelle et al., "Simple and Scalable Response Prediction for Display
Advertising", 2014). The precision matrix is approximated by its diagonal, so codes that usually
co-occur track recent batches more closely than they would in a fit to all batches.

Each batch is pre-aggregated by combination of codes. Every iteration joins the weights to those
counts and aggregates by term, so only three values per term are collected to the driver. L-BFGS
runs until every weight is within ``TOLERANCE`` standard errors of its optimum.
"""

import math
from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from clicksieve.functions.probability import log_loss, sigmoid
from clicksieve.functions.rows import row_sum
from clicksieve.operators.joins import attach_lookup
from clicksieve.operators.linear_model import INTERCEPT, code_term
from clicksieve.operators.totals import click_totals
from clicksieve.schemas import CATEGORIES
from clicksieve.session import cached

MODEL_SCHEMA = "term string, weight double, precision double"
TOLERANCE = 0.1

# Initial precision for the weight of a previously unseen term.
PRIOR_PRECISION = 1.0

_LBFGS_HISTORY_SIZE = 20


def _collect_by_term(terms: DataFrame) -> pd.DataFrame:
    return terms.toArrow().to_pandas().set_index("term")


def _evaluate_objective(
    counts: DataFrame, prior: pd.DataFrame, weights: np.ndarray
) -> tuple:
    """Return the regularised loss, its gradient and its Hessian diagonal at ``weights``."""
    lookup = counts.sparkSession.createDataFrame(
        pa.table({"term": prior.index, "weight": weights})
    )
    for name in CATEGORIES:
        category_weights = lookup.toDF(name, f"{name}_weight")
        counts = attach_lookup(counts, category_weights, [name], lookup_rows=len(prior))
    intercept = float(weights[prior.index.get_loc(INTERCEPT)])
    log_odds = row_sum(col(f"{name}_weight") for name in CATEGORIES) + intercept
    clicks = col("clicks")
    installs = col("installs")
    prob = sigmoid(log_odds)
    contributions = counts.select(
        explode(array(lit(INTERCEPT), *CATEGORIES)).alias("term"),
        log_loss(log_odds, installs, clicks - installs).alias("loss"),
        (clicks * prob - installs).alias("gradient"),
        (clicks * prob * (1 - prob)).alias("curvature"),
    )
    stats = _collect_by_term(
        contributions.groupBy("term").sum().toDF(*contributions.columns)
    ).reindex(prior.index)
    delta = weights - prior.weight
    return (
        stats.loss[INTERCEPT] + (prior.precision * delta**2).sum() / 2,
        (stats.gradient + prior.precision * delta).to_numpy(),
        (stats.curvature + prior.precision).to_numpy(),
    )


def _search_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: list
) -> np.ndarray:
    """Compute the L-BFGS search direction from a history of (step, gradient change) pairs."""
    if not history:
        return -gradient / curvature / len(CATEGORIES)
    step, grad_delta = history[-1]
    alpha = step @ gradient / (step @ grad_delta)
    direction = _search_direction(
        gradient - alpha * grad_delta, curvature, history[:-1]
    )
    return direction - step * (alpha + grad_delta @ direction / (step @ grad_delta))


def _optimise_weights(counts: DataFrame, prior: pd.DataFrame) -> pa.Table:
    weights = prior.weight.to_numpy()
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient, curvature = _evaluate_objective(counts, prior, weights)
    step = _search_direction(gradient, curvature, [])
    while (gradient**2 / curvature).max() > TOLERANCE**2 and any(
        weights + step != weights
    ):
        trial = _evaluate_objective(counts, prior, weights + step)
        if trial[0] >= loss:
            step = step / 2
            continue
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient, curvature) = weights + step, trial
        step = _search_direction(gradient, curvature, list(history))
    return pa.table([prior.index, weights, curvature], ["term", "weight", "precision"])


def update_model(model: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the model updated with a batch of labelled clicks, which must have no null codes.

    ``model`` may be empty. Only terms in the batch are collected and upserted; the rest pass
    through unchanged.
    """
    term_cols = {name: code_term(lit(name), col(name)) for name in CATEGORIES}
    with cached(
        clicks.groupBy(*CATEGORIES).agg(*click_totals()).withColumns(term_cols)
    ) as counts:
        click_count, installs = counts.agg(F.sum("clicks"), F.sum("installs")).first()
        if not click_count:
            return model
        terms = counts.select(explode(array(lit(INTERCEPT), *CATEGORIES)).alias("term"))
        prior = _collect_by_term(
            terms.distinct().join(model, "term", "left")
        ).sort_index()
        if math.isnan(prior.weight[INTERCEPT]):
            prior.loc[INTERCEPT, "weight"] = math.log(
                (installs + 1) / (click_count - installs + 1)
            )
        posterior = _optimise_weights(
            counts, prior.fillna({"weight": 0.0, "precision": PRIOR_PRECISION})
        )
    updated = clicks.sparkSession.createDataFrame(posterior, MODEL_SCHEMA)
    return updated.unionByName(model.join(updated, "term", "left_anti"))
