"""Logistic regression on a few dense features, fitted to convergence for many groups at once.

Each Newton iteration is one Spark aggregation of the loss, gradient and Hessian for every group, so
the number of passes does not grow with the number of groups. Only those aggregates are collected.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from clicksieve.errors import ConvergenceError, ModelSizeError
from clicksieve.functions.constants import typed_literal
from clicksieve.functions.probability import log_loss, sigmoid
from clicksieve.functions.rows import row_sum

log = logging.getLogger(__name__)

MAX_GROUPS = 10_000
_MOST_PASSES = 60

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-12.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticFit:
    """Fitted coefficients on the original feature scale, and the resulting mean loss.

    If ``is_reached`` is false, the loss has converged but the coefficients diverge, as happens
    when the classes are separable.
    """

    intercept: float
    slopes: list[float]
    mean_loss: float
    is_reached: bool


class _NewtonState:
    """Newton solver state for one group, in standardised feature space."""

    def __init__(self, summary: Row):
        self.centres = np.array(summary.centres)
        # A constant feature gets a scale factor of 0, so its coefficient stays 0.
        self.scales = np.array(
            [1 / stddev if stddev else 0.0 for stddev in summary.spreads]
        )
        self.total_weight = summary.positives + summary.negatives
        self.best = np.zeros(len(self.centres) + 1)
        self.best[0] = math.log(summary.positives / summary.negatives)
        self.best_loss = math.inf
        self.step = np.zeros_like(self.best)
        self.promised_gain = math.inf
        self.converged = False

    def trial(self) -> dict[str, list[float]]:
        """Return the scaling parameters and trial coefficients for the executors to evaluate."""
        coefficients = self.best + self.step
        return {
            "centres": [*self.centres],
            "scales": [*self.scales],
            "point": [*coefficients],
        }

    def advance(self, stats: Row) -> None:
        """Accept the trial point and compute the next step, or halve the step if the loss rose."""
        if stats.loss > self.best_loss * (1 + _LOSS_TOLERANCE):
            self.step /= 2
            return
        self.best, self.best_loss = self.best + self.step, stats.loss
        upper = np.zeros((len(self.best), len(self.best)))
        upper[np.triu_indices(len(self.best))] = stats.curvature
        self.step = np.linalg.lstsq(
            upper + np.triu(upper, 1).T, stats.gradient, rcond=1e-12
        )[0]
        self.promised_gain = self.step @ stats.gradient / (2 * self.total_weight)
        self.converged = bool(np.abs(self.step).max() < _STEP_TOLERANCE)

    def optimum(self) -> LogisticFit:
        """Return the current fit, converted back to the original feature scale."""
        coefficients = self.best + self.step if self.converged else self.best
        slopes = coefficients[1:] * self.scales
        intercept = float(coefficients[0] - slopes @ self.centres)
        mean_loss = self.best_loss / self.total_weight
        return LogisticFit(intercept, slopes.tolist(), mean_loss, self.converged)


def _init_newton_states(
    rows: DataFrame, group_col: str, features: Sequence[str]
) -> dict[str, _NewtonState]:
    summary_df = rows.groupBy(group_col).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        array(*(avg(feature) for feature in features)).alias("centres"),
        array(*(stddev_pop(feature) for feature in features)).alias("spreads"),
    )
    summaries = summary_df.where("positives > 0 AND negatives > 0").take(MAX_GROUPS + 1)
    if len(summaries) > MAX_GROUPS:
        raise ModelSizeError(
            f"cannot fit more than {MAX_GROUPS} values of {group_col} at once"
        )
    return {summary[group_col]: _NewtonState(summary) for summary in summaries}


def _newton_aggregates(inputs: Sequence[Column]) -> list[Column]:
    residual = col("residual")
    variance = col("variance")
    pairs = combinations_with_replacement(inputs, 2)
    return [
        F.sum(log_loss(col("log_odds"), col("positives"), col("negatives"))).alias(
            "loss"
        ),
        array(*(F.sum(residual * x) for x in inputs)).alias("gradient"),
        array(*(F.sum(variance * x * y) for x, y in pairs)).alias("curvature"),
    ]


def fit_logistic_by_group(
    rows: DataFrame, group_col: str, features: Sequence[str]
) -> dict[str, LogisticFit]:
    """Fit an unregularised logistic regression for each value of the string column ``group_col``.

    Each row represents ``positives`` installs and ``negatives`` other clicks, as counts or weights.
    Groups missing a class are skipped. ``rows`` is scanned once per iteration, so cache it first.
    Raises ``ConvergenceError`` if a group's loss can still decrease at the iteration limit.
    """
    trial, prob = col("trial"), col("chance")
    scaled_features = {
        feature: (col(feature) - trial["centres"][i]) * trial["scales"][i]
        for i, feature in enumerate(features)
    }
    inputs = [lit(1.0), *map(col, features)]
    log_odds = row_sum(trial["point"][i] * x for i, x in enumerate(inputs))
    error_terms = {
        "residual": col("positives") * (1 - prob) - col("negatives") * prob,
        "variance": (col("positives") + col("negatives")) * prob * (1 - prob),
    }
    aggregates = _newton_aggregates(inputs)
    trial_type = (
        "struct<centres: array<double>, scales: array<double>, point: array<double>>"
    )

    states = _init_newton_states(rows, group_col, features)
    for _ in range(_MOST_PASSES):
        trials = {
            name: state.trial() for name, state in states.items() if not state.converged
        }
        if not trials:
            break
        evaluated = (
            rows.where(col(group_col).isin(*trials))
            .withColumn(
                "trial",
                typed_literal(trials, f"map<string, {trial_type}>")[col(group_col)],
            )
            .withColumns(scaled_features)
            .withColumn("log_odds", log_odds)
            .withColumn("chance", sigmoid(col("log_odds")))
            .withColumns(error_terms)
        )
        for group_stats in evaluated.groupBy(group_col).agg(*aggregates).collect():
            states[group_stats[group_col]].advance(group_stats)

    unconverged = [name for name, state in states.items() if not state.converged]
    if improving := [
        name for name in unconverged if states[name].promised_gain > _LOSS_TOLERANCE
    ]:
        raise ConvergenceError(
            f"the loss of {improving} still falls after {_MOST_PASSES} steps"
        )
    if unconverged:
        log.warning(
            "no finite optimum was reached for %s; the classes may be separable",
            unconverged,
        )
    return {name: state.optimum() for name, state in states.items()}
