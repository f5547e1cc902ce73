"""Calibration metrics and Platt scaling for rows with a ``score`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from clicksieve.errors import ConvergenceError
from clicksieve.functions.constants import typed_literal
from clicksieve.functions.probability import log_loss, logit
from clicksieve.functions.rows import row_sum
from clicksieve.operators.likelihood import MAX_GROUPS, fit_logistic_by_group
from clicksieve.session import cached
from clicksieve.sources.workspace import checkpoint_rows

CUTOFF_PERCENTS = tuple(range(5, 100, 5))
BANDS = 10

# Scores are clipped to this range so that 0 and 1 have finite log-odds.
MIN_SCORE = 0.000001
MAX_SCORE = 0.999999

# Relative tolerance: rounding error alone can push the fitted loss above the uncalibrated loss.
_TOLERANCE = 1e-9


def confusion_counts(
    scores: DataFrame,
    keys: Sequence[str],
    cutoff_percents: Sequence[int] = CUTOFF_PERCENTS,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each group and cutoff.

    A score above the cutoff predicts an install. Rows are pre-aggregated by the number of cutoffs
    they exceed, so only those counts are exploded per cutoff.
    """
    cutoffs = sorted(cutoff_percents)
    cutoffs_exceeded = row_sum(
        (col("score") > percent / 100).cast("int") for percent in cutoffs
    )
    counts = scores.groupBy(*keys, "label", cutoffs_exceeded.alias("cleared")).count()
    above_cutoff = col("cleared") > col("lower_cutoffs")
    is_install = col("label") == 1

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    true_positives = count_where(above_cutoff & is_install)
    return (
        counts.select(
            "*", posexplode(lit(cutoffs)).alias("lower_cutoffs", "cutoff_percent")
        )
        .groupBy(*keys, "cutoff_percent")
        .agg(
            true_positives.alias("true_positives"),
            count_where(above_cutoff & ~is_install).alias("false_positives"),
            count_where(~above_cutoff & ~is_install).alias("true_negatives"),
            count_where(~above_cutoff & is_install).alias("false_negatives"),
            try_divide(true_positives, count_where(above_cutoff)).alias("precision"),
            try_divide(true_positives, count_where(is_install)).alias("recall"),
        )
    )


def calibration_bands(
    scores: DataFrame, keys: Sequence[str], num_bands: int = BANDS
) -> DataFrame:
    """Compute predicted and observed install rates and the Brier score per group and score band."""
    band = least(floor(col("score") * num_bands), lit(num_bands - 1)).cast("int")
    error = col("score") - col("label")
    return scores.groupBy(*keys, band.alias("band")).agg(
        count("*").alias("clicks"),
        F.sum("label").alias("installs"),
        avg("score").alias("mean_score"),
        avg("label").alias("install_rate"),
        avg(error * error).alias("squared_error"),
    )


def fit_platt_scaling(scores: DataFrame, key: str) -> DataFrame:
    """Fit Platt scaling per group: a logistic regression of the label on the score's log-odds.

    The coefficients and calibrated loss are null if the classes do not overlap, because no optimum
    exists. Raises ``ConvergenceError`` if they overlap but the fit does not converge.
    """
    clipped_score = least(greatest("score", lit(MIN_SCORE)), lit(MAX_SCORE))
    log_odds = col("stated")
    positives = col("positives")
    negatives = col("negatives")
    pos_log_odds = when(positives > 0, log_odds)
    neg_log_odds = when(negatives > 0, log_odds)
    any_pos_above_neg = F.max(pos_log_odds) > F.min(neg_log_odds)
    any_pos_below_neg = F.min(pos_log_odds) < F.max(neg_log_odds)
    counts = scores.groupBy(key, logit(clipped_score).alias("stated")).agg(
        F.sum("label").alias("positives"), F.sum(1 - col("label")).alias("negatives")
    )
    with cached(counts):
        groups = checkpoint_rows(
            counts.groupBy(key).agg(
                F.sum(positives + negatives).alias("clicks"),
                F.sum(log_loss(log_odds, positives, negatives)).alias("loss"),
                (any_pos_above_neg & any_pos_below_neg).alias("overlap"),
            )
        )
        loss_before = col("loss") / col("clicks")
        losses = dict(
            groups.where("overlap").select(key, loss_before).take(MAX_GROUPS + 1)
        )
        fits = fit_logistic_by_group(
            counts.where(col(key).isin(list(losses))), key, ["stated"]
        )
    for name, fit in fits.items():
        if not fit.is_reached or fit.mean_loss > losses[name] * (1 + _TOLERANCE):
            raise ConvergenceError(
                f"the correction of {name} did not reach its optimum"
            )

    fit_results = {
        name: [*fit.slopes, fit.intercept, fit.mean_loss] for name, fit in fits.items()
    }
    fit_result = typed_literal(fit_results, "map<string, array<double>>")[col(key)]
    return groups.select(
        key,
        "clicks",
        fit_result[0].alias("slope"),
        fit_result[1].alias("intercept"),
        loss_before.alias("loss_before"),
        when(fit_result.isNotNull(), least(fit_result[2], loss_before)).alias(
            "loss_after"
        ),
    )
