"""Compare the ROC AUC of two models evaluated on the same clicks using DeLong's test.

See DeLong et al., "Comparing the areas under two or more correlated receiver operating
characteristic curves" (1988). Click pairs are never materialized: each click's share of concordant
pairs is computed from cumulative sums over the scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    inline,
    max_by,
    min_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from clicksieve.operators.ranking import add_concordant_pairs
from clicksieve.sources.workspace import checkpoint_rows

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z_SCORE = 1.96

_MODEL_PAIR_COLUMNS = ("model_a", "model_b")


def _paired_scores(scores_df: DataFrame, click_col: str, model: str) -> DataFrame:
    """Return two rows (``side`` 0 and 1) per click and model pair; assumes few models per click."""
    max_scores_df = scores_df.groupBy(click_col, model).agg(
        *(F.max(c).alias(c) for c in ("score", "label"))
    )
    model_scores = collect_list(struct(model, "score")).alias("models")
    clicks_df = max_scores_df.groupBy(click_col).agg(
        F.max("label").alias("label"), model_scores
    )
    return (
        clicks_df.select("*", inline("models").alias("model_a", "score_a"))
        .select("*", inline("models").alias("model_b", "score_b"))
        .where(col("model_a") < col("model_b"))
        .select(
            *_MODEL_PAIR_COLUMNS,
            click_col,
            "label",
            posexplode(array("score_a", "score_b"))
        )
        .withColumnsRenamed({"pos": "side", "col": "score"})
    )


def compare_paired(scores_df: DataFrame, click_col: str, model: str) -> DataFrame:
    """Return both AUCs, the standard error of their difference, and ``better`` per model pair.

    Clicks are deduplicated by taking the maximum label and the maximum score per model. The AUCs
    are null unless both classes are present, and the standard error is null unless each class has
    at least two clicks. ``better`` is the model with the higher AUC, or null if the difference is
    not statistically significant.
    """
    concordance_df = add_concordant_pairs(
        checkpoint_rows(_paired_scores(scores_df, click_col, model)),
        [*_MODEL_PAIR_COLUMNS, "side"],
    )
    clicks_df = concordance_df.groupBy(*_MODEL_PAIR_COLUMNS, click_col, "label").agg(
        min_by("won", "side").alias("won_a"), max_by("won", "side").alias("won_b")
    )
    is_install = col("label") == 1
    concordance_diff = col("won_a") - col("won_b")
    positives = count_if(is_install)
    negatives = count_if(~is_install)

    def compute_auc(concordant_pairs: Column) -> Column:
        return try_divide(avg(when(is_install, concordant_pairs)), negatives)

    def compute_variance(
        in_class: Column, class_count: Column, other_class_count: Column
    ) -> Column:
        return try_divide(
            var_samp(when(in_class, concordance_diff)),
            class_count * F.pow(other_class_count, 2),
        )

    standard_error = sqrt(
        compute_variance(is_install, positives, negatives)
        + compute_variance(~is_install, negatives, positives)
    )
    higher_auc_model = when(
        compute_auc(concordance_diff) > 0, col("model_a")
    ).otherwise(col("model_b"))
    return clicks_df.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        compute_auc(col("won_a")).alias("auc_a"),
        compute_auc(col("won_b")).alias("auc_b"),
        standard_error.alias("standard_error"),
        when(
            F.abs(compute_auc(concordance_diff)) > CRITICAL_Z_SCORE * standard_error,
            higher_auc_model,
        ).alias("better"),
    )
