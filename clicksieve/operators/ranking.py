"""Ranking metrics for install predictions: ROC curve, ROC AUC and average precision.

All operators take rows with a ``score`` and a 0/1 ``label``, and evaluate each group of ``keys``
separately. Rows are pre-aggregated to counts per score, so heavy ties add no cost. The scores are
then split into quantile buckets of roughly equal size, and each bucket is sorted independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    get,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from clicksieve.functions.constants import typed_literal
from clicksieve.operators.joins import GROUP_ROWS, attach_groups, join_null_safe
from clicksieve.operators.ordered import add_edge_rank, add_running_totals, sum_before
from clicksieve.session import shuffle_partition_count
from clicksieve.sources.workspace import checkpoint_rows

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 20_000

# Number of quantiles of each group's positive scores used as bin edges for the approximate AUC.
_ESTIMATE_EDGES = 511
_ESTIMATE_ACCURACY = 10_000
_MAX_BROADCAST_EDGE_LISTS = 2_000


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _score_quantiles(num_edges: int, accuracy: int) -> Column:
    probabilities = [(i + 1) / (num_edges + 1) for i in range(num_edges)]
    quantiles = percentile_approx(
        "score", typed_literal(probabilities, "array<double>"), accuracy
    )
    return array_distinct(quantiles)


def _bucketed_score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts per group and distinct score, with the bucket index in ``edge_rank``.

    The bucket edges only balance the load and do not affect results. They are collected before the
    main pass so that retried tasks use the same boundaries.
    """
    num_buckets = min(
        _RANGES_PER_PARTITION * shuffle_partition_count(scores.sparkSession),
        _MAX_RANGES,
    )
    edges = (
        scores.agg(_score_quantiles(num_buckets - 1, accuracy=4 * num_buckets)).first()[
            0
        ]
        or []
    )
    counts = scores.groupBy(*keys, "score").agg(*_class_counts())
    return add_edge_rank(
        counts, "score", typed_literal(edges, "array<double>"), len(edges)
    )


def _concordant_pairs(negatives_below: Column) -> Column:
    """Count the pairs in which one of the row's positives outranks a negative; ties count 0.5."""
    return col("positives") * (negatives_below + col("negatives") / 2)


def _auc_from_pairs(concordant: Column) -> Column:
    return try_divide(
        F.sum(concordant), F.sum("positives").cast("double") * F.sum("negatives")
    )


def compute_roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``mean_score`` and the exact ``auc`` for each group.

    ``auc`` is null if a class is missing. Within-bucket pairs are counted locally and cross-bucket
    pairs are derived from bucket totals, so no pairs are materialised and no join is needed.
    """
    bucket_window = Window.partitionBy(*keys, "edge_rank").orderBy("score")
    bucket_totals = (
        _bucketed_score_counts(scores, keys)
        .withColumns(
            {
                "won_within": _concordant_pairs(sum_before("negatives", bucket_window)),
                "score_sum": col("score") * (col("positives") + col("negatives")),
            }
        )
        .groupBy(*keys, "edge_rank")
        .agg(*_sums("positives", "negatives", "won_within", "score_sum"))
    )
    negatives_below = sum_before(
        "negatives", Window.partitionBy(*keys).orderBy("edge_rank")
    )
    return (
        bucket_totals.withColumn(
            "won_across", col("positives") * negatives_below.cast("double")
        )
        .groupBy(*keys)
        .agg(
            *_sums("positives", "negatives"),
            (F.sum("score_sum") / (F.sum("positives") + F.sum("negatives"))).alias(
                "mean_score"
            ),
            _auc_from_pairs(col("won_within") + col("won_across")).alias("auc"),
        )
    )


def estimate_roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``estimated_auc`` (error < 0.0011) for each group.

    Scores are binned at the quantiles of the group's positives, and only bin counts are shuffled. A
    score equal to an edge gets its own bin, so ties are exact. A bin between two edges holds at
    most 1/512 of the positives plus the sketch error, and each pair in it is off by 0.5.
    """
    edges = checkpoint_rows(
        scores.where(col("label") == 1)
        .groupBy(*keys)
        .agg(_score_quantiles(_ESTIMATE_EDGES, _ESTIMATE_ACCURACY).alias("edges"))
    )
    if edges.count() <= _MAX_BROADCAST_EDGE_LISTS:
        edges = broadcast(edges)
    with_edges = join_null_safe(scores, edges, keys)
    ranked = add_edge_rank(with_edges, "score", col("edges"), _ESTIMATE_EDGES)
    above_edge = ~get("edges", col("edge_rank") - 1).eqNullSafe(col("score"))
    bins = ranked.groupBy(*keys, "edge_rank", above_edge.alias("above_edge")).agg(
        *_class_counts()
    )
    negatives_below = sum_before(
        "negatives", Window.partitionBy(*keys).orderBy("edge_rank", "above_edge")
    )
    return (
        bins.withColumn("won", _concordant_pairs(negatives_below))
        .groupBy(*keys)
        .agg(
            *_sums("positives", "negatives"),
            _auc_from_pairs(col("won")).alias("estimated_auc"),
        )
    )


def _threshold_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count true and false positives per group, with each distinct score as an inclusive cutoff."""
    counts = _bucketed_score_counts(scores, keys)
    class_cols = ["positives", "negatives"]
    return add_running_totals(
        counts, keys, "score", col("edge_rank"), class_cols
    ).withColumns(
        {
            "true_positives": col("positives_total") - col("positives_before"),
            "false_positives": col("negatives_total") - col("negatives_before"),
        }
    )


def compute_roc_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve, with one point per distinct score.

    A rate is null if the group has no rows of the corresponding class.
    """
    return _threshold_counts(scores, keys).select(
        *keys,
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        try_divide("true_positives", "positives_total").alias("true_positive_rate"),
        try_divide("false_positives", "negatives_total").alias("false_positive_rate"),
    )


def add_concordant_pairs(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``won``, the number of concordant pairs each row forms with the opposite class.

    Ties count 0.5. Scores shared by many rows are treated as hot keys in the join.
    """
    positives = col("positives")
    negatives = col("negatives")
    score_counts = _threshold_counts(scores, keys).select(
        *keys,
        "score",
        (positives + negatives).alias(GROUP_ROWS),
        (col("negatives_before") + negatives / 2).alias("negatives_below"),
        (col("true_positives") - positives / 2).alias("positives_above"),
    )
    concordant = when(col("label") == 1, col("negatives_below")).otherwise(
        col("positives_above")
    )
    joined = attach_groups(scores, checkpoint_rows(score_counts), [*keys, "score"])
    return joined.select(*scores.columns, concordant.alias("won"))


def compute_precision_recall_summary(
    scores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's average precision, best F1 and the highest threshold achieving it.

    All three are null for a group with no positives.
    """
    true_positives = col("true_positives")
    predicted_positives = true_positives + col("false_positives")
    f1 = 2 * true_positives / (predicted_positives + col("positives_total"))
    # F1 can only peak at the score of a positive example.
    best = F.max(when(col("positives") > 0, struct(f1.alias("f1"), "score")))
    precision_sum = F.sum(true_positives / predicted_positives * col("positives"))
    return (
        _threshold_counts(scores, keys)
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            try_divide(precision_sum, F.sum("positives")).alias("average_precision"),
            best["f1"].alias("best_f1"),
            best["score"].alias("best_threshold"),
        )
    )
