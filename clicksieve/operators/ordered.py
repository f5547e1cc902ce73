"""Running totals and exact quantiles that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, when


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before`` and ``<value>_total`` for each value column, grouped by ``keys``.

    ``<value>_before`` sums the preceding rows ordered by ``order_col``, which must be unique within
    a group. ``bucket`` range-partitions the rows and must be non-decreasing in ``order_col``.
    Buckets are summed independently, and only their totals are combined in a single partition.
    """
    # Use one struct as join key and window key: it is null-safe, and both steps share one shuffle.
    bucketed = df.withColumn("_range", struct(*keys, bucket.alias("bucket")))
    bucket_totals = bucketed.groupBy("_range").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    group_window = Window.partitionBy(*(f"_range.{key}" for key in keys)).orderBy(
        "_range.bucket"
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = bucket_totals.select(
        "_range",
        *(sum_before(c, group_window).alias(f"{c}_before") for c in value_cols),
        *(F.sum(c).over(full_window).alias(f"{c}_total") for c in value_cols),
    )
    bucket_window = Window.partitionBy("_range").orderBy(order_col)
    totals = {
        f"{c}_before": col(f"{c}_before") + sum_before(c, bucket_window)
        for c in value_cols
    }
    return bucketed.join(offsets, "_range").withColumns(totals).drop("_range")


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Return the running sum of ``value_col`` excluding the current row (0 for the first row)."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)


def histogram_quantile(value_col: str, weight_col: str, percent: int) -> Column:
    """Build an aggregate for the smallest value whose cumulative weight reaches ``percent``%.

    Expects a histogram with running totals of ``weight_col`` from ``add_running_totals``.
    """
    cum_weight = col(f"{weight_col}_before") + col(weight_col)
    return F.min(
        when(cum_weight * 100 >= col(f"{weight_col}_total") * percent, col(value_col))
    )


def add_edge_rank(
    df: DataFrame, value_col: str, edges: Column, max_edges: int
) -> DataFrame:
    """Add ``edge_rank``, the number of ``edges`` less than or equal to ``value_col``.

    ``edges`` must be sorted ascending. The binary search is unrolled so that it stays in codegen.
    """
    df = df.withColumn("edge_rank", lit(0))
    rank = col("edge_rank")
    for bit in reversed(range(max_edges.bit_length())):
        candidate_rank = rank + 2**bit
        at_or_above_edge = get(edges, candidate_rank - 1) <= col(value_col)
        df = df.withColumn(
            "edge_rank", when(at_or_above_edge, candidate_rank).otherwise(rank)
        )
    return df
