"""Joins that keep partitions balanced when the join keys are skewed.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same
key, as happens when per-group counts are joined back to their rows. This module therefore detects
and salts hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    spark_partition_id,
    struct,
    when,
)

from clicksieve.operators.sampling import SEED
from clicksieve.settings import BROADCAST_ROWS, HOT_KEY_ROWS, MAX_HOT_KEYS

GROUP_ROWS = "group_rows"

# Expected sample count for a key at the hot-key threshold; estimates its size to about 10%.
_HOT_KEY_SAMPLE_HITS = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    A null-safe join also avoids pushing a not-null filter into either side, so two sides derived
    from the same shuffle can still reuse the exchange.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def summarise_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with its row count in ``group_rows`` and any extra aggregates."""
    return df.groupBy(*keys).agg(count("*").alias(GROUP_ROWS), *aggregates)


def _largest_groups(groups: DataFrame, min_rows: int) -> DataFrame:
    large_groups = groups.where(col(GROUP_ROWS) >= min_rows)
    return large_groups.orderBy(desc(GROUP_ROWS)).limit(
        MAX_HOT_KEYS.of(groups.sparkSession)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys that have too many rows for a single task.

    Row counts are estimated from a small sample of the key columns. The estimate only selects the
    execution path for each key: either path processes all of its rows and gives the same result.
    """
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    min_hits = min(_HOT_KEY_SAMPLE_HITS, threshold)
    sample_df = df.select(*keys).sample(min_hits / threshold, SEED)
    return _largest_groups(summarise_groups(sample_df, keys), min_hits).drop(GROUP_ROWS)


def _join_with_min_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_partitions: int | None
) -> DataFrame:
    """Run a null-safe left join in at least ``min_partitions`` partitions (None: Spark decides)."""
    if min_partitions is None:
        return join_null_safe(left, right, keys)
    # Nulls compare equal inside a struct, so one column serves as both join key and partition key.
    left, right = (
        side.withColumn("_key", struct(*keys)).repartition(min_partitions, "_key")
        for side in (left, right)
    )
    return left.join(right.drop(*keys), "_key", "left").drop("_key")


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_lookup: DataFrame,
    keys: Sequence[str],
    min_partitions: int | None = None,
) -> DataFrame:
    """Left-join ``lookup`` with null-safe equality, salting the keys in ``hot_lookup``.

    ``hot_lookup`` is a size-bounded subset of ``lookup``. Rows with hot keys get their values from
    a broadcast join. They are then salted to distribute them evenly across the shuffle join that
    handles all other rows. The salt is deterministic across task retries.
    """
    value_cols = [column for column in lookup.columns if column not in keys]
    hot_lookup = hot_lookup.select(*keys, struct(*value_cols).alias("_hot"))
    hot_key_salt = F.hash(*df.columns, spark_partition_id())
    salted_df = join_null_safe(df, broadcast(hot_lookup), keys).withColumn(
        "_salt", when(col("_hot").isNull(), F.hash(*keys)).otherwise(hot_key_salt)
    )
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted_lookup = cast_lookup.withColumn("_salt", F.hash(*keys))
    joined = _join_with_min_partitions(
        salted_df, salted_lookup, [*keys, "_salt"], min_partitions
    )
    return joined.select(
        *df.columns,
        *(coalesce(col("_hot")[name], name).alias(name) for name in value_cols),
    )


def attach_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    min_partitions: int | None = None,
) -> DataFrame:
    """Join the aggregates from ``summarise_groups`` back to each row, using null-safe equality.

    ``min_partitions`` sets the minimum parallelism of the join, which Spark otherwise derives from
    the compressed data size.
    """
    hot_groups = _largest_groups(groups, HOT_KEY_ROWS.of(df.sparkSession))
    return _salted_join(df, groups, hot_groups, keys, min_partitions)


def attach_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    lookup_rows: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Left-join a narrow lookup table that has at most one row per key.

    Uses a broadcast join if the lookup is small enough, and otherwise a shuffle join with salted
    hot keys. This triggers a count unless ``lookup_rows`` gives the row count or an upper bound.
    """
    row_count = lookup.count() if lookup_rows is None else lookup_rows
    if row_count > BROADCAST_ROWS.of(df.sparkSession):
        valid_lookup = lookup if null_safe else lookup.dropna(subset=list(keys))
        hot_lookup = join_null_safe(find_hot_keys(df, keys), valid_lookup, keys)
        return _salted_join(df, valid_lookup, hot_lookup, keys)
    if null_safe:
        return join_null_safe(df, broadcast(lookup), keys)
    value_cols = [column for column in lookup.columns if column not in keys]
    return df.join(broadcast(lookup), list(keys), "left").select(
        *df.columns, *value_cols
    )


def keep_matching(table: DataFrame, wanted: DataFrame, wanted_rows: int) -> DataFrame:
    """Filter a large table with a left semi join on all columns of ``wanted``.

    If ``wanted`` is small enough to broadcast, the table is scanned without a shuffle.
    """
    can_broadcast = wanted_rows <= BROADCAST_ROWS.of(table.sparkSession)
    keys_df = broadcast(wanted) if can_broadcast else wanted.distinct()
    return table.join(keys_df, wanted.columns, "left_semi")
