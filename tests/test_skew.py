"""Tests that hot keys are spread across partitions and broadcasts respect the row limit."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from clicksieve.operators.features import clicks_with_counts
from clicksieve.operators.joins import (
    attach_groups,
    attach_lookup,
    find_hot_keys,
    summarise_groups,
)
from clicksieve.operators.ordered import add_running_totals
from clicksieve.session import session_settings
from clicksieve.settings import BROADCAST_ROWS, HOT_KEY_ROWS, MAX_HOT_KEYS
from tests.checks import physical_plan, collect_sorted
from tests.tables import make_dataframe

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    settings = {
        HOT_KEY_ROWS.key: "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=[7, None], ids=["one address", "null address"])
def gateway_log(spark, request) -> DataFrame:
    """Build a skewed multi-day click log in which half the rows share one IP, device and app."""
    row_id = col("id")
    return spark.range(ROW_COUNT).select(
        when(row_id % 2 == 0, lit(request.param))
        .otherwise(1000 + row_id % 999)
        .alias("ip"),
        *(lit(1).alias(name) for name in ("app", "device", "os", "channel")),
        expr("TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 10 SECONDS").alias(
            "click_time"
        ),
        lit(0).alias("is_attributed"),
    )


def assert_complete_and_balanced(df: DataFrame) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROW_COUNT
    assert max(partition_sizes) < ROW_COUNT / 4


def prevent_column_pruning(df: DataFrame) -> DataFrame:
    """Reference every column so Spark keeps the joins and windows whose partitions are measured."""
    return df.where(xxhash64(*df.columns) + spark_partition_id() * 0 != 0)


@pytest.mark.parametrize("step", [clicks_with_counts])
def test_hot_key_is_spread_across_partitions(gateway_log, step):
    assert_complete_and_balanced(prevent_column_pruning(step(gateway_log)))


def test_partitions_are_unbalanced_without_skew_handling(spark, gateway_log):
    with session_settings(
        spark, {HOT_KEY_ROWS.key: str(10 * ROW_COUNT)}
    ), pytest.raises(AssertionError):
        assert_complete_and_balanced(
            prevent_column_pruning(clicks_with_counts(gateway_log))
        )


def test_group_aggregates_join_to_hot_key_without_skew(gateway_log):
    joined_df = attach_groups(
        gateway_log, summarise_groups(gateway_log, ["ip"]), ["ip"]
    )
    assert_complete_and_balanced(prevent_column_pruning(joined_df))
    assert (
        joined_df.where(col("group_rows") == ROW_COUNT // 2).count() == ROW_COUNT // 2
    )


def test_shuffle_join_spreads_hot_key_missing_from_lookup(spark, gateway_log):
    lookup_df = spark.range(1000, 1999).select(
        col("id").alias("ip"), lit(True).alias("listed")
    )
    with session_settings(spark, {BROADCAST_ROWS.key: "998"}):
        joined_df = attach_lookup(gateway_log, lookup_df, ["ip"])
    assert_complete_and_balanced(prevent_column_pruning(joined_df))
    assert joined_df.where("listed").count() == ROW_COUNT // 2


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(("limit", "is_shuffled"), [(3, False), (2, True)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, limit, is_shuffled, null_safe
):
    df = make_dataframe(spark, [(1,), (1,), (2,), (4,), (None,), (None,)], "key bigint")
    lookup_df = make_dataframe(
        spark, [(1, "one"), (2, None), (None, "none")], "key int, name string"
    )
    with session_settings(
        spark, {BROADCAST_ROWS.key: str(limit), HOT_KEY_ROWS.key: "2"}
    ):
        joined_df = attach_lookup(df, lookup_df, ["key"], null_safe=null_safe)
    null_key_row = (None, "none" if null_safe else None)
    assert ("SortMergeJoin" in physical_plan(joined_df)) == is_shuffled
    assert collect_sorted(joined_df) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (4, None),
        null_key_row,
        null_key_row,
    ]


def test_hot_keys_are_limited_to_most_frequent(spark):
    df = make_dataframe(
        spark, [(key,) for key in range(10) for _ in range(key)], "key int"
    )
    with session_settings(spark, {HOT_KEY_ROWS.key: "3", MAX_HOT_KEYS.key: "2"}):
        assert collect_sorted(find_hot_keys(df, ["key"])) == [(8,), (9,)]


def test_running_totals_for_single_group_span_multiple_partitions(spark):
    df = spark.range(ROW_COUNT).select(lit(None).cast("int").alias("group"), "id")
    totals_df = add_running_totals(df, ["group"], "id", floor(col("id") / 500), ["id"])
    assert_complete_and_balanced(prevent_column_pruning(totals_df))
    is_mismatch = f"id_before != id * (id - 1) / 2 OR id_total != {ROW_COUNT * (ROW_COUNT - 1) // 2}"
    assert totals_df.where(is_mismatch).isEmpty()
