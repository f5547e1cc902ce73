"""Backtest of the IP blacklist, simulating a daily rebuild at midnight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from clicksieve.operators.addresses import per_address
from clicksieve.operators.ordered import sum_before
from clicksieve.operators.totals import click_totals
from clicksieve.sources.tables import read_table

THRESHOLDS = (10, 20, 50, 100, 200, 500)


def _daily_ip_totals(clicks: DataFrame) -> DataFrame:
    """Aggregate by IP and day; ``fruitless`` counts prior clicks if none led to an install."""
    click_date = col("click_time").cast("date").alias("click_date")
    ip_window = Window.partitionBy("ip").orderBy("click_date")
    no_prior_installs = col("ip").isNotNull() & (sum_before("installs", ip_window) == 0)
    daily_totals = clicks.groupBy("ip", click_date).agg(*click_totals())
    return daily_totals.withColumn(
        "fruitless", when(no_prior_installs, sum_before("clicks", ip_window))
    )


def _threshold_metrics(min_clicks: int) -> Column:
    is_blocked = col("fruitless") >= min_clicks
    return struct(
        lit(min_clicks).alias("min_clicks"),
        count_if(is_blocked).alias("blocked_ips"),
        F.sum(when(is_blocked, col("clicks")).otherwise(0)).alias("blocked_clicks"),
        F.sum(when(is_blocked, col("installs")).otherwise(0)).alias("lost_installs"),
    )


def backtest_ip_blacklist(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute blocked traffic and lost installs per day and threshold, blacklisting on prior days.

    A blacklist never loses installs on the clicks it was built from, so thresholds must be
    evaluated out of sample, on the following day. All thresholds are evaluated in one pass.
    """
    daily_ip_totals = per_address(
        read_table(spark, data_dir, "train_clicks"), _daily_ip_totals
    )
    daily_metrics = daily_ip_totals.groupBy("click_date").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
        array(*map(_threshold_metrics, thresholds)).alias("effects"),
    )
    return daily_metrics.select("click_date", "clicks", "installs", inline("effects"))
