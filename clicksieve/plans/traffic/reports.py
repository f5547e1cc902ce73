"""Exact aggregates of the labelled clicks by category and by hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hour,
    lit,
    posexplode,
    try_divide,
    unix_date,
)

from clicksieve.functions.clock import truncate_to_hour
from clicksieve.operators.totals import aggregate_traffic
from clicksieve.schemas import CATEGORIES
from clicksieve.sources.tables import read_table


def _build_traffic_report(
    spark: SparkSession, data_dir: str, group_col: Column
) -> DataFrame:
    totals = aggregate_traffic(read_table(spark, data_dir, "train_clicks"), group_col)
    return totals.withColumn("install_rate", col("installs") / col("clicks"))


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks, installs and install rate per app, device, os and channel code, including null.

    ``lift`` is the install rate divided by the overall rate; far below 1 indicates wasted ad spend.
    """
    exploded_codes = posexplode(array(*CATEGORIES)).alias("category", "code")
    category_window = Window.partitionBy("category")
    overall_rate = F.sum("installs").over(category_window) / F.sum("clicks").over(
        category_window
    )
    return _build_traffic_report(spark, data_dir, exploded_codes).select(
        lit(list(CATEGORIES))[col("category")].alias("column_name"),
        "code",
        "clicks",
        "installs",
        "ips",
        "install_rate",
        try_divide("install_rate", overall_rate).alias("lift"),
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly click, install and IP counts, with the click count from 24 hours earlier."""
    hourly = _build_traffic_report(
        spark, data_dir, truncate_to_hour(col("click_time")).alias("hour_start")
    )
    epoch_day = unix_date(col("hour_start").cast("date"))
    prev_day_window = (
        Window.partitionBy(hour("hour_start")).orderBy(epoch_day).rangeBetween(-1, -1)
    )
    return hourly.withColumn("clicks_day_before", F.max("clicks").over(prev_day_window))
