"""Detect ad channels with abnormally low install rates for the apps they advertise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, try_divide, when, zeroifnull

from clicksieve.operators.cleaning import distinct_clicks
from clicksieve.operators.totals import click_totals
from clicksieve.sources.tables import read_table

SUSPECT_Z_SCORE = -3.0


def flag_channels_short_of_installs(
    spark: SparkSession, data_dir: str, *, z_limit: float = SUSPECT_Z_SCORE
) -> DataFrame:
    """Compare each channel's installs with those expected from the same apps on other channels.

    ``z_score`` is observed minus expected installs, in standard deviations. Apps that appear on
    only one channel are excluded from the comparison, which runs on one row per app and channel.
    """
    raw = read_table(spark, data_dir, "train_clicks").dropna(subset=["app", "channel"])
    app_channel_totals = (
        distinct_clicks(raw).groupBy("app", "channel").agg(*click_totals())
    )
    clicks = F.col("clicks")
    installs = F.col("installs")
    rate = F.col("peer_rate")
    peer_totals = (
        F.sum(col).over(Window.partitionBy("app")) - col for col in (installs, clicks)
    )
    compared_clicks, compared_installs, expected = (
        zeroifnull(F.sum(when(rate.isNotNull(), metric)))
        for metric in (clicks, installs, clicks * rate)
    )
    z_score = try_divide(
        compared_installs - expected, sqrt(F.sum(clicks * rate * (1 - rate)))
    )
    return (
        app_channel_totals.withColumn("peer_rate", try_divide(*peer_totals))
        .groupBy("channel")
        .agg(
            F.sum(clicks).alias("clicks"),
            compared_clicks.alias("compared_clicks"),
            compared_installs.alias("compared_installs"),
            expected.alias("expected_installs"),
            z_score.alias("z_score"),
            (z_score < z_limit).eqNullSafe(True).alias("flagged"),
        )
    )
