"""Bot detection signals based on IP behaviour over time and across apps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    posexplode,
    row_number,
    shiftleft,
    struct,
    when,
)

from clicksieve.functions.clock import HOUR_SECONDS, time_slot
from clicksieve.operators.addresses import per_address
from clicksieve.operators.timelines import clicks_with_gaps, clicks_with_trailing_counts
from clicksieve.operators.totals import aggregate_by_ip, click_totals
from clicksieve.sources.tables import read_table

TOP_IPS = 10


def click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with the seconds to the previous and next click for its user and app."""
    return clicks_with_gaps(read_table(spark, data_dir, "train_clicks"))


def trailing_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its IP's prior click counts, cumulative and over the last hour.

    Only earlier clicks are counted, so the values match what a real-time check would have seen.
    """
    clicks = clicks_with_trailing_counts(read_table(spark, data_dir, "train_clicks"))
    return clicks.withColumnRenamed("recent_clicks", "last_hour_clicks")


def _profile_ips(clicks: DataFrame) -> DataFrame:
    """Count each IP's clicks by app, channel, device/OS pair and hour, then roll up per IP."""
    dimensions = {
        "app": col("app"),
        "channel": col("channel"),
        "handset": shiftleft(col("device").cast("long"), 32) + col("os"),
        "hour": time_slot(col("click_time"), HOUR_SECONDS),
    }
    exploded_dimensions = posexplode(array(*dimensions.values())).alias(
        "facet", "value"
    )
    counts = (
        clicks.select("ip", "is_attributed", exploded_dimensions)
        .dropna(subset="value")
        .groupBy("ip", "facet", "value")
        .agg(*click_totals())
    )

    def when_dimension(dimension: str, metric: Column) -> Column:
        return when(col("facet") == list(dimensions).index(dimension), metric)

    value = col("value")
    click_count = col("clicks")
    top_app = F.max(
        when_dimension("app", struct(click_count, (-value).alias("minus_app")))
    )
    # Every click has an hour, so summing over that dimension gives the IP's totals.
    total_clicks = F.sum(when_dimension("hour", click_count))
    return counts.groupBy("ip").agg(
        total_clicks.alias("clicks"),
        F.sum(when_dimension("hour", col("installs"))).alias("installs"),
        count(when_dimension("app", value)).alias("apps"),
        count(when_dimension("channel", value)).alias("channels"),
        count(when_dimension("handset", value)).alias("handsets"),
        count(when_dimension("hour", value)).alias("active_hours"),
        F.max(when_dimension("hour", click_count)).alias("peak_hour_clicks"),
        (-top_app["minus_app"]).cast("int").alias("top_app"),
        (top_app["clicks"] / total_clicks).alias("top_app_share"),
    )


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile click diversity and rate per IP to distinguish shared gateways from click farms."""
    raw = read_table(spark, data_dir, "train_clicks")
    return per_address(raw.dropna(subset="ip"), _profile_ips)


def top_ips_per_channel(
    spark: SparkSession, data_dir: str, *, top: int = TOP_IPS
) -> DataFrame:
    """Return the top IPs by click count for each channel, with their share of its traffic.

    Spark pushes the limit on ``place`` below the shuffle, so even the largest channel is ranked
    using only the top rows from each task.
    """
    raw = read_table(spark, data_dir, "train_clicks").dropna(subset="channel")
    ip_totals = aggregate_by_ip(raw, by=["channel"])
    rank_window = Window.partitionBy("channel").orderBy(desc("clicks"), "ip")
    ranked_ips = ip_totals.withColumn("place", row_number().over(rank_window))
    channel_totals = ip_totals.groupBy("channel").agg(
        F.sum("clicks").alias("channel_clicks")
    )
    click_share = (col("clicks") / col("channel_clicks")).alias("click_share")
    return (
        ranked_ips.where(col("place") <= top)
        .join(channel_totals, "channel")
        .select("channel", "place", "ip", "clicks", "installs", click_share)
    )
