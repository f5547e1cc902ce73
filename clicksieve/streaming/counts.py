"""Stateful streaming counts. Each micro-batch upserts only the counts that changed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from clicksieve.functions.clock import truncate_to_hour, seconds_between
from clicksieve.operators.blacklists import MIN_SUSPECT_CLICKS, is_suspect
from clicksieve.operators.cleaning import drop_install_time
from clicksieve.operators.totals import click_totals
from clicksieve.sources.lines import CLICK_LINE, malformed_lines, parse_click_lines
from clicksieve.sources.reports import quarantine_path
from clicksieve.sources.stored import KeyedTable
from clicksieve.sources.workspace import output_folder
from clicksieve.streaming.dedup import deduplicate_stream
from clicksieve.streaming.feeds import replay
from clicksieve.streaming.queries import make_idempotent_batch_handler, start_query

LATENESS_THRESHOLD_SECONDS = 7200

BURST_CLICKS = 20
BURST_WINDOW_DURATION = "10 minutes"
BURST_SLIDE_DURATION = "5 minutes"


def _start_upserts(
    counts: DataFrame,
    table: KeyedTable,
    output_dir: str,
    query_name: str,
    every: str | None,
) -> StreamingQuery:
    upsert_batch = make_idempotent_batch_handler(table, table.upsert)
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start_query(table.spark, writer, output_dir, query_name, every)


def hourly_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the sink table for ``start_hourly_counts``."""
    schema = "hour_start timestamp_ntz, channel int, clicks bigint, installs bigint, late_clicks bigint"
    return KeyedTable(
        spark, f"{output_dir}/hourly_counts", schema, ["hour_start", "channel"]
    )


def start_hourly_counts(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count valid click lines per hour and channel, with late clicks counted separately."""
    is_late = (
        seconds_between(col("click_time"), col("received_time"))
        > LATENESS_THRESHOLD_SECONDS
    )
    counts = (
        parse_click_lines(lines)
        .groupBy(truncate_to_hour(col("click_time")).alias("hour_start"), "channel")
        .agg(
            count_if(~is_late).alias("clicks"),
            count_if(~is_late & (col("is_attributed") == 1)).alias("installs"),
            count_if(is_late).alias("late_clicks"),
        )
    )
    table = hourly_counts_table(lines.sparkSession, output_dir)
    return _start_upserts(counts, table, output_dir, "hourly_counts", every)


def start_line_quarantine(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append malformed click lines to a quarantine table."""
    name = "malformed_stream_lines"
    writer = malformed_lines(lines, CLICK_LINE).writeStream.format("parquet")
    writer = writer.option("path", quarantine_path(output_dir, name))
    return start_query(lines.sparkSession, writer, output_dir, name, every)


def stream_hourly_channel_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly click and install counts per channel from raw collector lines.

    Lines received more than two hours after the click are late. Malformed lines are quarantined.
    """
    output_dir = output_folder(spark, output_dir, "stream_hourly_channel_counts")
    replay(
        spark,
        data_dir,
        ["click_lines"],
        output_dir,
        start_hourly_counts,
        start_line_quarantine,
    )
    return hourly_counts_table(spark, output_dir).read()


def live_blacklist_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the sink table for ``start_live_blacklist``."""
    schema = (
        "ip bigint, ip_click_count bigint, installs bigint, last_click timestamp_ntz,"
        " flagged boolean"
    )
    return KeyedTable(spark, f"{output_dir}/live_blacklist", schema, ["ip"])


def start_live_blacklist(
    feed: DataFrame,
    output_dir: str,
    every: str | None = None,
    min_clicks: int = MIN_SUSPECT_CLICKS,
) -> StreamingQuery:
    """Maintain per-IP totals from a raw labelled stream and flag suspicious IPs."""
    clicks = deduplicate_stream(drop_install_time(feed).dropna(subset="ip"))
    ip_totals = (
        clicks.groupBy("ip")
        .agg(*click_totals(), F.max("click_time").alias("last_click"))
        .withColumn("flagged", is_suspect(min_clicks))
        .withColumnRenamed("clicks", "ip_click_count")
    )
    table = live_blacklist_table(feed.sparkSession, output_dir)
    return _start_upserts(ip_totals, table, output_dir, "live_blacklist", every)


def stream_ip_blacklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_clicks: int = MIN_SUSPECT_CLICKS,
) -> DataFrame:
    """Maintain running click counts per IP and a blacklist flag that is cleared on an install."""
    output_dir = output_folder(spark, output_dir, "stream_ip_blacklist")
    start_fn = partial(start_live_blacklist, min_clicks=min_clicks)
    replay(spark, data_dir, ["train_clicks"], output_dir, start_fn)
    return live_blacklist_table(spark, output_dir).read()


def burst_alerts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the sink table for ``start_burst_alerts``."""
    schema = "ip bigint, period_start timestamp_ntz, clicks bigint"
    return KeyedTable(
        spark, f"{output_dir}/burst_alerts", schema, ["ip", "period_start"]
    )


def start_burst_alerts(
    feed: DataFrame,
    output_dir: str,
    every: str | None = None,
    min_clicks: int = BURST_CLICKS,
) -> StreamingQuery:
    """Write an alert when an IP reaches ``min_clicks`` in a window; update it on late clicks."""
    clicks = feed.select("click_id", "ip", "click_time").dropna(subset="ip")
    alerts = (
        deduplicate_stream(clicks, ["click_id"])
        .groupBy(
            "ip", window("click_time", BURST_WINDOW_DURATION, BURST_SLIDE_DURATION)
        )
        .agg(count("*").alias("clicks"))
        .where(col("clicks") >= min_clicks)
        .withColumn("period_start", col("window.start"))
    )
    table = burst_alerts_table(feed.sparkSession, output_dir)
    return _start_upserts(alerts, table, output_dir, "burst_alerts", every)


def stream_click_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_clicks: int = BURST_CLICKS,
) -> DataFrame:
    """Alert when an IP has at least ``min_clicks`` clicks (default 20) in a ten-minute window.

    Windows slide every five minutes, so each click belongs to two windows.
    """
    output_dir = output_folder(spark, output_dir, "stream_click_bursts")
    start_fn = partial(start_burst_alerts, min_clicks=min_clicks)
    replay(spark, data_dir, ["test_clicks"], output_dir, start_fn)
    return burst_alerts_table(spark, output_dir).read()
