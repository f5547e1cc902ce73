"""Streaming job that accepts or blocks clicks based on the blacklists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from clicksieve.operators.blacklists import Blacklists
from clicksieve.plans.fraud.blacklists import read_blacklists
from clicksieve.sources.workspace import output_folder
from clicksieve.streaming.dedup import deduplicate_stream
from clicksieve.streaming.feeds import replay
from clicksieve.streaming.queries import (
    append_batch,
    read_appended,
    start_query,
    stored_batch,
)


def start_screening(
    feed: DataFrame, lists: Blacklists, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each new click, with its ``verdict``, to the ``accepted`` or ``blocked`` output."""
    verdict = (
        when(col("ip_listed"), "blocked_ip")
        .when(col("device_listed"), "blocked_device")
        .otherwise("accepted")
    )
    is_accepted = col("verdict") == "accepted"

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_batch(batch_df) as clicks_df:
            screened_df = lists.mark(clicks_df).select(
                *clicks_df.columns, verdict.alias("verdict")
            )
            append_batch(
                screened_df.where(is_accepted), f"{output_dir}/accepted", batch_id
            )
            append_batch(
                screened_df.where(~is_accepted), f"{output_dir}/blocked", batch_id
            )

    writer = deduplicate_stream(feed, ["click_id"]).writeStream.foreachBatch(
        route_batch
    )
    return start_query(feed.sparkSession, writer, output_dir, "screening", every)


def read_verdicts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the verdicts for all clicks screened so far, both accepted and blocked."""
    schema = "click_id bigint, channel int, click_time timestamp_ntz, verdict string"
    accepted_df = read_appended(spark, f"{output_dir}/accepted", schema)
    return accepted_df.unionByName(
        read_appended(spark, f"{output_dir}/blocked", schema)
    )


def stream_screen_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route streaming clicks by checking the IP blacklist first, then the device blacklist."""
    output_dir = output_folder(spark, output_dir, "stream_screen_clicks")
    start_stream = partial(start_screening, lists=read_blacklists(spark, data_dir))
    replay(spark, data_dir, ["test_clicks"], output_dir, start_stream)
    return read_verdicts(spark, output_dir)
