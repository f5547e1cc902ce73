"""Incremental sessionization in which late clicks can extend or merge sessions (journeys).

Spark's session windows emit a session only after the watermark closes it, then drop late clicks.
Here the sink table holds the state: each micro-batch is merged with its users' existing sessions.
Stored sessions are sorted by end date, so reads can skip those that ended on earlier days.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from clicksieve.operators.joins import keep_matching
from clicksieve.operators.journeys import (
    SESSION_GAP_SECONDS,
    click_spans,
    number_journeys,
)
from clicksieve.schemas import USER_KEY
from clicksieve.sources.stored import KeyedTable
from clicksieve.sources.workspace import output_folder
from clicksieve.streaming.dedup import deduplicate_stream
from clicksieve.streaming.feeds import replay
from clicksieve.streaming.queries import (
    make_idempotent_batch_handler,
    start_query,
    stored_batch,
)


def journeys_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the sink table for ``start_journeys``."""
    schema = (
        "ip bigint, device int, os int, journey_start timestamp_ntz, journey_end timestamp_ntz,"
        " clicks bigint, end_date date"
    )
    keys = [*USER_KEY, "journey_start"]
    return KeyedTable(
        spark, f"{output_dir}/journeys", schema, keys, sort_by=["end_date"]
    )


def _read_candidate_journeys(
    table: KeyedTable, clicks: DataFrame, pause_seconds: int
) -> DataFrame:
    """Read sessions for the users in ``clicks``, skipping end dates too early to be affected."""
    gap = make_dt_interval(secs=lit(pause_seconds))
    click_count, cutoff = clicks.agg(
        count("*"), (F.min("click_time") - gap).cast("date")
    ).first()
    # A session's end never decreases, so this cannot drop its latest version and keep a stale one.
    is_recent = col("end_date") >= lit(cutoff)
    user_keys = clicks.select(*USER_KEY)
    return table.read(
        lambda rows: keep_matching(rows.where(is_recent), user_keys, click_count)
    )


def _merge_clicks(
    table: KeyedTable, pause_seconds: int, batch: str, rows: DataFrame
) -> None:
    """Upsert sessions affected by new clicks and delete those superseded by a merge."""
    session_window = Window.partitionBy(*USER_KEY, "journey_number")
    is_new = col("is_new")
    session_cols = {
        "swallowed": col("journey_start") > F.min("journey_start").over(session_window),
        "journey_end": F.max("journey_end").over(session_window),
        "clicks": F.sum("clicks").over(session_window),
        "changed": bool_or(is_new).over(session_window),
    }
    is_superseded = col("swallowed") & ~is_new
    with stored_batch(rows) as clicks:
        existing_sessions = _read_candidate_journeys(table, clicks, pause_seconds).drop(
            "end_date"
        )
        new_spans = click_spans(clicks, pause_seconds).withColumn("is_new", lit(True))
        spans = existing_sessions.withColumn("is_new", lit(False)).unionByName(
            new_spans
        )
        merged_df = number_journeys(spans, pause_seconds).withColumns(session_cols)
        changes = merged_df.where(col("changed") & (col("opens") | is_superseded))
        changes = changes.withColumn("end_date", col("journey_end").cast("date"))
        table.upsert(batch, changes, is_removal=is_superseded)


def start_journeys(
    feed: DataFrame,
    output_dir: str,
    every: str | None = None,
    pause_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Deduplicate clicks by ``click_id`` and merge each micro-batch into the stored sessions."""
    clicks = deduplicate_stream(
        feed.select("click_id", *USER_KEY, "click_time").dropna(), ["click_id"]
    )
    table = journeys_table(feed.sparkSession, output_dir)
    merge_batch = make_idempotent_batch_handler(
        table, partial(_merge_clicks, table, pause_seconds)
    )
    writer = clicks.writeStream.foreachBatch(merge_batch)
    return start_query(table.spark, writer, output_dir, "journeys", every)


def stream_click_journeys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pause_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize the click stream per user, merging sessions that a late click connects."""
    output_dir = output_folder(spark, output_dir, "stream_click_journeys")
    start_fn = partial(start_journeys, pause_seconds=pause_seconds)
    replay(spark, data_dir, ["test_clicks"], output_dir, start_fn)
    return journeys_table(spark, output_dir).read().drop("end_date")
