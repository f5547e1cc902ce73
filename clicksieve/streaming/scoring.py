"""Streaming jobs that score clicks and join them with external predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clicksieve.operators.cleaning import split_complete
from clicksieve.operators.history import ClickHistory
from clicksieve.operators.joins import attach_lookup, keep_matching
from clicksieve.operators.linear_model import LinearModel
from clicksieve.schemas import PREDICTIONS
from clicksieve.settings import BROADCAST_ROWS
from clicksieve.sources.lines import parse_prediction_lines
from clicksieve.sources.reports import quarantine_path
from clicksieve.sources.stages import Stage, run_stages
from clicksieve.sources.tables import read_table, table_path, write_table
from clicksieve.sources.workspace import output_folder
from clicksieve.streaming.dedup import deduplicate_stream
from clicksieve.streaming.feeds import replay
from clicksieve.streaming.queries import (
    append_batch,
    read_appended,
    start_query,
    stored_batch,
)

_MATCHED_CLICK_COLUMNS = ("click_id", "ip", "channel", "click_time")

MATCHED_PAIRS_SCHEMA = "click_id bigint, probability double, ip bigint, channel int, click_time timestamp_ntz"


def start_scoring(
    feed: DataFrame,
    history: ClickHistory,
    model: LinearModel,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new click's probability to ``live_scores`` and quarantine incomplete clicks."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_batch(batch_df) as clicks_df:
            valid_df, invalid_df = split_complete(clicks_df)
            append_batch(
                invalid_df, quarantine_path(output_dir, "null_feature_stream"), batch_id
            )
            scores_df = model.score(history.add_features(valid_df)).select(
                PREDICTIONS.names
            )
            append_batch(scores_df, f"{output_dir}/live_scores", batch_id)

    writer = deduplicate_stream(feed, ["click_id"]).writeStream.foreachBatch(
        score_batch
    )
    return start_query(feed.sparkSession, writer, output_dir, "live_scores", every)


def _ensure_click_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> ClickHistory:
    """Build click counts from ``train_clicks``, reusing them on restart if it is unchanged."""
    history_dir = f"{output_dir}/history"
    history_stage = Stage(
        "history",
        lambda: ClickHistory.store(
            read_table(spark, data_dir, "train_clicks"), history_dir
        ),
        inputs=[table_path(data_dir, "train_clicks")],
        outputs=[history_dir],
    )
    run_stages(spark, output_dir, [history_stage])
    return ClickHistory(spark, history_dir)


def stream_score_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score streaming clicks with the saved model, using count features from the click history."""
    output_dir = output_folder(spark, output_dir, "stream_score_clicks")
    history = _ensure_click_history(spark, data_dir, output_dir)
    model = LinearModel(read_table(spark, data_dir, "model_weights"))
    start_stream = partial(start_scoring, history=history, model=model)
    replay(spark, data_dir, ["test_clicks"], output_dir, start_stream)
    return read_appended(spark, f"{output_dir}/live_scores", PREDICTIONS)


def _split_clicks_and_scores(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_click = col("side") == "click"
    clicks = events_df.where(is_click).select(*_MATCHED_CLICK_COLUMNS, "side")
    return clicks, events_df.where(~is_click).select(PREDICTIONS.names)


def _join_by_id(scores: DataFrame, clicks: DataFrame, max_click_rows: int) -> DataFrame:
    joined_df = attach_lookup(scores, clicks, ["click_id"], lookup_rows=max_click_rows)
    return joined_df.dropna(subset="side").drop("side")


def _find_new_matches(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the click-score pairs completed by the current batch.

    When the batch is small, rows from previous batches are not shuffled.
    """
    new_clicks, new_scores = _split_clicks_and_scores(current_df)
    old_clicks, old_scores = _split_clicks_and_scores(previous_df)
    clicks = old_clicks.union(new_clicks)
    score_count = new_scores.count()
    if score_count <= BROADCAST_ROWS.of(current_df.sparkSession):
        clicks = keep_matching(clicks, new_scores.select("click_id"), score_count)
    new_score_matches = _join_by_id(new_scores, clicks, score_count)
    return new_score_matches.union(
        _join_by_id(old_scores, new_clicks, new_clicks.count())
    )


def start_matching(
    clicks: DataFrame, lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct click-score pair to ``matched`` once both sides have arrived.

    Each click and score is stored once in the ``match_arrivals`` table, and every batch is joined
    against it. Both streams are deduplicated first, so a click ID only causes skew if it has many
    distinct scores. Those rows are distributed across tasks as for any other hot key.
    """
    arrivals_path = f"{output_dir}/match_arrivals"

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df = write_table(
            batch_df, f"{arrivals_path}/batch={batch_id}", ["side"]
        )
        schema = f"{MATCHED_PAIRS_SCHEMA}, batch bigint, side string"
        stored_df = read_appended(batch_df.sparkSession, arrivals_path, schema)
        matches_df = _find_new_matches(
            current_df, stored_df.where(col("batch") < batch_id)
        )
        append_batch(matches_df, f"{output_dir}/matched", batch_id)

    unique_clicks = deduplicate_stream(
        clicks.select(*_MATCHED_CLICK_COLUMNS), ["click_id"]
    )
    unique_scores = deduplicate_stream(
        parse_prediction_lines(lines).select(PREDICTIONS.names)
    )
    events_df = unique_clicks.withColumn("side", lit("click")).unionByName(
        unique_scores.withColumn("side", lit("score")), allowMissingColumns=True
    )
    writer = events_df.writeStream.foreachBatch(match_batch)
    return start_query(clicks.sparkSession, writer, output_dir, "matched", every)


def read_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all click-score pairs written by ``start_matching`` so far."""
    return read_appended(spark, f"{output_dir}/matched", MATCHED_PAIRS_SCHEMA)


def stream_match_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming clicks with predictions from an external scorer on ``click_id``.

    Either side may arrive first, any number of batches before the other.
    """
    output_dir = output_folder(spark, output_dir, "stream_match_predictions")
    replay(
        spark, data_dir, ["test_clicks", "prediction_lines"], output_dir, start_matching
    )
    return read_matches(spark, output_dir)
