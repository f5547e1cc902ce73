"""Tests for streaming query restarts and late-arriving data that updates earlier results."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.streaming import StreamingQuery

from clicksieve.catalog import JOBS
from clicksieve.errors import ChangedInputError
from clicksieve.operators.linear_model import LinearModel
from clicksieve.schemas import CLICK_LINES, INPUT_TABLES, RAW_TRAIN
from clicksieve.session import session_settings
from clicksieve.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from clicksieve.sources import files
from clicksieve.sources.reports import quarantine_path
from clicksieve.sources.tables import read_table
from clicksieve.streaming import counts, feeds, journeys, model_refresh, scoring
from clicksieve.streaming.dedup import start_dedup
from clicksieve.streaming.feeds import REPLAY_BATCHES, read_feed, replay
from clicksieve.streaming.queries import await_queries, start_query
from tests.checks import (
    pairwise_auc,
    as_pandas,
    assert_matches_sql,
    collect_sorted,
    query_duckdb,
)
from tests.failures import stopping_at
from tests.tables import (
    DAY_SECONDS,
    Record,
    at,
    click,
    click_line,
    numbered_lines,
    write_rows,
    write_tables,
)


class StreamInputFolder:
    """Input folder for a file stream source, to which tests add one file at a time."""

    def __init__(self, spark: SparkSession, parent: Path, table_name: str):
        self._folder = parent / table_name
        self._schema = INPUT_TABLES[table_name]
        self._folder.mkdir()
        self.feed = read_feed(spark, str(self._folder), self._schema)

    def drop(self, rows: list[Record]) -> None:
        file_index = len(list(self._folder.iterdir()))
        write_rows(self._folder / f"{file_index}.parquet", rows, self._schema)

    def process(
        self, rows: list[Record], start_stream: Callable, output_dir: str
    ) -> None:
        """Write the rows and start a new query, so that every batch also tests a restart."""
        self.drop(rows)
        await_queries(start_stream(self.feed, output_dir))


def test_replay_delivers_all_rows_in_order(spark, awkward_dir, output_dir):
    batches = []

    def collect_batch(batch_df: DataFrame, _: int) -> None:
        batches.append(batch_df.collect())

    def start_stream(stream_df: DataFrame, output_dir: str) -> StreamingQuery:
        return start_query(
            spark,
            stream_df.writeStream.foreachBatch(collect_batch),
            output_dir,
            "kept",
            None,
        )

    replay(spark, awkward_dir, ["test_clicks"], output_dir, start_stream)
    assert len(batches) == 3
    assert sum(batches, []) == read_table(spark, awkward_dir, "test_clicks").collect()


def test_multi_file_table_is_fully_streamed(spark, tmp_path, output_dir):
    for part in range(7):
        rows = [click(part), click(part + 1)]
        write_rows(
            tmp_path / "train_clicks.parquet" / f"{part}.parquet", rows, RAW_TRAIN
        )
    deduplicated_df = JOBS["stream_dedup_clicks"](spark, str(tmp_path), output_dir)
    assert collect_sorted(deduplicated_df.select("click_time")) == [
        (at(second),) for second in range(8)
    ]


def test_resumed_replay_ingests_new_files_and_rejects_modified_files(
    spark, tmp_path, output_dir
):
    def write_and_count_clicks(*file_names: str, line_count: int = 30) -> int:
        for name in file_names:
            path = tmp_path / "click_lines.parquet" / f"{name}.parquet"
            write_rows(
                path, numbered_lines([click_line(click())] * line_count), CLICK_LINES
            )
        return (
            counts.stream_hourly_channel_counts(spark, str(tmp_path), output_dir)
            .first()
            .clicks
        )

    assert write_and_count_clicks("one") == 30
    with stopping_at(feeds, "publish_json"):
        write_and_count_clicks("two")
    assert write_and_count_clicks() == 60
    assert write_and_count_clicks("three", "and four") == 120
    with pytest.raises(ChangedInputError, match="one.parquet has changed"):
        write_and_count_clicks("one", line_count=60)


@pytest.mark.parametrize("name", ["stream_ip_blacklist", "stream_match_predictions"])
def test_small_replay_uses_rocksdb_state_store(spark, awkward_dir, output_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, output_dir), JOBS[name], awkward_dir
    )
    (first_offset_file,) = Path(output_dir).glob("checkpoints/*/offsets/0")
    assert "RocksDBStateStoreProvider" in first_offset_file.read_text()


def test_dedup_drops_duplicate_and_keeps_late_click_after_restart(
    spark, tmp_path, output_dir
):
    source = StreamInputFolder(spark, tmp_path, "train_clicks")
    source.process([click(ip=None), click(30 * DAY_SECONDS)], start_dedup, output_dir)
    source.process(
        [click(ip=None, attributed_time=at(9)), click(-5)], start_dedup, output_dir
    )
    deduplicated_df = spark.read.parquet(f"{output_dir}/clean_clicks")
    assert collect_sorted(deduplicated_df.select("click_time")) == [
        (at(-5),),
        (at(0),),
        (at(30 * DAY_SECONDS),),
    ]


def test_late_install_clears_blacklist_flag(spark, tmp_path, output_dir):
    source = StreamInputFolder(spark, tmp_path, "train_clicks")
    table = counts.live_blacklist_table(spark, output_dir)
    source.process(
        [click(n) for n in range(50)], counts.start_live_blacklist, output_dir
    )
    assert collect_sorted(table.read()) == [(1, 50, 0, at(49), True)]
    source.process(
        [click(0), click(-1, is_attributed=1)], counts.start_live_blacklist, output_dir
    )
    assert collect_sorted(table.read()) == [(1, 51, 1, at(49), False)]


def test_burst_alert_is_written_immediately_and_updated_by_late_clicks(
    spark, tmp_path, output_dir
):
    source = StreamInputFolder(spark, tmp_path, "test_clicks")
    table = counts.burst_alerts_table(spark, output_dir)
    burst = [click(30 * n, click_id=n) for n in range(20)]
    source.process(
        [*burst, click(DAY_SECONDS, click_id=20)], counts.start_burst_alerts, output_dir
    )
    assert collect_sorted(table.read()) == [(1, at(0), 20)]
    late_clicks = [burst[0], click(599, click_id=21), click(600, click_id=22)]
    source.process(late_clicks, counts.start_burst_alerts, output_dir)
    assert collect_sorted(table.read()) == [(1, at(0), 21)]


def test_late_clicks_merge_and_extend_journeys(spark, tmp_path, output_dir):
    source = StreamInputFolder(spark, tmp_path, "test_clicks")
    table = journeys.journeys_table(spark, output_dir)

    def process_clicks_at(*seconds: int) -> list[tuple]:
        source.process(
            [click(s, click_id=s) for s in seconds], journeys.start_journeys, output_dir
        )
        return collect_sorted(
            table.read().select("journey_start", "journey_end", "clicks")
        )

    assert process_clicks_at(0, 3600, 9000) == [
        (at(s), at(s), 1) for s in (0, 3600, 9000)
    ]
    assert process_clicks_at(1800, 0) == [(at(0), at(3600), 3), (at(9000), at(9000), 1)]
    assert process_clicks_at(-1800, 7199) == [
        (at(-1800), at(3600), 4),
        (at(7199), at(7199), 1),
        (at(9000), at(9000), 1),
    ]


def test_clicks_and_predictions_match_in_either_arrival_order(
    spark, tmp_path, output_dir
):
    click_source, prediction_source = (
        StreamInputFolder(spark, tmp_path, name)
        for name in ("test_clicks", "prediction_lines")
    )

    def process_batch(click_ids: list[int], prediction_lines: list[str]) -> list[tuple]:
        click_source.drop([click(click_id=click_id) for click_id in click_ids])
        prediction_source.drop(numbered_lines(prediction_lines))
        await_queries(
            scoring.start_matching(
                click_source.feed, prediction_source.feed, output_dir
            )
        )
        return [
            row[:2] for row in collect_sorted(scoring.read_matches(spark, output_dir))
        ]

    assert process_batch([1, 3], ["2,0.2000000000", "3,0.3000000000"]) == [(3, 0.3)]
    later_lines = ["1,0.1000000000", "3,0.3000000000", "3,0.4000000000"]
    assert process_batch([2, 3], later_lines) == [
        (1, 0.1),
        (2, 0.2),
        (3, 0.3),
        (3, 0.4),
    ]


def test_skewed_click_id_is_distributed_across_tasks(spark, tmp_path, output_dir):
    lines = numbered_lines([f"1,0.{n:010}" for n in range(900)])
    data_dir = write_tables(
        tmp_path, test_clicks=[click(click_id=1)], prediction_lines=lines
    )
    matches_df = scoring.stream_match_predictions(spark, data_dir, output_dir)
    assert_matches_sql(matches_df, scoring.stream_match_predictions, data_dir)
    rows_per_file_df = matches_df.groupBy(input_file_name()).count()
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect())
        < 900 / REPLAY_BATCHES / 2
    )


def test_matcher_stores_each_click_once(spark, tmp_path, output_dir):
    click_source, prediction_source = (
        StreamInputFolder(spark, tmp_path, name)
        for name in ("test_clicks", "prediction_lines")
    )
    click_source.drop([click(click_id=click_id) for click_id in range(50)])
    prediction_source.drop(numbered_lines(["1,0.1000000000"]))
    query = scoring.start_matching(
        click_source.feed, prediction_source.feed, output_dir
    )
    await_queries(query)
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsUpdated for operator in state_operators) == 51
    assert spark.read.parquet(f"{output_dir}/match_arrivals").count() == 51


def test_batches_above_broadcast_threshold_are_matched_correctly(
    spark, awkward_dir, output_dir
):
    with session_settings(spark, {BROADCAST_ROWS.key: "1", HOT_KEY_ROWS.key: "2"}):
        matches_df = scoring.stream_match_predictions(spark, awkward_dir, output_dir)
    assert_matches_sql(matches_df, scoring.stream_match_predictions, awkward_dir)


def test_restarted_scorer_does_not_recompute_history(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path, train_clicks=[click()], test_clicks=[click(click_id=1)]
    )
    history_files_by_run = []
    for _ in range(2):
        assert scoring.stream_score_clicks(spark, data_dir, output_dir).count() == 1
        history_files_by_run.append(
            sorted(Path(output_dir, "history").rglob("*.parquet"))
        )
    assert (
        history_files_by_run[0] and history_files_by_run[0] == history_files_by_run[1]
    )


def test_malformed_stream_lines_are_quarantined(spark, tmp_path, output_dir):
    source = StreamInputFolder(spark, tmp_path, "click_lines")
    lines = [click_line(click()), "a made-up broken line", None]
    source.process(numbered_lines(lines), counts.start_line_quarantine, output_dir)
    malformed_df = spark.read.parquet(
        quarantine_path(output_dir, "malformed_stream_lines")
    )
    assert collect_sorted(malformed_df.select("line_id", "line_text")) == [
        (1, lines[1]),
        (2, None),
    ]


def test_online_model_predicts_before_training_and_resumes_after_failure(
    spark, learnable_dir, output_dir
):
    uninterrupted_rows = collect_sorted(
        model_refresh.stream_model_refresh(spark, learnable_dir)
    )
    with stopping_at(files, "publish_json", call=2):
        model_refresh.stream_model_refresh(spark, learnable_dir, output_dir)
    resumed_df = model_refresh.stream_model_refresh(spark, learnable_dir, output_dir)
    assert collect_sorted(resumed_df) == [
        pytest.approx(row) for row in uninterrupted_rows
    ]

    metrics = as_pandas(resumed_df).sort_values("batch")
    clicks_sql = "SELECT DISTINCT * FROM train_clicks WHERE app + device + os + channel IS NOT NULL"
    assert metrics.clicks.sum() == len(query_duckdb(learnable_dir, clicks_sql))
    assert metrics.auc.iloc[0] == 0.5 and metrics.auc.iloc[1:].min() > 0.8
    last_batch = metrics.iloc[-1]
    assert last_batch.mean_probability == pytest.approx(
        last_batch.installs / last_batch.clicks, rel=0.2
    )

    saved_model = LinearModel(model_refresh.live_model_table(spark, output_dir).read())
    holdout_scores = as_pandas(
        saved_model.score(read_table(spark, learnable_dir, "train_sample"))
    )
    assert pairwise_auc(holdout_scores.is_attributed, holdout_scores.probability) > 0.8
