"""Streaming deduplication that handles arbitrarily late duplicates."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicksieve.operators.cleaning import drop_install_time
from clicksieve.schemas import CLEAN_TRAIN
from clicksieve.sources.workspace import output_folder
from clicksieve.streaming.feeds import replay
from clicksieve.streaming.queries import read_appended, start_query


def deduplicate_stream(feed: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``keys`` (default: all columns), storing only the keys in state.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all copies of a heavily duplicated
    row would go to one task. Each Arrow batch is deduplicated before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        list(keys or feed.columns)
    )


def start_dedup(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a raw labelled click stream and append it to the ``clean_clicks`` table."""
    clicks = deduplicate_stream(drop_install_time(feed))
    writer = clicks.writeStream.format("parquet").option(
        "path", f"{output_dir}/clean_clicks"
    )
    return start_query(feed.sparkSession, writer, output_dir, "clean_clicks", every)


def stream_dedup_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate labelled clicks as they arrive and append the result to a table."""
    output_dir = output_folder(spark, output_dir, "stream_dedup_clicks")
    replay(spark, data_dir, ["train_clicks"], output_dir, start_dedup)
    return read_appended(spark, f"{output_dir}/clean_clicks", CLEAN_TRAIN)
