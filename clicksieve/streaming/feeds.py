"""Streaming sources that read a Parquet landing directory or replay a stored table."""

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicksieve.errors import ChangedInputError, ConcurrentWriteError
from clicksieve.schemas import INPUT_TABLES
from clicksieve.sources import files
from clicksieve.sources.files import publish_json
from clicksieve.sources.tables import table_path, cast_to_schema
from clicksieve.streaming.queries import await_queries

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory as a stream with the given schema, oldest files first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def _list_source_files(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """Return each file's size and modification time, keyed by its path relative to the table."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table)
    )
    file_stats = files_df.select(
        "path", "length", unix_millis("modificationTime")
    ).collect()
    root = files.qualify_path(spark, table)
    return {path.removeprefix(root): [size, mtime] for path, size, mtime in file_stats}


def _split_into_files(rows: DataFrame, folder: str) -> None:
    """Write rows to enough files for several micro-batches, preserving row order."""
    spark = rows.sparkSession
    rows_per_file = math.ceil(rows.count() / REPLAY_BATCHES)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder, mode="overwrite"
    )
    # The file source orders by modification time, which is nondeterministic with parallel writes.
    for mtime, name in enumerate(
        files.list_names(spark, folder), int(time.time() * 1000)
    ):
        files.set_modification_time(spark, f"{folder}/{name}", mtime)


def _ingest_new_files(spark: SparkSession, data_dir: str, name: str, feed: str) -> int:
    """Copy the table's new files into the feed as one delivery and return the latest delivery ID.

    The manifest in ``receipts`` is written last, so an interrupted delivery is redone on retry.
    """
    source = table_path(data_dir, name)
    manifests = files.list_names(spark, f"{feed}/receipts")
    new_files = _list_source_files(spark, source)
    for manifest in manifests:
        for path, metadata in files.read_json(
            spark, f"{feed}/receipts/{manifest}"
        ).items():
            if new_files.pop(path, metadata) != metadata:
                raise ChangedInputError(
                    f"{source}{path} has changed since the stream took it in;"
                    " deliver new rows in new files, or start over in a new output folder"
                )
    delivery_id = len(manifests) + 1
    if not new_files and not files.exists(spark, f"{feed}/deliveries/{delivery_id}"):
        return delivery_id - 1
    reader = spark.read.option("basePath", str(data_dir))
    schema = INPUT_TABLES[name]
    df = (reader if new_files else reader.schema(schema)).parquet(
        *(source + path for path in new_files)
    )
    df = cast_to_schema(df, schema, source).select(schema.names)
    _split_into_files(df, f"{feed}/deliveries/{delivery_id}")
    if not publish_json(spark, f"{feed}/receipts/{delivery_id}.json", new_files):
        raise ConcurrentWriteError(f"another run is taking {source} into {feed}")
    return delivery_id


def _table_as_feed(
    spark: SparkSession, data_dir: str, name: str, output_dir: str
) -> DataFrame:
    """Read an input table as a stream whose source path stays the same as the table grows."""
    feed = f"{output_dir}/feeds/{name}"
    latest_files = files.list_names(
        spark, f"{feed}/deliveries/{_ingest_new_files(spark, data_dir, name, feed)}"
    )
    files_per_batch = min(
        max(len(latest_files) // REPLAY_BATCHES, 1), MAX_FILES_PER_BATCH
    )
    return read_feed(spark, f"{feed}/deliveries/*", INPUT_TABLES[name], files_per_batch)


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    output_dir: str,
    *starts: Callable[..., StreamingQuery],
) -> None:
    """Replay input tables through ``start_*`` functions to completion, for backfills or testing.

    Reruns process only newly added files. Raises ``ChangedInputError`` if a previously ingested
    file has been modified.
    """
    feeds = [_table_as_feed(spark, data_dir, name, output_dir) for name in tables]
    await_queries(*(start_fn(*feeds, output_dir=output_dir) for start_fn in starts))
