"""Helpers for starting streaming queries and writing to idempotent sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clicksieve.session import core_count, is_local_mode, session_defaults
from clicksieve.sources import files
from clicksieve.sources.stored import StoredTable
from clicksieve.sources.tables import write_table
from clicksieve.sources.workspace import scratch_folder

_STATE_STORE = "spark.sql.streaming.stateStore"
_PROVIDER = f"{_STATE_STORE}.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _rocksdb_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        _PROVIDER: _ROCKSDB_PROVIDER,
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }
    if is_local_mode(spark):
        # Local state stores run in the driver JVM, which can hang on exit if one is still open.
        return settings | {f"{_STATE_STORE}.unloadOnCommit": "true"}
    return settings | {f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true"}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``.

    ``every`` is the trigger interval, e.g. ``"1 minute"``. Without it, the query processes all
    available data and stops. Unless the session overrides these defaults, state is stored in
    RocksDB with one partition per core.
    """
    defaults = {"spark.sql.shuffle.partitions": str(core_count(spark))}
    if spark.conf.get(_PROVIDER, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
        defaults |= _rocksdb_settings(spark)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the config can be restored immediately.
    with session_defaults(spark, defaults):
        return writer.option(
            "checkpointLocation", f"{output_dir}/checkpoints/{name}"
        ).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def make_idempotent_batch_handler(
    table: StoredTable, apply_batch: Callable[[str, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that applies a batch unless it is already committed."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if table.latest().batch == str(batch_id):
            # A replayed batch must still be evaluated so that the query's state is updated.
            batch.write.format("noop").mode("append").save()
        else:
            apply_batch(str(batch_id), batch)

    return handle_batch


@contextmanager
def stored_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch to temporary storage for a sink that reads it more than once.

    Caching is not enough: recomputing the batch would reopen the query's state stores, which
    RocksDB does not allow while another task holds them.
    """
    with scratch_folder(batch.sparkSession) as temp_dir:
        yield write_table(batch, f"{temp_dir}/batch")


def append_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Append a batch to a Parquet table as its own partition, which is overwritten on retry."""
    df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the ``schema`` columns from a stream's output, which is empty until the first write."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(schema.names)
