"""Versioned Parquet tables with atomic, exactly-once batch updates.

Each update is written to a new directory. A small commit file then records the batch ID and the
directories that make up the table. A run that fails before committing leaves the table unchanged.
Files are never overwritten or deleted, so readers of earlier versions are unaffected.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, xxhash64
from pyspark.sql.types import StructType

from clicksieve.errors import ConcurrentWriteError
from clicksieve.session import partition_by_keys
from clicksieve.sources import files

COMPACTION_THRESHOLD = 16


@dataclass(frozen=True)
class Commit:
    """A table version: the batch that produced it and the data directory of each part."""

    number: int = 0
    batch: str | None = None
    parts: dict[str, str] = field(default_factory=dict)


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the columns that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *(col(column).isNull() for column in columns)]
    return F.sum(xxhash64(*hash_inputs).cast("decimal(20)"))


def content_digest(df: DataFrame) -> str:
    """Return a content-based batch ID that is independent of row order and storage location."""
    row_count, hash_sum = df.agg(F.count("*"), checksum(df.columns)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class StoredTable:
    """Base class that manages the commit log and data directories. Supports a single writer."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._loaded = {0: Commit()}

    def latest(self) -> Commit:
        """Return the latest commit, or commit 0 if the table has never been written."""
        return self._load(self._commit_count())

    def applied_batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [self._load(index + 1).batch for index in range(self._commit_count())]

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs, for retention cleanup."""
        referenced = {
            part_dir.partition("/")[0] for part_dir in self.latest().parts.values()
        }
        names = files.list_names(self.spark, f"{self.path}/data")
        return [self._data_path(name) for name in names if name not in referenced]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _commit_count(self) -> int:
        """Count commits by binary search, since a long-running stream creates too many to list."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _load(self, version: int) -> Commit:
        if version not in self._loaded:
            self._loaded[version] = Commit(
                **files.read_json(self.spark, self._commit_path(version))
            )
        return self._loaded[version]

    def _data_path(self, part_dir: str) -> str:
        return f"{self.path}/data/{part_dir}"

    def _scan(self, part_dirs: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._data_path, part_dirs))

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        dir_name = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(self._data_path(dir_name))
        return dir_name

    def _commit(self, previous: Commit, batch_id: str, parts: dict[str, str]) -> None:
        commit = Commit(previous.number + 1, batch_id, parts)
        if not files.publish_json(
            self.spark, self._commit_path(commit.number), asdict(commit)
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed while batch {batch_id} was being written"
            )


class SnapshotTable(StoredTable):
    """A table for infrequent large batches, supporting append and full or partition overwrite.

    Reads are plain Parquet scans.
    """

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        parts = self.latest().parts
        selected = (
            parts
            if partitions is None
            else [name for name in partitions if name in parts]
        )
        return self._scan((parts[name] for name in selected), self.schema)

    def replace(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        previous = self.latest()
        self._commit(
            previous, batch_id, {"all": self._write(df.select(self.schema.names))}
        )

    def append(self, batch_id: str, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        previous = self.latest()
        dir_name = self._write(df.select(self.schema.names))
        self._commit(previous, batch_id, previous.parts | {dir_name: dir_name})

    def replace_partitions(
        self, batch_id: str, df: DataFrame, partition_col: Column
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched."""
        previous = self.latest()
        partitioned_df = df.select(*self.schema.names, partition_col.alias("part"))
        dir_name = self._write(partitioned_df.hint("rebalance", "part"), "part")
        names = files.list_names(self.spark, self._data_path(dir_name))
        new_parts = {name.removeprefix("part="): f"{dir_name}/{name}" for name in names}
        self._commit(previous, batch_id, previous.parts | new_parts)


class KeyedTable(StoredTable):
    """A merge-on-read table for frequent small batches that write only changed rows.

    Reads return the latest row per key. Once there are ``compact_after`` parts, the newer ones are
    compacted so that read cost does not grow with the table's history. A part is only rewritten
    once the later parts together reach its size. Files are sorted by ``sort_by`` to enable data
    skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.sort_by = list(sort_by)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, applying an optional key-column filter before the shuffle."""
        changes = self._changes(self.latest())
        latest_df = self._newest(
            key_filter(changes) if key_filter else changes, changes.count()
        )
        return latest_df.where(~col("_removed")).select(self.schema.names)

    def upsert(
        self, batch_id: str, df: DataFrame, is_removal: Column | bool = False
    ) -> None:
        """Upsert rows, or delete their keys where ``is_removal`` is true. Keys must be unique."""
        previous = self.latest()
        changes = df.select(*self.schema.names, lit(is_removal).alias("_removed"))
        changes = changes.withColumn("_commit", lit(previous.number + 1))
        retained = previous.parts
        if len(retained) >= self.compact_after:
            retained = self._outweighing_parts(previous)
            to_compact = Commit(
                parts={k: v for k, v in previous.parts.items() if k not in retained}
            )
            prior_changes = self._changes(to_compact)
            changes = self._newest(
                prior_changes.unionByName(changes), prior_changes.count()
            )
            # Keep tombstones as long as an older part may still contain the deleted keys.
            changes = changes if retained else changes.where(~col("_removed"))
        if self.sort_by:
            changes = changes.sortWithinPartitions(self.sort_by)
        self._commit(
            previous,
            batch_id,
            retained | {str(previous.number + 1): self._write(changes)},
        )

    def _outweighing_parts(self, commit: Commit) -> dict[str, str]:
        """Return the oldest parts that are each larger than all later parts combined.

        These are excluded from compaction. The last part is never returned.
        """
        sizes = [
            files.size(self.spark, self._data_path(part))
            for part in commit.parts.values()
        ]
        count = 0
        while count < len(sizes) - 1 and sizes[count] > sum(sizes[count + 1 :]):
            count += 1
        return dict(list(commit.parts.items())[:count])

    def _changes(self, commit: Commit) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_commit", "integer")
        )
        return self._scan(commit.parts.values(), schema)

    def _newest(self, changes: DataFrame, row_count: int) -> DataFrame:
        value_cols = [column for column in changes.columns if column not in self.keys]
        agg_exprs = [max_by(column, "_commit").alias(column) for column in value_cols]
        return (
            partition_by_keys(changes, self.keys, row_count)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
        )
