"""Tests for tables that commit each batch atomically and exactly once."""

import random

import pytest
from pyspark.sql.functions import col

from clicksieve.errors import ConcurrentWriteError
from clicksieve.sources import files
from clicksieve.sources.stored import Commit, KeyedTable, SnapshotTable, content_digest
from tests.checks import collect_sorted
from tests.failures import stopping_at
from tests.tables import make_dataframe

KEY_VALUE_SCHEMA = "key int, value int"


def test_failure_before_commit_preserves_previous_snapshot(spark, output_dir):
    table = SnapshotTable(spark, output_dir, KEY_VALUE_SCHEMA)
    assert collect_sorted(table.read()) == []
    table.replace("first", make_dataframe(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    with stopping_at(files, "publish_json"):
        table.replace("second", make_dataframe(spark, [(2, 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [(1, 1)]
    assert table.applied_batches() == ["first"]
    assert len(table.unused_folders()) == 1


def test_unchanged_partitions_are_not_rewritten(spark, output_dir):
    table = SnapshotTable(spark, output_dir, KEY_VALUE_SCHEMA)
    table.replace_partitions(
        "first",
        make_dataframe(spark, [(1, 1), (2, 2), (2, 3)], KEY_VALUE_SCHEMA),
        col("key"),
    )
    previous_df = table.read()
    unchanged_files = table.read(["1"]).inputFiles()
    table.replace_partitions(
        "second", make_dataframe(spark, [(2, 4), (3, 5)], KEY_VALUE_SCHEMA), col("key")
    )
    assert collect_sorted(table.read()) == [(1, 1), (2, 4), (3, 5)]
    assert table.read(["1", "absent"]).inputFiles() == unchanged_files
    assert collect_sorted(previous_df) == [(1, 1), (2, 2), (2, 3)]


def test_stale_writer_raises_concurrent_write_error(spark, output_dir, monkeypatch):
    first_writer, stale_writer = (
        SnapshotTable(spark, output_dir, KEY_VALUE_SCHEMA) for _ in range(2)
    )
    monkeypatch.setattr(stale_writer, "latest", Commit)
    first_writer.replace("fast", make_dataframe(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace("slow", make_dataframe(spark, [(2, 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted(first_writer.read()) == [(1, 1)]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, output_dir):
    table = KeyedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    rng, expected = random.Random(3), {}
    for batch_id in range(6):
        keys = rng.sample([None, *range(6)], 4)
        changes = [
            (key, rng.choice([None, batch_id]), rng.random() < 0.3) for key in keys
        ]
        table.upsert(
            str(batch_id),
            make_dataframe(spark, changes, f"{KEY_VALUE_SCHEMA}, gone boolean"),
            col("gone"),
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert dict(collect_sorted(table.read())) == expected
        assert len(table.latest().parts) <= 2


def test_small_batches_are_compacted_without_rewriting_large_table(spark, output_dir):
    table = KeyedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    table.upsert(
        "large",
        make_dataframe(spark, [(key, key) for key in range(9000)], KEY_VALUE_SCHEMA),
    )
    large_part = table.latest().parts["1"]
    for key in range(3):
        table.upsert(
            str(key),
            make_dataframe(spark, [(key, -1)], KEY_VALUE_SCHEMA),
            is_removal=key == 0,
        )
    assert list(table.latest().parts.values())[:-1] == [large_part]
    assert collect_sorted(table.read().where("key < 4")) == [(1, -1), (2, -1), (3, 3)]


def test_appended_batches_accumulate(spark, output_dir):
    table = SnapshotTable(spark, output_dir, KEY_VALUE_SCHEMA)
    for batch_id in range(2):
        table.append(
            str(batch_id), make_dataframe(spark, [(1, batch_id)], KEY_VALUE_SCHEMA)
        )
    assert collect_sorted(table.read()) == [(1, 0), (1, 1)]


def test_content_digest_depends_on_rows_but_not_their_order(spark):
    def digest(*rows: tuple) -> str:
        return content_digest(make_dataframe(spark, rows, KEY_VALUE_SCHEMA))

    assert digest((1, 2), (3, 4)) == digest((3, 4), (1, 2))
    assert (
        len(
            {
                digest(),
                digest((1, None)),
                digest((None, 1)),
                digest((1, None), (1, None)),
            }
        )
        == 4
    )
