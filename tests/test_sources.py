"""Tests for schema-validated reads, line formats, and the workspace."""

import itertools
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicksieve.errors import ConfigurationError, SchemaError
from clicksieve.schemas import RAW_TEST
from clicksieve.session import session_settings
from clicksieve.sources import files
from clicksieve.sources.stages import Stage, run_stages
from clicksieve.sources.tables import read_table, write_table
from clicksieve.sources.workspace import (
    checkpoint_rows,
    output_folder,
    scratch_folder,
    shared_root,
)
from tests.checks import collect_sorted
from tests.tables import START, make_dataframe


def write_test_clicks(folder: Path, **overrides: pa.Array | None) -> None:
    columns = {name: pa.array([1], "int16") for name in RAW_TEST.names}
    columns |= {"click_time": pa.array([START]), **overrides}
    included_columns = {
        name: values for name, values in reversed(columns.items()) if values is not None
    }
    pq.write_table(pa.table(included_columns), folder / "test_clicks.parquet")


def test_read_table_applies_declared_column_order_and_types(spark, tmp_path):
    utc_timestamps = pa.array([START.replace(tzinfo=timezone.utc)])
    write_test_clicks(tmp_path, click_time=utc_timestamps, extra=pa.array(["ignored"]))
    df = read_table(spark, tmp_path, "test_clicks")
    assert df.schema.simpleString() == RAW_TEST.simpleString()
    assert collect_sorted(df) == [(1, 1, 1, 1, 1, 1, START)]


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    write_test_clicks(tmp_path, ip=None, app=pa.array(["1"]), os=pa.array([1], "int64"))
    with pytest.raises(
        SchemaError, match="ip is missing.*app is string, not int.*os is bigint"
    ):
        read_table(spark, tmp_path, "test_clicks")


def test_write_table_overwrites_all_partitions_even_in_dynamic_mode(spark, output_dir):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in (1, 2):
            written_df = write_table(
                make_dataframe(spark, [(5, day)], "n int, day int"), output_dir, ["day"]
            )
    assert collect_sorted(written_df) == [(5, 2)]


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_shared_folder():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first, second = (output_folder(cluster_session, None, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/clicksieve/job-") and first != second


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_root(make_fake_session("yarn", {}))


def test_checkpointed_dataframe_is_readable_after_source_is_deleted(spark):
    with scratch_folder(spark) as scratch_dir:
        checkpointed_df = checkpoint_rows(
            write_table(spark.range(3), f"{scratch_dir}/source")
        )
    assert not files.exists(spark, scratch_dir)
    assert collect_sorted(checkpointed_df) == [(0,), (1,), (2,)]


def test_stage_reruns_only_when_files_or_manifest_change(spark, tmp_path):
    source, intermediate, result = (
        tmp_path / name for name in ("source", "middle", "result")
    )

    def make_copy_stage(name: str, input_path: Path, output_path: Path) -> Stage:
        def copy() -> None:
            output_path.write_text(input_path.read_text())

        return Stage(name, copy, [str(input_path)], [str(output_path)])

    def run() -> list[str]:
        stages = [
            make_copy_stage("first", source, intermediate),
            make_copy_stage("second", intermediate, result),
        ]
        return run_stages(spark, str(tmp_path), stages)

    source.write_text("clicks")
    assert run() == ["first", "second"]
    assert run() == []
    result.write_text("cli")
    assert run() == ["second"]
    source.write_text("more clicks")
    assert run() == ["first", "second"]
    files.write_json(spark, f"{tmp_path}/stages/second.json", {})
    assert run() == ["second"]
    assert result.read_text() == "more clicks"
