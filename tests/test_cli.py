"""Tests for the CLI and for keeping it and the README in sync with the job catalog."""

from pathlib import Path

import pytest

from clicksieve.catalog import JOBS
from clicksieve.cli import build_parser, main
from tests.checks import collect_sorted
from tests.tables import click, write_tables


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for args in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(args)
    assert "--min-clicks" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_passes_options_to_job_and_writes_result(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, train_clicks=[click(0), click(1), click(ip=2)])
    options = [
        "--min-clicks",
        "2",
        "--output-dir",
        output_dir,
        "--result",
        f"{output_dir}/rows",
    ]
    assert main(["flag_ips_without_installs", data_dir, *options]) == 0
    for table in ("rows", "flagged_ips"):
        assert collect_sorted(
            spark.read.parquet(f"{output_dir}/{table}").select("ip")
        ) == [(1,)]


def test_result_does_not_overwrite_existing_directory(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, train_clicks=[click()])
    assert main(["dedup_clicks", data_dir, "--result", data_dir]) == 1
    assert "already exists" in capsys.readouterr().err
    assert Path(data_dir, "train_clicks.parquet").exists()


def test_expected_job_error_is_reported_on_stderr(spark, empty_dir, capsys):
    assert main(["class_weighted_rows", empty_dir]) == 1
    assert "no labelled click is positive" in capsys.readouterr().err
