"""Side outputs of a job: metrics reports and quarantined rows."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clicksieve.errors import RejectedRowsError
from clicksieve.sources import files
from clicksieve.sources.tables import write_table

log = logging.getLogger(__name__)


def report_path(output_dir: str, name: str) -> str:
    """Return the path of the named report."""
    return f"{output_dir}/reports/{name}.json"


def write_report(
    spark: SparkSession, output_dir: str, name: str, stats: Mapping[str, Any]
) -> None:
    """Log a job's metrics and write them to a JSON report in its output directory."""
    log.info("%s: %s", name, json.dumps(stats, default=str))
    files.write_json(spark, report_path(output_dir, name), stats)


def read_report(spark: SparkSession, output_dir: str, name: str) -> dict[str, Any]:
    """Read the metrics written by ``write_report``."""
    return files.read_json(spark, report_path(output_dir, name))


def quarantine_path(output_dir: str, name: str) -> str:
    """Return the path of the named quarantine table."""
    return f"{output_dir}/quarantine/{name}"


def quarantine(
    df: DataFrame, output_dir: str, name: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite a Parquet quarantine table with the rejected rows and read it back.

    In strict mode, raise ``RejectedRowsError`` with the table's path if any rows were written.
    """
    path = quarantine_path(output_dir, name)
    quarantined_df = write_table(df, path)
    if strict and (count := quarantined_df.count()):
        raise RejectedRowsError(
            f"strict mode: {count} rows were rejected as {name}; see {path}"
        )
    return quarantined_df
