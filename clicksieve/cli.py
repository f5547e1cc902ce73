"""Command-line interface with one subcommand per job and one option per job setting."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clicksieve.catalog import JOBS, Job
from clicksieve.errors import ClicksieveError
from clicksieve.sources import files


def _add_setting_option(
    parser: argparse.ArgumentParser, setting: inspect.Parameter
) -> None:
    flag = f"--{setting.name.replace('_', '-')}"
    default = setting.default
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="+", default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)r"
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--result", help="write the returned rows to this new Parquet folder"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "output_dir":
            parser.add_argument(
                "--output-dir", help="folder for the job's tables and reports"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_setting_option(parser, parameter)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "clicksieve", description="Click-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clicksieve").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"clicksieve {job_name}").getOrCreate()
    if result_path and files.exists(spark, result_path):
        print(
            f"{job_name} was not started: {result_path} already exists", file=sys.stderr
        )
        return 1
    try:
        result_df = JOBS[job_name](spark, **options)
    except ClicksieveError as error:
        print(f"{job_name} stopped: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
    return 0
