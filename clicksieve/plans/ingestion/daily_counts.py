"""Click counts per IP, device and app, updated incrementally in daily batches."""

import datetime
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clicksieve.operators.features import COUNT_KEY
from clicksieve.operators.joins import keep_matching
from clicksieve.operators.totals import aggregate_by_ip
from clicksieve.schemas import LABELLED_CLICK_COLUMNS
from clicksieve.session import partition_by_keys
from clicksieve.sources.reports import read_report, write_report
from clicksieve.sources.stored import KeyedTable, checksum
from clicksieve.sources.tables import read_table, write_table
from clicksieve.sources.workspace import output_folder, scratch_folder

log = logging.getLogger(__name__)

STORED_COUNTS_SCHEMA = (
    "ip bigint, device int, app int, clicks bigint, click_count double, active_days bigint,"
    " last_date date"
)


def click_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``incremental_click_counts``."""
    return KeyedTable(
        spark, f"{output_dir}/click_counts", STORED_COUNTS_SCHEMA, COUNT_KEY
    )


def upsert_daily_counts(
    target: KeyedTable, daily_counts: DataFrame, day: datetime.date
) -> None:
    """Upsert one day of ``count_by_day`` into the target table, unless it is already applied.

    Only keys with clicks on that day are looked up and written.
    """
    if day.isoformat() in target.applied_batches():
        return
    batch = daily_counts.where(col("click_date") == day).select(
        *COUNT_KEY,
        "clicks",
        lit(1).alias("active_days"),
        col("click_date").alias("last_date"),
    )
    key_count = batch.count()
    key_filter = partial(
        keep_matching, wanted=batch.select(*COUNT_KEY), wanted_rows=key_count
    )
    combined = target.read(key_filter).select(batch.columns).union(batch)
    updated = (
        partition_by_keys(combined, COUNT_KEY, 2 * key_count)
        .groupBy(*COUNT_KEY)
        .agg(
            F.sum("clicks").alias("clicks"),
            F.log(F.sum("clicks")).alias("click_count"),
            F.sum("active_days").alias("active_days"),
            F.max("last_date").alias("last_date"),
        )
    )
    target.upsert(day.isoformat(), updated)


def _click_date() -> Column:
    return col("click_time").cast("date").alias("click_date")


def _compute_daily_checksums(raw: DataFrame) -> dict[str, dict]:
    """Compute each day's row count and checksum in one scan, without shuffling the raw rows."""
    stats = (
        raw.groupBy(_click_date())
        .agg(F.count("*"), checksum(LABELLED_CLICK_COLUMNS))
        .collect()
    )
    return {
        day.isoformat(): {"rows": count, "checksum": str(digest)}
        for day, count, digest in stats
    }


def _write_applied_days_report(
    raw: DataFrame, applied_days: list[str], output_dir: str
) -> None:
    """Record row counts and checksums for new days, and report applied days whose input changed."""
    spark = raw.sparkSession
    source_stats = _compute_daily_checksums(raw)
    applied_stats = {
        day: read_report(spark, output_dir, f"days/{day}") for day in applied_days
    }
    for day in source_stats.keys() - applied_stats.keys():
        write_report(spark, output_dir, f"days/{day}", source_stats[day])
    late_days = {
        day: {"rows_applied": stats["rows"], "rows_skipped": source_stats[day]["rows"]}
        for day, stats in applied_stats.items()
        if source_stats.get(day, stats) != stats
    }
    write_report(spark, output_dir, "late_days", late_days)
    if late_days:
        log.warning(
            "rows of days that are already applied were not counted: %s", late_days
        )


def count_by_day(raw: DataFrame) -> DataFrame:
    """Count distinct clicks per ``click_date`` and non-null IP, device and app."""
    totals = aggregate_by_ip(
        raw.dropna(subset=list(COUNT_KEY)), by=["device", "app", _click_date()]
    )
    return totals.drop("installs")


def incremental_click_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored click counts, committing one day at a time.

    Only unapplied days are aggregated, in a single pass, so an interrupted run resumes where it
    stopped. A day is treated as complete once applied, and upserts are idempotent: the last day is
    replayed at the end, as in a scheduler retry, and is a no-op. Applied days whose input has since
    changed are skipped and listed in the ``late_days`` report.
    """
    output_dir = output_folder(spark, output_dir, "incremental_click_counts")
    target = click_counts_table(spark, output_dir)
    raw = read_table(spark, data_dir, "train_clicks")
    applied_days = target.applied_batches()
    _write_applied_days_report(raw, applied_days, output_dir)
    pending = raw.where(
        ~_click_date().isin([datetime.date.fromisoformat(day) for day in applied_days])
    )
    with scratch_folder(spark) as scratch_dir:
        daily_counts = write_table(
            count_by_day(pending), f"{scratch_dir}/days", ["click_date"]
        )
        days = sorted(
            day for (day,) in daily_counts.select("click_date").distinct().collect()
        )
        for day in days + days[-1:]:
            upsert_daily_counts(target, daily_counts, day)
    return target.read()
