"""Numeric click features: time components and per-IP click counts."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofmonth,
    hour,
    lit,
    log,
    minute,
    second,
    when,
)

from clicksieve.functions.rows import any_null
from clicksieve.operators.addresses import Step, per_address
from clicksieve.operators.cleaning import distinct_clicks
from clicksieve.operators.joins import GROUP_ROWS, attach_groups, summarise_groups

# Grouping key for the click_count feature.
COUNT_KEY = ("ip", "device", "app")


def first_click_date(clicks: DataFrame) -> Column:
    """Return the earliest click date as a scalar subquery that reads only ``click_time``."""
    return clicks.agg(F.min("click_time").cast("date")).scalar()


def add_time_features(
    clicks: DataFrame, origin: Column | datetime.date | None
) -> DataFrame:
    """Add the five time features. ``time_index`` counts calendar days from ``origin``."""
    return clicks.withColumns(
        {
            "time_index": datediff(col("click_time").cast("date"), lit(origin)),
            "second_of_minute": second("click_time"),
            "minute_of_hour": minute("click_time"),
            "hour_of_day": hour("click_time"),
            "day_of_month": dayofmonth("click_time"),
        }
    )


def _count_in_windows(keys: Sequence[str], clicks: DataFrame) -> DataFrame:
    return clicks.withColumns(
        {
            GROUP_ROWS: count("*").over(Window.partitionBy(*keys)),
            "address_rows": count("*").over(Window.partitionBy("ip")),
        }
    )


def _count_and_join(keys: Sequence[str], clicks: DataFrame, tasks: int) -> DataFrame:
    """Join group and IP counts to the clicks, summing pre-aggregated groups to avoid IP skew."""
    ip_count = F.sum(GROUP_ROWS).over(Window.partitionBy("ip"))
    group_counts = summarise_groups(clicks, keys).withColumn("address_rows", ip_count)
    return attach_groups(clicks, group_counts, keys, tasks)


def _with_group_sizes(raw: DataFrame, keys: Sequence[str], clean: Step) -> DataFrame:
    """Clean a raw log and add per-IP and per-group row counts. ``keys`` must start with ``ip``."""
    return per_address(
        raw, partial(_count_in_windows, keys), partial(_count_and_join, keys), clean
    )


def clicks_with_address_count(raw: DataFrame) -> DataFrame:
    """Deduplicate a raw log and add ``ip_click_count``, which is null when ``ip`` is null."""
    ip_click_count = when(col("ip").isNotNull(), col(GROUP_ROWS))
    clicks = _with_group_sizes(raw, ["ip"], distinct_clicks)
    return clicks.withColumn("ip_click_count", ip_click_count).drop(
        GROUP_ROWS, "address_rows"
    )


def clicks_with_counts(
    raw: DataFrame, clean: Step = distinct_clicks, *, null_safe: bool = False
) -> DataFrame:
    """Clean a raw log and add the two count features, computed from the same log.

    ``click_count`` is the natural log of the number of clicks per IP, device and app;
    ``ip_click_count`` is the number of clicks per IP. Each is null if any of its keys is null,
    unless ``null_safe`` is set, which treats null as a regular key value.
    """
    click_count = log(GROUP_ROWS)
    ip_click_count = col("address_rows")
    if not null_safe:
        click_count = when(~any_null(COUNT_KEY), click_count)
        ip_click_count = when(col("ip").isNotNull(), ip_click_count)
    return (
        _with_group_sizes(raw, COUNT_KEY, clean)
        .withColumns({"click_count": click_count, "ip_click_count": ip_click_count})
        .drop(GROUP_ROWS, "address_rows")
    )


def clicks_with_features(raw: DataFrame) -> DataFrame:
    """Deduplicate a raw log and add the time and count features, computed from the same log."""
    return add_time_features(clicks_with_counts(raw), first_click_date(raw))
