"""Sessionization of each user's clicks into journeys separated by an inactivity gap.

Time is bucketed into slots as long as the maximum gap. All of a user's clicks in one slot belong to
the same journey, so they can be pre-aggregated before sorting. The window that merges the slots
then processes at most one row per user and slot, regardless of click volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    size,
)

from clicksieve.functions.clock import seconds_between, time_slot
from clicksieve.operators.addresses import per_address
from clicksieve.schemas import USER_KEY

SESSION_GAP_SECONDS = 1800


def click_spans(
    clicks: DataFrame, pause_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate clicks by user and time slot, dropping rows with a null in the user key.

    Each span has its first and last click time, a ``clicks`` count and any extra aggregates.
    """
    slot = time_slot(col("click_time"), pause_seconds)
    return (
        clicks.dropna(subset=list(USER_KEY))
        .groupBy(*USER_KEY, slot.alias("slot"))
        .agg(
            F.min("click_time").alias("journey_start"),
            F.max("click_time").alias("journey_end"),
            count("*").alias("clicks"),
            *aggregates,
        )
        .drop("slot")
    )


def number_journeys(spans: DataFrame, pause_seconds: int) -> DataFrame:
    """Add ``journey_number`` (1-based per user) and ``opens`` (true for a journey's first span).

    The spans may overlap or contain each other.
    """
    user_window = Window.partitionBy(*USER_KEY).orderBy("journey_start")
    prev_max_end = F.max("journey_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = seconds_between(prev_max_end, col("journey_start")) <= pause_seconds
    flagged = spans.withColumn("opens", ~within_gap.eqNullSafe(True))
    return flagged.withColumn("journey_number", count_if("opens").over(user_window))


def aggregate_journey_spans(
    numbered_spans: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the output of ``number_journeys`` into one row per journey."""
    return numbered_spans.groupBy(*USER_KEY, "journey_number").agg(
        F.min("journey_start").alias("journey_start"),
        F.max("journey_end").alias("journey_end"),
        F.sum("clicks").alias("clicks"),
        *aggregates,
    )


def sessionize_clicks(
    raw_df: DataFrame, pause_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the click, install and distinct app counts of each journey in a raw labelled log."""

    def merge_spans(spans: DataFrame, apps: Column) -> DataFrame:
        totals = F.sum("is_attributed").alias("installs"), size(apps).cast(
            "long"
        ).alias("apps")
        return aggregate_journey_spans(number_journeys(spans, pause_seconds), *totals)

    def sessionize_by_click(clicks: DataFrame) -> DataFrame:
        time = col("click_time")
        spans = clicks.withColumns(
            {"journey_start": time, "journey_end": time, "clicks": lit(1)}
        )
        return merge_spans(spans, collect_set("app"))

    def sessionize_by_slot(clicks: DataFrame, num_partitions: int) -> DataFrame:
        # The set grows with the number of distinct app codes, not the slot's click count.
        totals = F.sum("is_attributed").alias("is_attributed"), collect_set(
            "app"
        ).alias("apps")
        spans = click_spans(clicks, pause_seconds, *totals).repartition(
            num_partitions, *USER_KEY
        )
        return merge_spans(spans, array_distinct(flatten(collect_list("apps"))))

    return per_address(
        raw_df.dropna(subset=list(USER_KEY)), sessionize_by_click, sessionize_by_slot
    )
