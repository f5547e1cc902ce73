"""Identify suspect IPs and devices, and check clicks against the blacklists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when, zeroifnull

from clicksieve.operators.joins import attach_lookup
from clicksieve.operators.totals import aggregate_by_ip

MIN_SUSPECT_CLICKS = 50


def is_suspect(min_clicks: int = MIN_SUSPECT_CLICKS) -> Column:
    """Match ``click_totals`` rows with at least ``min_clicks`` clicks and no installs."""
    return (col("clicks") >= min_clicks) & (col("installs") == 0)


class Blacklists:
    """IP and device blacklists, with row counts computed once for reuse across batches."""

    def __init__(self, ip_blacklist: DataFrame, device_blacklist: DataFrame):
        self._lists = {"ip": ip_blacklist, "device": device_blacklist}
        self._sizes = {key: entries.count() for key, entries in self._lists.items()}

    def mark(self, clicks: DataFrame) -> DataFrame:
        """Add ``ip_listed`` and ``device_listed``, ignoring null and duplicate list entries."""
        for key, entries in self._lists.items():
            lookup = (
                entries.select(key).distinct().withColumn(f"{key}_listed", lit(True))
            )
            clicks = attach_lookup(clicks, lookup, [key], lookup_rows=self._sizes[key])
        return clicks.fillna(False, ["ip_listed", "device_listed"])


def update_ip_blacklist(
    blacklist: DataFrame, raw: DataFrame, min_clicks: int = MIN_SUSPECT_CLICKS
) -> DataFrame:
    """Merge a batch of raw labelled clicks into the IP blacklist, adding each entry's ``outcome``.

    An install removes an IP from the blacklist. Otherwise, new clicks update a listed IP's entry.
    An unlisted IP is inserted if this batch alone makes it suspect.
    """
    batch_totals = aggregate_by_ip(
        raw, aggregates=[F.max("click_time").alias("latest")]
    )
    was_listed = col("listed_time").isNotNull()
    has_clicks = col("clicks").isNotNull()
    remains_listed = was_listed & (~has_clicks | (col("installs") == 0))
    updated_total = zeroifnull("click_total") + col("clicks")
    outcome = (
        when(~was_listed, "inserted").when(has_clicks, "updated").otherwise("unchanged")
    )
    return (
        blacklist.join(batch_totals, "ip", "full")
        .where(remains_listed | is_suspect(min_clicks))
        .select(
            "ip",
            coalesce("listed_time", "latest").alias("listed_time"),
            greatest("last_click_time", "latest").alias("last_click_time"),
            coalesce(updated_total, "click_total").alias("click_total"),
            "note",
            outcome.alias("outcome"),
        )
    )
