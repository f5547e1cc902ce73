"""Jobs that build and update the IP and device blacklists and measure their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when
from pyspark.sql.types import StructType

from clicksieve.operators.blacklists import (
    MIN_SUSPECT_CLICKS,
    Blacklists,
    is_suspect,
    update_ip_blacklist,
)
from clicksieve.operators.cleaning import distinct_clicks
from clicksieve.operators.totals import aggregate_by_ip, click_totals, aggregate_traffic
from clicksieve.schemas import IP_BLACKLIST
from clicksieve.sources.stored import SnapshotTable, content_digest
from clicksieve.sources.tables import read_table, write_table
from clicksieve.sources.workspace import output_folder

STORED_IP_BLACKLIST_SCHEMA = StructType(list(IP_BLACKLIST)).add("outcome", "string")


def flag_ips_without_installs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_clicks: int = MIN_SUSPECT_CLICKS,
) -> DataFrame:
    """Write the IPs that have a high click count and no installs."""
    output_dir = output_folder(spark, output_dir, "flag_ips_without_installs")
    aggregates = [
        count_distinct("app").alias("apps"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    ]
    ip_totals = aggregate_by_ip(
        read_table(spark, data_dir, "train_clicks"), aggregates=aggregates
    )
    flagged_ips = ip_totals.where(is_suspect(min_clicks)).drop("installs")
    return write_table(flagged_ips, f"{output_dir}/flagged_ips")


def flag_devices_without_installs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_clicks: int = MIN_SUSPECT_CLICKS,
) -> DataFrame:
    """Write device types with a high click count and no installs, reconciled with the blacklist.

    ``status`` is ``new`` if a device is flagged only by the click data, ``confirmed`` if it is also
    blacklisted, and ``unconfirmed`` if it is only blacklisted.
    """
    output_dir = output_folder(spark, output_dir, "flag_devices_without_installs")
    raw = read_table(spark, data_dir, "train_clicks")
    device_totals = aggregate_traffic(raw.dropna(subset="device"), by="device")
    blacklist = (
        read_table(spark, data_dir, "device_blacklist")
        .select("device")
        .dropna()
        .distinct()
    )
    suspect = is_suspect(min_clicks)
    listed = col("listed")
    status = (
        when(suspect & listed, "confirmed")
        .when(suspect, "new")
        .when(listed, "unconfirmed")
    )
    flagged_devices = (
        device_totals.join(blacklist.withColumn("listed", lit(True)), "device", "full")
        .select("device", status.alias("status"), "clicks", "installs", "ips")
        .dropna(subset="status")
        .fillna(0)
    )
    return write_table(flagged_devices, f"{output_dir}/flagged_devices")


def read_blacklists(spark: SparkSession, data_dir: str) -> Blacklists:
    """Read the active IP and device blacklists used to screen clicks."""
    return Blacklists(
        read_table(spark, data_dir, "ip_blacklist"),
        read_table(spark, data_dir, "device_blacklist"),
    )


def blacklist_effect_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks each blacklist would block and the resulting lost installs, per channel."""
    clicks = distinct_clicks(read_table(spark, data_dir, "train_clicks"))
    is_blocked = col("ip_listed") | col("device_listed")
    return (
        read_blacklists(spark, data_dir)
        .mark(clicks)
        .groupBy("channel")
        .agg(
            *click_totals(),
            count_if("ip_listed").alias("ip_blocked"),
            count_if("device_listed").alias("device_blocked"),
            count_if(is_blocked).alias("blocked"),
            count_if(is_blocked & (col("is_attributed") == 1)).alias("lost_installs"),
        )
    )


def apply_clicks_to_ip_list(
    blacklist: SnapshotTable, raw: DataFrame, min_clicks: int = MIN_SUSPECT_CLICKS
) -> None:
    """Update the stored IP blacklist with a batch of raw labelled clicks.

    Batches are identified by content hash, so replaying one from any source is idempotent.
    """
    batch_id = content_digest(raw)
    if batch_id not in blacklist.applied_batches():
        blacklist.replace(
            batch_id, update_ip_blacklist(blacklist.read(), raw, min_clicks)
        )


def upsert_ip_blacklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_clicks: int = MIN_SUSPECT_CLICKS,
) -> DataFrame:
    """Insert, update and delete entries in the stored IP blacklist based on the train clicks.

    The first run seeds the table from ``ip_blacklist``. Updates are atomic: readers see either the
    old snapshot or the new one.
    """
    output_dir = output_folder(spark, output_dir, "upsert_ip_blacklist")
    blacklist = SnapshotTable(
        spark, f"{output_dir}/ip_blacklist", STORED_IP_BLACKLIST_SCHEMA
    )
    if not blacklist.latest().number:
        initial_df = read_table(spark, data_dir, "ip_blacklist")
        blacklist.replace(
            "starting list", initial_df.withColumn("outcome", lit("unchanged"))
        )
    apply_clicks_to_ip_list(
        blacklist, read_table(spark, data_dir, "train_clicks"), min_clicks
    )
    return blacklist.read()
