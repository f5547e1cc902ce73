"""Deduplicate the labelled click log and measure how much data is removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clicksieve.operators.cleaning import deduplicate_with_counts
from clicksieve.schemas import LABELLED_CLICK_COLUMNS
from clicksieve.sources.tables import read_table


def dedup_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated train clicks, each with its raw row count."""
    return deduplicate_with_counts(read_table(spark, data_dir, "train_clicks"))


def dedup_effect_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each channel's traffic is removed by deduplication.

    Identical clicks within one second may be genuine, so review channels with a high removal rate.
    """
    raw = read_table(spark, data_dir, "train_clicks")
    # A click's rows with a null install time are identical, so only the few others need distinct().
    has_null_time = F.max(col("attributed_time").isNull().cast("int")).alias("variants")
    clicks = raw.groupBy(*LABELLED_CLICK_COLUMNS).agg(
        count("*").alias("copies"), has_null_time
    )
    rows_with_time = (
        raw.dropna(subset="attributed_time").distinct().withColumn("variants", lit(1))
    )
    row_count = col("copies")
    is_install = col("is_attributed") == 1
    return (
        clicks.unionByName(rows_with_time, allowMissingColumns=True)
        .groupBy("channel")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.sum("variants").alias("distinct_rows"),
            count(row_count).alias("clicks"),
            F.sum(row_count * col("is_attributed")).alias("raw_installs"),
            count(when(is_install, row_count)).alias("installs"),
            F.max(row_count).alias("most_copies"),
            ((F.sum(row_count) - count(row_count)) / F.sum(row_count)).alias(
                "removed_share"
            ),
        )
    )
