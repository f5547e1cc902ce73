"""Standalone jobs for the time and count features and their variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicksieve.operators.encoding import add_code_counts, count_codes
from clicksieve.operators.features import (
    add_time_features,
    clicks_with_address_count,
    clicks_with_counts,
    clicks_with_features,
    first_click_date,
)
from clicksieve.schemas import (
    COUNT_FEATURES,
    IP_AND_CATEGORIES,
    OPTIONAL_COUNTS,
    TIME_FEATURES,
)
from clicksieve.sources.tables import read_table

# Columns shared by train and test clicks before encoding, in a fixed order.
COMBINED_LAYOUT = (
    *IP_AND_CATEGORIES,
    *TIME_FEATURES,
    "click_count",
    "source",
    "is_attributed",
    "click_id",
    "ip_click_count",
)


def combined_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union train and test clicks, with raw category codes and numeric features computed per table.

    ``click_id`` is set to 0 for train clicks and ``is_attributed`` to 0 for test clicks. ``source``
    identifies the input table.
    """
    train = clicks_with_features(read_table(spark, data_dir, "train_clicks"))
    test = clicks_with_features(read_table(spark, data_dir, "test_clicks"))
    train = train.withColumns({"source": lit("train"), "click_id": lit(0).cast("long")})
    test = test.withColumns({"source": lit("test"), "is_attributed": lit(0)})
    return train.unionByName(test).select(*COMBINED_LAYOUT)


def shared_origin_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time features for test clicks, using a day index shared with the train clicks."""
    train = read_table(spark, data_dir, "train_clicks")
    test = read_table(spark, data_dir, "test_clicks")
    origin = first_click_date(
        train.select("click_time").union(test.select("click_time"))
    )
    clicks = test.select("click_id", "click_time").distinct()
    return add_time_features(clicks, origin).select("click_id", *TIME_FEATURES)


def single_column_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train click with separate click counts for its ip, channel, os and app."""
    raw = read_table(spark, data_dir, "train_clicks")
    num_codes = count_codes(raw, OPTIONAL_COUNTS).count()
    return add_code_counts(clicks_with_address_count(raw), OPTIONAL_COUNTS, num_codes)


def pooled_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count features for test clicks over the combined train and test traffic.

    Key matching is null-safe, so every click gets both features.
    """
    train = read_table(spark, data_dir, "train_clicks")
    test = read_table(spark, data_dir, "test_clicks")
    # Only test rows have a click_id, so they are never deduplicated against train rows.
    pooled = clicks_with_counts(
        train.unionByName(test, allowMissingColumns=True), null_safe=True
    )
    return pooled.dropna(subset="click_id").select("click_id", *COUNT_FEATURES)
