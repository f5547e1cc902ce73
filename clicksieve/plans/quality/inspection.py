"""Data profiling for the raw tables: shape, null counts and train/test drift."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from clicksieve.operators.cleaning import distinct_clicks
from clicksieve.operators.profiling import (
    describe_table,
    count_nulls_by_column,
    table_shape,
)
from clicksieve.schemas import INPUT_TABLES, IP_AND_CATEGORIES
from clicksieve.session import run_concurrently
from clicksieve.sources.reports import write_report
from clicksieve.sources.tables import read_table, table_path, cast_to_schema
from clicksieve.sources.workspace import output_folder

RAW_CLICK_TABLES = ("train_clicks", "test_clicks", "train_sample", "test_sample")


def _profile_table(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> DataFrame:
    raw = spark.read.parquet(table_path(data_dir, name))
    typed = cast_to_schema(raw, INPUT_TABLES[name], name)
    write_report(spark, output_dir, f"{name}_layout", describe_table(raw))
    return table_shape(typed).select(lit(name).alias("table_name"), "*")


def profile_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each raw click table's shape before and after cleaning, and its time range.

    Also writes a report of each table's columns, types, nullability and first five rows.
    """
    output_dir = output_folder(spark, output_dir, "profile_raw_tables")
    actions = (
        partial(_profile_table, spark, data_dir, output_dir, n)
        for n in RAW_CLICK_TABLES
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, actions))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the deduplicated train and test clicks."""
    train, test = (
        count_nulls_by_column(
            distinct_clicks(read_table(spark, data_dir, name))
        ).select(lit(name).alias("table_name"), "*")
        for name in ("train_clicks", "test_clicks")
    )
    return train.unionByName(test)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in IPs and category codes between the train and test clicks.

    Returns, per column, the counts of shared, train-only and test-only values, the number of test
    clicks with a value unseen in training, and the total variation distance of the distributions.
    """
    columns = list(IP_AND_CATEGORIES)
    exploded_codes = posexplode(array(*columns)).alias("column", "code")
    train, test = (
        distinct_clicks(read_table(spark, data_dir, name)).select(exploded_codes)
        for name in ("train_clicks", "test_clicks")
    )
    counts = (
        train.withColumn("in_train", lit(1))
        .union(test.withColumn("in_train", lit(0)))
        .dropna(subset="code")
        .groupBy("column", "code")
        .agg(F.sum("in_train").alias("train"), F.sum(1 - col("in_train")).alias("test"))
    )
    # One row for each of the five columns.
    totals = counts.groupBy("column").agg(
        F.sum("train").alias("train_total"), F.sum("test").alias("test_total")
    )
    in_train = col("train") > 0
    in_test = col("test") > 0
    share_diff = try_divide("train", "train_total") - try_divide("test", "test_total")
    distance = F.sum(F.abs(share_diff)) / 2
    # A placeholder row per column ensures that all-null columns still appear in the result.
    placeholders = spark.range(len(columns), numPartitions=1).toDF("column")
    return (
        counts.join(broadcast(totals), "column")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(lit(columns)[col("column").cast("int")].alias("column_name"))
        .agg(
            count_if(in_train & in_test).alias("shared_codes"),
            count_if(in_train & ~in_test).alias("train_only_codes"),
            count_if(~in_train & in_test).alias("test_only_codes"),
            F.sum(when(~in_train, col("test")).otherwise(0)).alias(
                "unseen_test_clicks"
            ),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )
