"""Data profiling of the processed tables before model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from clicksieve.functions.vectors import vector_size
from clicksieve.operators.profiling import describe_table
from clicksieve.plans.features.tables import (
    SOURCES,
    FeatureTables,
    ensure_feature_tables,
)
from clicksieve.sources.reports import write_report
from clicksieve.sources.workspace import output_folder


def _column_stats(position: int, name: str, data_type: str) -> Column:
    size = F.max(vector_size(col(name))) if data_type == "vector" else lit(None)
    return struct(
        lit(position).alias("position"),
        lit(name).alias("column_name"),
        lit(data_type).alias("data_type"),
        count("*").alias("row_count"),
        count_if(col(name).isNull()).alias("null_rows"),
        size.cast("int").alias("vector_size"),
    )


def _profile_table(tables: FeatureTables, source: str) -> DataFrame:
    df = tables.read(source)
    table_name = f"processed_{source}{tables.suffix}"
    write_report(
        tables.spark, tables.folder, f"{table_name}_layout", describe_table(df)
    )
    stats = array(*(_column_stats(i, *column) for i, column in enumerate(df.dtypes)))
    summary = df.agg(stats.alias("facts"))
    return summary.select(lit(table_name).alias("table_name"), inline("facts"))


def profile_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    suffix: str = "",
) -> DataFrame:
    """Return the type, row count, null count and vector size per column of both processed tables.

    A null here makes the click unusable for every model. The first five rows of each table are
    written to a report.
    """
    output_dir = output_folder(spark, output_dir, "profile_feature_tables")
    tables = ensure_feature_tables(spark, data_dir, output_dir, suffix=suffix)
    train_profile, test_profile = (_profile_table(tables, source) for source in SOURCES)
    return train_profile.unionByName(test_profile)
