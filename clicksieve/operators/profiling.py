"""Profiling of click tables: shape, schema, null counts and time range."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    zeroifnull,
)

from clicksieve.functions.clock import format_timestamp
from clicksieve.operators.cleaning import deduplicate_with_counts, drop_install_time

PREVIEW_ROWS = 5


def describe_table(df: DataFrame, preview_rows: int = PREVIEW_ROWS) -> dict[str, Any]:
    """Return column names, types, nullability and a preview of the first rows for a report."""
    return {
        "columns": [
            {
                "name": field.name,
                "type": field.dataType.simpleString(),
                "nullable": field.nullable,
            }
            for field in df.schema
        ],
        "first_rows": [row.asDict() for row in df.take(preview_rows)],
    }


def _shape_aggregates(raw_df: DataFrame, row_count: Column) -> list[Column]:
    return [
        row_count.alias("row_count"),
        lit(len(raw_df.columns)).alias("column_count"),
        count("*").alias("clean_row_count"),
        lit(len(drop_install_time(raw_df).columns)).alias("clean_column_count"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    ]


def _null_counts(columns: Sequence[str]) -> Column:
    counts = [count_if(col(column).isNull()) for column in columns]
    return map_from_arrays(lit(list(columns)), array(*counts)).alias("null_counts")


def table_shape(raw_df: DataFrame) -> DataFrame:
    """Return one row with the table's shape before and after cleaning, and its time range."""
    shape = deduplicate_with_counts(raw_df).agg(
        *_shape_aggregates(raw_df, zeroifnull(F.sum("copies")))
    )
    return shape.withColumn("first_click_text", format_timestamp(col("first_click")))


def build_cleaning_report(raw_df: DataFrame, clean_df: DataFrame) -> dict[str, Any]:
    """Report shape, time range and null counts from a raw table and its stored cleaned clicks."""
    null_counts = _null_counts(drop_install_time(raw_df).columns)
    return (
        clean_df.agg(
            *_shape_aggregates(raw_df, raw_df.agg(count("*")).scalar()), null_counts
        )
        .first()
        .asDict()
    )


def count_nulls_by_column(clicks: DataFrame) -> DataFrame:
    """Return one row per column with the total click count and that column's null count."""
    totals = clicks.agg(count("*").alias("clicks"), _null_counts(clicks.columns))
    exploded_counts = explode("null_counts").alias("column_name", "null_clicks")
    return totals.select("clicks", exploded_counts).select(
        "column_name", "clicks", "null_clicks"
    )
