"""Clean and deduplicate raw click logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clicksieve.functions.rows import any_null
from clicksieve.schemas import IP_AND_CATEGORIES


def drop_install_time(raw: DataFrame) -> DataFrame:
    """Drop ``attributed_time``, which leaks the label and is unavailable at scoring time."""
    return raw.drop("attributed_time")


def distinct_clicks(raw: DataFrame) -> DataFrame:
    """Drop the install time and deduplicate on the remaining columns, leaving one row per click."""
    return drop_install_time(raw).distinct()


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct_clicks``, adding each click's raw row count as ``copies``."""
    df = drop_install_time(raw)
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def split_complete(
    df: DataFrame, columns: Sequence[str] = IP_AND_CATEGORIES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with no nulls in ``columns`` and those with at least one."""
    has_null = any_null(columns)
    return df.where(~has_null), df.where(has_null)
