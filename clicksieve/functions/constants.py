"""Embed small Python collections in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal of the given SQL type.

    ``F.lit`` would build an expression for every element. This sends the value to the JVM once and
    is constant-folded before execution, so the generated code does not depend on the values.
    """
    return from_json(lit(json.dumps(value, default=str)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame without the Python worker that ``createDataFrame`` requires."""
    return spark.tvf.inline(typed_literal(rows, f"array<struct<{schema}>>"))
