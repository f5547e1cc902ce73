"""Column expressions for processing full texts inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Catalyst would inline a plain column into array lambdas and recompute it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting existing columns with the same names.

    The struct is computed once per row, even if a later filter uses one of its fields.
    """
    expanded_fields = inline(array(struct_col))
    passthrough_cols = df.drop(*df.select(expanded_fields).columns).columns
    return df.select(
        *(col("`" + name.replace("`", "``") + "`") for name in passthrough_cols),
        expanded_fields
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def extract_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regex pattern."""
    return regexp_count(text, lit(pattern)).cast("long")


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum an integer-valued ``func`` over an array. Return 0 for an empty array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def content_hash(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the content."""
    return unhex(sha2(content, 256))
