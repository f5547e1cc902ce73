"""Row-wise expressions over multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the columns is null."""
    return reduce(operator.or_, (col(column).isNull() for column in columns))


def row_sum(terms: Iterable[Column]) -> Column:
    """Sum the terms row-wise, returning null if any term is null."""
    return reduce(operator.add, terms)


def deterministic_uniform(columns: Iterable[str], seed: int) -> Column:
    """Hash the seed and column values to a uniform number in [0, 1).

    Unlike ``rand``, the result is stable across retries, repartitioning and clusters.
    """
    row_hash = xxhash64(lit(seed).cast("long"), *columns)
    return shiftrightunsigned(row_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
