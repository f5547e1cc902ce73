"""SQL expressions for reading MLlib vectors without densifying sparse ones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    get,
    size,
    transform,
    unwrap_udt,
    when,
)


def vector_size(vector: Column) -> Column:
    """Return the size of a sparse or dense vector."""
    fields = unwrap_udt(vector)
    return coalesce(fields["size"], size(fields["values"]))


def one_hot_index(vector: Column) -> Column:
    """Return the active index of a sparse one-hot vector, or null if it is all zeros."""
    return get(unwrap_udt(vector)["indices"], 0)


def nonzero_positions(vector: Column) -> Column:
    """Return the indices of an assembled vector's nonzero entries in ascending order."""
    fields = unwrap_udt(vector)
    dense_indices = transform(
        fields["values"], lambda value, index: when(value != 0, index)
    )
    return coalesce(fields["indices"], array_compact(dense_indices))


def nonzero_entries(vector: Column) -> Column:
    """Return the values at ``nonzero_positions``."""
    return array_remove(unwrap_udt(vector)["values"], 0.0)
