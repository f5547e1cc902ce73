"""Bit-pack a category and one of its codes into a single integer, the code key.

This lets one aggregation count the codes of all categories, and one broadcast lookup cover them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, pmod, shiftleft, shiftright

from clicksieve.functions.constants import typed_literal
from clicksieve.schemas import CATEGORIES

_CATEGORY_BITS = (len(CATEGORIES) - 1).bit_length()


def pack_code(category: Column, code: Column) -> Column:
    """Pack a category name and code into a key; null if the code is null or the name unknown."""
    index_map = typed_literal(
        {name: i for i, name in enumerate(CATEGORIES)}, "map<string, int>"
    )
    return shiftleft(code.cast("long"), _CATEGORY_BITS) + index_map[category]


def code_key(category: str) -> Column:
    """Return the packed key for the value in the given categorical column."""
    return pack_code(lit(category), col(category))


def explode_code_keys(categories: Sequence[str] = CATEGORIES) -> Column:
    """Explode each click into one row per category, with the packed key in ``code_key``."""
    return explode(array(*map(code_key, categories))).alias("code_key")


def unpack_code(key: Column) -> list[Column]:
    """Unpack a key into ``column_name`` and ``code`` columns."""
    category_index = pmod(key, 2**_CATEGORY_BITS).cast("int")
    return [
        typed_literal(CATEGORIES, "array<string>")[category_index].alias("column_name"),
        shiftright(key, _CATEGORY_BITS).cast("int").alias("code"),
    ]
