"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "x",
    "\n\nline\n",
    "é😀  nbsp\x0bvt\x00nul sep",
    "1 2 3",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from rows and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id bigint, text string")


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def read_column_by_key(
    data_dir: str, table_name: str = "documents", column: str = "text"
) -> dict:
    """Read one column of an input table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def words_in(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Generates random words, sentences and lines that are unlikely to collide."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.random.choices(string.ascii_lowercase, k=6))
            for _ in range(count)
        ]

    def sentence(self, num_words: int = 12) -> str:
        return f"{' '.join(self.words(num_words)).capitalize()}."

    def lines(self, count: int) -> list[str]:
        return [self.sentence() for _ in range(count)]

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            [words[index]] = self.words(1)
        return " ".join(words)
