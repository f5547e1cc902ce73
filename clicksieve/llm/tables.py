"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.sources.tables import table_path, cast_to_schema

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema_ddl: str
) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, table_name))
    return cast_to_schema(df, StructType.fromDDL(schema_ddl), table_name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return _read(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return _read(spark, data_dir, "pages", PAGES_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return _read(spark, data_dir, "benchmark", BENCHMARK_SCHEMA)
