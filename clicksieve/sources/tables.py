"""Parquet table I/O with schema validation on read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from clicksieve.errors import SchemaError
from clicksieve.functions.clock import to_utc_ntz
from clicksieve.schemas import INPUT_TABLES

SAMPLE_SUFFIX = "_sample"

# Maps each declared type to the source types that can be cast to it losslessly.
_CONVERTIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def click_table_name(source: str, suffix: str = "") -> str:
    """Return the raw ``train`` or ``test`` table name for a suffix such as ``_sample``."""
    return f"{source}{suffix or '_clicks'}"


def check_schema(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise a ``SchemaError`` listing any columns that are missing or have incompatible types."""
    actual = dict(df.dtypes)
    errors = []
    for field in schema:
        expected = field.dataType.simpleString()
        if field.name not in actual:
            errors.append(f"column {field.name} is missing")
        elif actual[field.name] not in (
            expected,
            *_CONVERTIBLE_TYPES.get(expected, ()),
        ):
            errors.append(
                f"column {field.name} is {actual[field.name]}, not {expected}"
            )
    if errors:
        raise SchemaError(
            f"{name} does not match its declared schema: {'; '.join(errors)}"
        )


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return to_utc_ntz(col(field.name))
    return col(field.name).cast(field.dataType)


def cast_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate the schema, widen numeric types and convert zoned timestamps to UTC NTZ."""
    check_schema(df, schema, name)
    fields_to_cast = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    return df.withColumns({field.name: _cast_field(field) for field in fields_to_cast})


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with the columns, column order and types declared in ``schema``."""
    return cast_to_schema(spark.read.parquet(path), schema, path).select(schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return read_validated_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
