"""Index category codes by frequency, one-hot encode them and assemble feature vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    row_number,
)

from clicksieve.functions.codes import (
    code_key,
    explode_code_keys,
    pack_code,
    unpack_code,
)
from clicksieve.functions.vectors import one_hot_index
from clicksieve.operators.joins import attach_lookup
from clicksieve.schemas import CATEGORIES, NUMERIC_FEATURES, VECTOR_FEATURES
from clicksieve.sources.tables import write_table

CODE_INDEX_SCHEMA = (
    "column_name string, code int, clicks bigint, label_index int, all_zero boolean"
)


def union_category_codes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the category columns of the train and test clicks."""
    return train.select(*CATEGORIES).union(test.select(*CATEGORIES))


def count_codes(clicks: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Count ``clicks`` per ``column_name`` and non-null ``code`` in a single pass."""
    counts = (
        clicks.select(explode_code_keys(categories))
        .dropna()
        .groupBy("code_key")
        .count()
    )
    return counts.select(*unpack_code(col("code_key")), col("count").alias("clicks"))


def rank_codes(clicks: DataFrame) -> DataFrame:
    """Index each category's non-null codes from 0 by descending frequency, then in string order.

    This matches the ordering of MLlib's ``StringIndexer`` but returns a table. ``all_zero`` flags
    each category's last code, which has no one-hot position. The ranking window processes only one
    row per code.
    """
    return _add_label_index(count_codes(clicks))


def _add_label_index(codes: DataFrame, *leading_sort_keys: Column) -> DataFrame:
    frequency_window = Window.partitionBy("column_name").orderBy(
        *leading_sort_keys, desc("clicks"), col("code").cast("string")
    )
    return codes.withColumns(
        {
            "label_index": row_number().over(frequency_window) - 1,
            "all_zero": lead("code").over(frequency_window).isNull(),
        }
    )


def attach_code_values(
    clicks: DataFrame,
    code_table: DataFrame,
    value_col: str,
    lookup_rows: int,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Add ``<category>_<value_col>`` from a lookup table keyed by ``column_name`` and ``code``."""
    join_key = pack_code(col("column_name"), col("code")).alias("code_key")
    lookup = code_table.select(join_key, value_col)
    for category in categories:
        keyed = clicks.withColumn("code_key", code_key(category))
        joined = attach_lookup(keyed, lookup, ["code_key"], lookup_rows=lookup_rows)
        clicks = joined.select(
            *clicks.columns, col(value_col).alias(f"{category}_{value_col}")
        )
    return clicks


def add_code_counts(
    clicks: DataFrame, categories: Sequence[str], max_codes: int
) -> DataFrame:
    """Add ``<category>_click_count``, the number of clicks per code; null for null codes."""
    counts = count_codes(clicks, categories).withColumnRenamed("clicks", "code_clicks")
    joined = attach_code_values(clicks, counts, "code_clicks", max_codes, categories)
    return joined.withColumnsRenamed(
        {f"{c}_code_clicks": f"{c}_click_count" for c in categories}
    )


@dataclass(frozen=True)
class CodeIndex:
    """Persisted code-to-index mappings for the four categories, with their cardinalities."""

    table: DataFrame
    code_counts: Mapping[str, int]

    @classmethod
    def fit(cls, clicks: DataFrame, path: str) -> "CodeIndex":
        """Fit all four mappings in a single pass over the clicks and write them to ``path``."""
        return cls._of(write_table(rank_codes(clicks), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CodeIndex":
        """Load a previously saved index from ``path``."""
        return cls._of(spark.read.schema(CODE_INDEX_SCHEMA).parquet(path))

    @classmethod
    def _of(cls, table: DataFrame) -> "CodeIndex":
        counts = [
            count_if(col("column_name") == name).alias(name) for name in CATEGORIES
        ]
        return cls(table, table.agg(*counts).first().asDict())

    def extend(self, clicks: DataFrame, path: str) -> "CodeIndex":
        """Append unseen codes after the existing ones and write the extended index to ``path``."""
        new_codes = count_codes(clicks).join(
            self.table, ["column_name", "code"], "left_anti"
        )
        codes = self.table.unionByName(new_codes, allowMissingColumns=True)
        return self._of(
            write_table(_add_label_index(codes, asc_nulls_last("label_index")), path)
        )

    @property
    def size(self) -> int:
        """The total number of codes across all four categories."""
        return sum(self.code_counts.values())

    @property
    def widths(self) -> dict[str, int]:
        """The length of each category's one-hot vector."""
        return {
            category: max(self.code_counts[category] - 1, 0) for category in CATEGORIES
        }

    def add_indexes(self, clicks: DataFrame) -> DataFrame:
        """Add ``<category>_index``, which is null for null or unseen codes."""
        indexes = self.table.withColumnRenamed("label_index", "index")
        return attach_code_values(clicks, indexes, "index", self.size)

    def add_codes(self, df: DataFrame) -> DataFrame:
        """Add each category's raw code by decoding its one-hot vector."""
        reverse_lookup = self.table.select(
            "column_name", col("label_index").alias("code"), col("code").alias("raw")
        )
        indexes = {
            category: coalesce(one_hot_index(col(f"{category}_vector")), lit(width))
            for category, width in self.widths.items()
        }
        decoded = attach_code_values(
            df.withColumns(indexes), reverse_lookup, "raw", self.size
        )
        return decoded.drop(*CATEGORIES).withColumnsRenamed(
            {f"{c}_raw": c for c in CATEGORIES}
        )

    def add_vectors(self, clicks: DataFrame) -> DataFrame:
        """Add the one-hot ``<category>_vector``, which is null for null or unseen codes.

        Each code's vector is built once and then looked up, instead of being built for every click.
        """
        for category, count in self.code_counts.items():
            clicks = attach_lookup(
                clicks, self._vectors(category), [category], lookup_rows=count
            )
        return clicks

    def _vectors(self, category: str) -> DataFrame:
        width = self.widths[category]
        vector_col = f"{category}_vector"
        # Declaring the cardinality in the metadata lets the encoder fit without scanning the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
        codes = self.table.where(col("column_name") == category).select(
            col("code").alias(category),
            col("label_index").alias("index", metadata=metadata),
        )
        if not width:
            # MLlib's encoder rejects single-code categories, so build the empty vector directly.
            empty_vector = array_to_vector(array().cast("array<double>"))
            vector = empty_vector.alias(
                vector_col, metadata={"ml_attr": {"num_attrs": 0}}
            )
            return codes.select(category, vector)
        encoder = OneHotEncoder(inputCol="index", outputCol=vector_col).fit(codes)
        return encoder.transform(codes).drop("index")


def assemble_features(
    df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Add ``features``: the numeric columns, then the four one-hot vectors. Fails on nulls."""
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *VECTOR_FEATURES], outputCol="features"
    )
    return assembler.transform(df)
