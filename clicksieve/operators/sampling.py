"""Hash-based splits and samples that are reproducible across runs and clusters.

``randomSplit`` and ``sample`` depend on partitioning and row order, so their results vary with the
number of files and cores. Here each row is assigned by a hash of its values, without a shuffle.
Only ``sample_parquet_rows`` also hashes the row's location, so it changes if the files do.
``add_random_split`` wraps Spark's ``randomSplit`` for comparison with jobs that use it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, when

from clicksieve.functions.rows import deterministic_uniform
from clicksieve.schemas import IP_AND_CATEGORIES, TIME_FEATURES
from clicksieve.sources.workspace import checkpoint_rows

# Seed for all random operations, training fraction, and sample fraction for trial runs.
SEED = 1234
TRAIN_FRACTION = 0.66
SAMPLE_FRACTION = 0.10

# Hash only per-click columns. Counts, vectors and day numbers change when other clicks are added.
SPLIT_HASH_COLUMNS = (
    *IP_AND_CATEGORIES,
    *(name for name in TIME_FEATURES if name != "time_index"),
)


def add_split(
    clicks: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column by hashing ``SPLIT_HASH_COLUMNS``.

    A row is assigned to ``train`` with probability ``train_fraction``, otherwise to ``validation``.
    """
    is_train = deterministic_uniform(SPLIT_HASH_COLUMNS, seed) < train_fraction
    return clicks.withColumn("split", when(is_train, "train").otherwise("validation"))


def add_random_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column using Spark's ``randomSplit``.

    Duplicate rows are assigned independently, and the result depends on partitioning. The input is
    checkpointed first; otherwise the two splits could see different partitions, and a row could end
    up in both or neither.
    """
    splits = checkpoint_rows(df).randomSplit(
        [float(train_fraction), 1.0 - train_fraction], seed
    )
    named_splits = zip(splits, ("train", "validation"))
    train, validation = (
        split.withColumn("split", lit(name)) for split, name in named_splits
    )
    return train.union(validation)


def add_fold(clicks: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, uniform from 0 to ``num_folds - 1``, by hashing ``SPLIT_HASH_COLUMNS``."""
    return clicks.withColumn(
        "fold",
        floor(deterministic_uniform(SPLIT_HASH_COLUMNS, seed) * num_folds).cast("int"),
    )


def sample_parquet_rows(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``fraction``.

    The hash includes the file name and row index, so duplicate rows are sampled independently.
    """
    hash_cols = [*df.columns, "_metadata.file_name", "_metadata.row_index"]
    return df.where(deterministic_uniform(hash_cols, seed) < fraction)
