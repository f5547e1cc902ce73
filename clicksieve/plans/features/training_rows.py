"""Jobs that split, sample and weight model training data."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.cleaning import distinct_clicks, split_complete
from clicksieve.operators.features import add_time_features, clicks_with_features
from clicksieve.operators.sampling import (
    SEED,
    TRAIN_FRACTION,
    add_random_split,
    add_split,
    sample_parquet_rows,
)
from clicksieve.operators.weighting import (
    add_class_weights,
    class_weighted_moments,
    require_classes,
    with_label,
)
from clicksieve.schemas import NUMERIC_FEATURES
from clicksieve.sources.tables import read_table, table_path, write_table
from clicksieve.sources.workspace import output_folder


def class_weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train clicks with class weights that balance the positive and negative classes.

    Raises ``MissingClassError`` if there are no installs.
    """
    clicks = distinct_clicks(read_table(spark, data_dir, "train_clicks"))
    return add_class_weights(with_label(clicks))


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    by_position: bool = False,
) -> DataFrame:
    """Assign each train click to training or validation, using the same split as the model jobs.

    With ``by_position``, use Spark's ``randomSplit`` instead, which depends on the partitioning.
    """
    clicks = distinct_clicks(read_table(spark, data_dir, "train_clicks"))
    if by_position:
        return add_random_split(clicks, train_share, seed)
    time_features_df = add_time_features(clicks, origin=None)
    return add_split(time_features_df, train_share, seed).select(
        *clicks.columns, "split"
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class-weighted means and standard deviations for standardising numeric features.

    Raises ``MissingClassError`` if either class is absent from the valid clicks.
    """
    raw = with_label(read_table(spark, data_dir, "train_clicks"))
    require_classes(split_complete(raw)[0])
    valid_df, _ = split_complete(clicks_with_features(raw))
    return class_weighted_moments(valid_df, NUMERIC_FEATURES)


def write_ten_percent_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Write a 10% random sample of the raw test rows as ``test_10_percent``, for trial runs."""
    output_dir = output_folder(spark, output_dir, "write_ten_percent_sample")
    sample = sample_parquet_rows(read_table(spark, data_dir, "test_clicks"), seed=seed)
    return write_table(sample, table_path(output_dir, "test_10_percent"))
