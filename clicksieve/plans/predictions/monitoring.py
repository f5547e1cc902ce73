"""Model drift monitoring on clicks that are not yet labelled."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from clicksieve.functions.codes import explode_code_keys, unpack_code
from clicksieve.operators.cleaning import split_complete
from clicksieve.operators.features import clicks_with_features
from clicksieve.operators.joins import attach_lookup
from clicksieve.operators.linear_model import LinearModel
from clicksieve.sources.tables import read_table
from clicksieve.sources.workspace import checkpoint_rows

# Log-odds are clipped to this magnitude to bound the number of bins.
MAX_BIN = 15

# Added to each bin's click count to keep the logarithm finite when a bin is empty in one period.
_SMOOTHING = 0.5


def new_codes_after_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find app, device, os and channel codes in ``later_clicks`` that were unseen in training.

    No model can have learned these codes. Returns each code's distinct click and IP counts, and its
    first and last click times. Nulls are not counted as codes or IPs.
    """
    train, later = (
        read_table(spark, data_dir, name) for name in ("train_clicks", "later_clicks")
    )
    known_codes = checkpoint_rows(train.select(explode_code_keys()).dropna().distinct())
    exploded = later.select("click_id", "ip", "click_time", explode_code_keys()).dropna(
        subset="code_key"
    )
    joined = attach_lookup(
        exploded, known_codes.withColumn("is_known", lit(True)), ["code_key"]
    )
    # Deduplicate after filtering, when only a few rows remain.
    unseen = joined.where(col("is_known").isNull()).distinct()
    code_stats = unseen.groupBy("code_key").agg(
        count("*").alias("clicks"),
        count_distinct("ip").alias("addresses"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    )
    return code_stats.select(*unpack_code(col("code_key")), "*").drop("code_key")


def _share(clicks: Column) -> Column:
    return try_divide(clicks, F.sum(clicks).over(Window.partitionBy()))


def compute_population_stability(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare the ``log_odds`` of two periods in unit-width bins, labelled by lower bound.

    Returns both periods' click counts and shares for each non-empty bin, and ``instability``, its
    contribution to the population stability index (PSI). If a period has no clicks, its shares and
    ``instability`` are null.
    """
    clipped = least(greatest("log_odds", lit(-MAX_BIN)), lit(MAX_BIN))
    score_bin = floor(clipped).cast("int")
    is_later = col("is_later")
    combined = earlier.select(score_bin, lit(False)).union(
        later.select(score_bin, lit(True))
    )
    bins = (
        combined.toDF("band", "is_later")
        .groupBy("band")
        .agg(
            count_if(~is_later).alias("earlier_clicks"),
            count_if(is_later).alias("later_clicks"),
        )
    )
    periods = ("earlier", "later")
    bins = bins.withColumns({f"{p}_share": _share(col(f"{p}_clicks")) for p in periods})
    expected, actual = (_share(col(f"{p}_clicks") + _SMOOTHING) for p in periods)
    has_both_periods = col("earlier_share").isNotNull() & col("later_share").isNotNull()
    psi_term = when(has_both_periods, (actual - expected) * log(actual / expected))
    return bins.withColumn("instability", psi_term)


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the stored model's scores between ``test_clicks`` and ``later_clicks``.

    Each table's complete clicks are scored with features from that table alone, then compared by
    ``compute_population_stability``. A PSI above 0.25 is a common trigger for retraining.
    """
    model = LinearModel(read_table(spark, data_dir, "model_weights"))

    def score_table(name: str) -> DataFrame:
        complete, _ = split_complete(
            clicks_with_features(read_table(spark, data_dir, name))
        )
        return model.score(complete)

    return compute_population_stability(
        score_table("test_clicks"), score_table("later_clicks")
    )
