"""Historical install rate features for train and test clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clicksieve.operators.addresses import per_address
from clicksieve.operators.rates import (
    RATE_FEATURES,
    add_address_past,
    add_gateway_past,
    add_past_rates,
)
from clicksieve.schemas import LABELLED_CLICK_COLUMNS
from clicksieve.sources.tables import read_table
from clicksieve.sources.workspace import checkpoint_rows


def past_install_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test clicks with install rates over prior days by IP and category code."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_clicks", "test_clicks")
    )
    # Only test rows have a click_id, so they are never deduplicated against train rows.
    clicks = train.unionByName(test, allowMissingColumns=True)
    rates = add_past_rates(
        checkpoint_rows(per_address(clicks, add_address_past, add_gateway_past))
    )
    source = when(col("click_id").isNull(), "train").otherwise("test").alias("source")
    return rates.select(
        source, "click_id", *LABELLED_CLICK_COLUMNS, "overall_rate", *RATE_FEATURES
    )
