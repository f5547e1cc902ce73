"""Batch scoring from a stored table of model weights, without retraining."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.cleaning import distinct_clicks, split_complete
from clicksieve.operators.features import clicks_with_features
from clicksieve.operators.linear_model import LinearModel
from clicksieve.plans.predictions.files import publish_predictions
from clicksieve.sources.reports import quarantine
from clicksieve.sources.tables import read_table
from clicksieve.sources.workspace import output_folder


def score_raw_clicks(
    raw: DataFrame, model: LinearModel, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Score a raw table of clicks with IDs and write its prediction file.

    Clicks with a null feature are quarantined, but still contribute to other clicks' count features.
    """
    _, incomplete = split_complete(raw)
    quarantine(distinct_clicks(incomplete), output_dir, "null_feature", strict=strict)
    complete, _ = split_complete(clicks_with_features(raw))
    return publish_predictions(model.score(complete), output_dir)


def score_with_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Score the test clicks with the ``model_weights`` table and write the prediction file."""
    output_dir = output_folder(spark, output_dir, "score_with_stored_model")
    raw = read_table(spark, data_dir, "test_clicks")
    model = LinearModel(read_table(spark, data_dir, "model_weights"))
    return score_raw_clicks(raw, model, output_dir, strict=strict)
