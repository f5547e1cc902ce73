"""Online logistic regression on the labelled click stream.

Each micro-batch is scored before the model trains on it, so all predictions are out-of-sample.

The model uses no class weights, so its scores can be read as probabilities. It uses only the four
categorical features: the batch model's counts and day indices require a complete log, which an
unbounded stream cannot provide.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.streaming import StreamingQuery

from clicksieve.functions.probability import log_loss
from clicksieve.operators.cleaning import drop_install_time, split_complete
from clicksieve.operators.linear_model import LinearModel, extract_model_terms
from clicksieve.operators.online_learning import (
    MODEL_SCHEMA,
    PRIOR_PRECISION,
    update_model,
)
from clicksieve.operators.ranking import compute_roc_auc
from clicksieve.operators.weighting import with_label
from clicksieve.plans.models.saved import SavedModel
from clicksieve.schemas import CATEGORIES, NUMERIC_FEATURES
from clicksieve.sources.reports import quarantine_path
from clicksieve.sources.stored import SnapshotTable
from clicksieve.sources.workspace import output_folder
from clicksieve.streaming.dedup import deduplicate_stream
from clicksieve.streaming.feeds import replay
from clicksieve.streaming.queries import (
    append_batch,
    make_idempotent_batch_handler,
    read_appended,
    start_query,
    stored_batch,
)


def live_model_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the model table, versioned per batch and usable as a ``model_weights`` table."""
    return SnapshotTable(spark, f"{output_dir}/live_model", MODEL_SCHEMA)


def start_model_refresh(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each new click's prediction to ``forecasts``, then update and save the model."""
    table = live_model_table(feed.sparkSession, output_dir)

    # Commit the model last, so a failed batch is rescored with the same model on retry.
    def score_and_train(batch_id: str, batch_df: DataFrame) -> None:
        with stored_batch(batch_df) as materialized_df:
            valid_df, invalid_df = split_complete(materialized_df, CATEGORIES)
            append_batch(
                invalid_df,
                quarantine_path(output_dir, "null_category_stream"),
                batch_id,
            )
            model = table.read()
            append_batch(
                LinearModel(model).score(valid_df), f"{output_dir}/forecasts", batch_id
            )
            table.replace(batch_id, update_model(model, valid_df))

    clicks = deduplicate_stream(drop_install_time(feed))
    writer = clicks.writeStream.foreachBatch(
        make_idempotent_batch_handler(table, score_and_train)
    )
    return start_query(feed.sparkSession, writer, output_dir, "live_model", every)


def read_forecast_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return per-batch clicks, installs, mean predicted probability, log loss and ROC AUC."""
    schema = "batch bigint, is_attributed int, log_odds double, probability double"
    predictions = with_label(read_appended(spark, f"{output_dir}/forecasts", schema))
    loss = log_loss(col("log_odds"), col("label"), 1 - col("label"))
    loss_df = predictions.groupBy("batch").agg(avg(loss).alias("log_loss"))
    auc_df = compute_roc_auc(
        predictions.withColumnRenamed("probability", "score"), ["batch"]
    )
    return auc_df.join(loss_df, "batch").select(
        "batch",
        (col("positives") + col("negatives")).alias("clicks"),
        col("positives").alias("installs"),
        col("mean_score").alias("mean_probability"),
        "log_loss",
        "auc",
    )


def _initial_terms(model: SavedModel) -> DataFrame:
    terms = extract_model_terms(model.classifier, model.codes).where(
        ~col("term").isin(*NUMERIC_FEATURES)
    )
    return terms.withColumn("precision", lit(PRIOR_PRECISION))


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str = "",
) -> DataFrame:
    """Score each micro-batch of labelled clicks, then update and save the logistic model.

    Returns evaluation metrics per batch. A new stream warm-starts from the logistic model in
    ``model_dir`` if provided; otherwise the initial model predicts 0.5 for every click.
    """
    output_dir = output_folder(spark, output_dir, "stream_model_refresh")
    table = live_model_table(spark, output_dir)
    if model_dir and not table.latest().number:
        table.replace(
            "starting model", _initial_terms(SavedModel.load(spark, model_dir))
        )
    replay(spark, data_dir, ["train_clicks"], output_dir, start_model_refresh)
    return read_forecast_metrics(spark, output_dir)
