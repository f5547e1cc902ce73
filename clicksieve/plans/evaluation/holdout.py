"""Per-model ranking and calibration metrics computed from the ``holdout_scores`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.operators.calibration import (
    calibration_bands,
    confusion_counts,
    fit_platt_scaling,
)
from clicksieve.operators.comparison import compare_paired
from clicksieve.operators.ranking import (
    estimate_roc_auc,
    compute_precision_recall_summary,
    compute_roc_auc,
    compute_roc_curve,
)
from clicksieve.operators.weighting import with_label
from clicksieve.sources.tables import read_table


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rows with a score in [0, 1], excluding null and NaN. Duplicate rows are kept."""
    scores = read_table(spark, data_dir, "holdout_scores")
    return with_label(scores.where(col("score").between(0.0, 1.0)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return compute_roc_auc(_read_valid_scores(spark, data_dir), ["model_name"]).drop(
        "mean_score"
    )


def auc_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and ad channel to show where ranking quality varies."""
    return compute_roc_auc(
        _read_valid_scores(spark, data_dir), ["model_name", "channel"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.0011, in two scans without shuffling the scores."""
    return estimate_roc_auc(_read_valid_scores(spark, data_dir), ["model_name"])


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether one model ranks significantly better than another on the clicks both scored."""
    return compare_paired(
        _read_valid_scores(spark, data_dir), "holdout_id", "model_name"
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return compute_roc_curve(_read_valid_scores(spark, data_dir), ["model_name"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision on installs and the threshold that maximises F1."""
    return compute_precision_recall_summary(
        _read_valid_scores(spark, data_dir), ["model_name"]
    )


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at thresholds from 5% to 95% in steps of 5%."""
    return confusion_counts(_read_valid_scores(spark, data_dir), ["model_name"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed install rates by score bin; class weights bias the scores."""
    return calibration_bands(_read_valid_scores(spark, data_dir), ["model_name"])


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per model to map its scores to calibrated install probabilities."""
    return fit_platt_scaling(_read_valid_scores(spark, data_dir), "model_name")
