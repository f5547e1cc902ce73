"""Linear models of install log-odds, stored as a table of terms and weights.

A term is ``intercept``, the name of a numeric feature, or a category code such as ``app=12``.
"""

from itertools import accumulate

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    substring_index,
    when,
)

from clicksieve.functions.constants import typed_literal
from clicksieve.functions.probability import sigmoid
from clicksieve.functions.rows import row_sum
from clicksieve.operators.encoding import CodeIndex, attach_code_values
from clicksieve.schemas import CATEGORIES, NUMERIC_FEATURES

INTERCEPT = "intercept"


def code_term(category: Column, code: Column) -> Column:
    """Build the term name for a category code, such as ``app=12``."""
    return concat(category, lit("="), code.cast("string"))


class LinearModel:
    """Scores clicks from a table of ``term`` and ``weight``. Missing terms default to weight 0."""

    def __init__(self, weights: DataFrame):
        weight_aggregates = [
            F.sum(when(col("term") == term, col("weight"))).alias(term)
            for term in (INTERCEPT, *NUMERIC_FEATURES)
        ]
        summary = weights.agg(count("*").alias("terms"), *weight_aggregates).first()
        self._terms = summary["terms"]
        self._intercept = summary[INTERCEPT] or 0.0
        self._slopes = {
            name: summary[name] for name in NUMERIC_FEATURES if summary[name]
        }
        # Parse terms in the small weights table so that clicks join on integers, not strings.
        self._code_weights = weights.withColumns(
            {
                "column_name": substring_index("term", "=", 1),
                "code": substring_index("term", "=", -1).try_cast("int"),
            }
        ).where(col("term") == code_term(col("column_name"), col("code")))

    def score(self, clicks: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``probability``. ``clicks`` must contain the model's features."""
        contributions = [
            lit(self._intercept),
            *(col(feature) * slope for feature, slope in self._slopes.items()),
            *(coalesce(f"{category}_weight", lit(0.0)) for category in CATEGORIES),
        ]
        return (
            attach_code_values(clicks, self._code_weights, "weight", self._terms)
            .select(*clicks.columns, row_sum(contributions).alias("log_odds"))
            .withColumn("probability", sigmoid(col("log_odds")))
        )


def extract_model_terms(
    model: LogisticRegressionModel, code_index: CodeIndex
) -> DataFrame:
    """Return each ``term`` of a fitted model with its feature vector ``position`` and ``weight``."""
    offsets = accumulate(code_index.widths.values(), initial=len(NUMERIC_FEATURES))
    offset_by_category = typed_literal(
        dict(zip(CATEGORIES, offsets)), "map<string, int>"
    )
    code_terms = code_index.table.where(~col("all_zero")).select(
        code_term(col("column_name"), col("code")).alias("term"),
        (offset_by_category[col("column_name")] + col("label_index")).alias("position"),
    )
    positions = {INTERCEPT: None} | {name: i for i, name in enumerate(NUMERIC_FEATURES)}
    other_terms = code_index.table.sparkSession.tvf.explode(
        typed_literal(positions, "map<string, int>")
    )
    coefficients = typed_literal(model.coefficients.toArray().tolist(), "array<double>")
    weight = coalesce(coefficients[col("position")], lit(model.intercept))
    return (
        other_terms.toDF("term", "position")
        .unionByName(code_terms)
        .withColumn("weight", weight)
    )
