"""Class weights that give the rare positive class the same total weight as the negative class."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from clicksieve.errors import MissingClassError

WEIGHT_COLUMN = "attrib_weights"

_MISSING_CLASS_MESSAGES = {
    1: "no labelled click is positive (is_attributed = 1), so the classes cannot be weighted",
    0: "no labelled click is negative (is_attributed = 0), so the classes cannot be weighted",
}


@dataclass(frozen=True)
class ClassBalance:
    """Total and positive (install) row counts of a labelled dataset."""

    rows: int
    positives: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "ClassBalance":
        """Compute the class balance from the ``label`` column."""
        return cls(*labelled_df.agg(count("*"), count_if(col("label") == 1)).first())

    @classmethod
    def by(cls, labelled_df: DataFrame, column: str) -> dict[object, "ClassBalance"]:
        """Compute the class balance per value of a low-cardinality column, such as fold or day."""
        counts_df = labelled_df.groupBy(column).agg(
            count("*"), count_if(col("label") == 1)
        )
        return {value: cls(*counts) for value, *counts in counts_df.collect()}

    @classmethod
    def total(cls, balances: Iterable["ClassBalance"]) -> "ClassBalance":
        """Sum the counts of several class balances."""
        balances = list(balances)
        return cls(sum(b.rows for b in balances), sum(b.positives for b in balances))

    @property
    def has_both_classes(self) -> bool:
        """Whether both positive and negative rows are present."""
        return 0 < self.positives < self.rows

    def require_both_classes(self) -> None:
        """Raise ``MissingClassError`` if either class is absent."""
        if not self.has_both_classes:
            raise MissingClassError(_MISSING_CLASS_MESSAGES[0 if self.positives else 1])

    @property
    def positive_weight(self) -> float:
        """The ratio of negative to positive rows; both classes must be present."""
        self.require_both_classes()
        return (self.rows - self.positives) / self.positives


def with_label(clicks: DataFrame) -> DataFrame:
    """Rename ``is_attributed`` to ``label``, the column name the models expect."""
    return clicks.withColumnRenamed("is_attributed", "label")


def require_classes(labelled_df: DataFrame, labels: Sequence[int] = (1, 0)) -> None:
    """Raise ``MissingClassError`` unless every label in ``labels`` is present.

    Only the min and max are aggregated, so Spark can optimise away any upstream deduplication.
    """
    present_labels = tuple(labelled_df.agg(F.min("label"), F.max("label")).first())
    for label in labels:
        if label not in present_labels:
            raise MissingClassError(_MISSING_CLASS_MESSAGES[label])


def add_class_weights(
    labelled_df: DataFrame, positive_weight: float | None = None
) -> DataFrame:
    """Add the weight column: 1 for negative rows and ``positive_weight`` for positive rows.

    ``positive_weight`` defaults to the ratio of negative to positive rows in the input.
    """
    if positive_weight is None:
        require_classes(labelled_df, [1])
        weight = labelled_df.agg(F.sum(1 - col("label")) / F.sum("label")).scalar()
    else:
        weight = lit(float(positive_weight))
    return labelled_df.withColumn(
        WEIGHT_COLUMN, when(col("label") == 1, weight).otherwise(1.0)
    )


def _moments(feature: str) -> Column:
    value = col(feature).cast("double")
    return struct(
        lit(feature).alias("feature"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )


def class_weighted_moments(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the class-weighted mean and standard deviation, plus min and max, per feature.

    Both classes have the same total weight, so the statistics can be derived from each class's
    unweighted mean and variance. This takes one pass and avoids subtracting large sums of squares.
    """
    by_class = labelled_df.groupBy("label").agg(
        array(*map(_moments, features)).alias("moments")
    )
    has_variance = F.min("lowest") < F.max("highest")
    stddev = sqrt(avg("variance") + var_pop("mean"))
    return (
        by_class.select(inline("moments"))
        .groupBy("feature")
        .agg(
            avg("mean").alias("weighted_mean"),
            when(has_variance, stddev).otherwise(0.0).alias("weighted_std"),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
        )
    )
