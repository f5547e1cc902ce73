"""Data quality rules that catch invalid raw clicks before they fail a long-running job."""

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    lit,
    when,
)

from clicksieve.functions.rows import any_null
from clicksieve.operators.joins import attach_lookup
from clicksieve.schemas import CATEGORIES, CLICK_KEY
from clicksieve.session import run_concurrently
from clicksieve.sources.reports import quarantine
from clicksieve.sources.tables import read_table
from clicksieve.sources.workspace import checkpoint_rows, output_folder


def _completeness_rules() -> dict[str, Column]:
    return {"null_ip": col("ip").isNull(), "null_category": any_null(CATEGORIES)}


def _label_rules() -> dict[str, Column]:
    is_install = col("is_attributed") == 1
    install_time = col("attributed_time")
    return {
        "install_without_time": is_install & install_time.isNull(),
        "time_without_install": ~is_install & install_time.isNotNull(),
        "time_before_click": install_time < col("click_time"),
        "conflicting_label": col("has_both_labels"),
    }


def _find_invalid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate any rule, listing all their violations in ``broken_rules``."""
    violations = array_compact(
        array(*(when(cond, rule) for rule, cond in rules.items()))
    )
    return df.where(reduce(operator.or_, rules.values())).withColumn(
        "broken_rules", violations
    )


def _find_invalid_labelled_rows(
    train: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Like ``_find_invalid_rows``, but also detect conflicting labels.

    Every conflict involves an install, so the log is joined against the installs only.
    """

    def validate_against(df: DataFrame, other_label_df: DataFrame) -> DataFrame:
        lookup = other_label_df.select(
            *CLICK_KEY, lit(True).alias("has_both_labels")
        ).distinct()
        max_lookup_rows = other_label_df.count()
        joined = attach_lookup(
            df, lookup, CLICK_KEY, lookup_rows=max_lookup_rows, null_safe=True
        )
        return _find_invalid_rows(joined, rules).drop("has_both_labels")

    is_install = col("is_attributed") == 1
    installs = train.where(is_install)
    invalid_non_installs = checkpoint_rows(
        validate_against(train.where(~is_install), installs)
    )
    return invalid_non_installs.union(validate_against(installs, invalid_non_installs))


def _validate_table(name: str, raw: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine invalid rows, then count failures per rule from the quarantine output."""
    is_labelled = "is_attributed" in raw.columns
    rules = _completeness_rules() | (_label_rules() if is_labelled else {})
    invalid = (
        _find_invalid_labelled_rows(raw, rules)
        if is_labelled
        else _find_invalid_rows(raw, rules)
    )
    quarantined = quarantine(invalid, output_dir, f"invalid_{name}")
    failure_counts = [
        count_if(array_contains("broken_rules", rule)).alias(rule) for rule in rules
    ]
    return (
        quarantined.agg(*failure_counts)
        .unpivot([], list(rules), "rule", "failed_rows")
        .select(
            lit(name).alias("table_name"),
            "rule",
            raw.agg(count("*")).scalar().alias("checked_rows"),
            "failed_rows",
        )
    )


def validate_raw_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the raw rows that cannot be encoded or have inconsistent labels.

    Returns one row per table and rule. Invalid rows are quarantined with the rules they violate.
    A missing or wrongly typed column fails the job.
    """
    output_dir = output_folder(spark, output_dir, "validate_raw_clicks")
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("train_clicks", "test_clicks")
    }
    checks = (
        partial(_validate_table, name, raw, output_dir) for name, raw in tables.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, checks))
