"""The feature job: transform raw train and test clicks into two persisted feature tables."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicksieve.functions.vectors import one_hot_index, vector_size
from clicksieve.operators.cleaning import (
    distinct_clicks,
    drop_install_time,
    split_complete,
)
from clicksieve.operators.encoding import (
    CodeIndex,
    add_code_counts,
    union_category_codes,
)
from clicksieve.operators.features import add_time_features, clicks_with_counts
from clicksieve.operators.profiling import build_cleaning_report
from clicksieve.schemas import (
    CATEGORIES,
    COUNT_FEATURES,
    NUMERIC_FEATURES,
    PROCESSED_TEST,
    PROCESSED_TRAIN,
)
from clicksieve.session import Result, run_concurrently
from clicksieve.sources import files
from clicksieve.sources.reports import (
    quarantine,
    quarantine_path,
    read_report,
    write_report,
)
from clicksieve.sources.stages import Stage, run_stages
from clicksieve.sources.tables import (
    check_schema,
    click_table_name,
    read_table,
    table_path,
    write_table,
)
from clicksieve.sources.workspace import output_folder, scratch_folder

SOURCES = ("train", "test")
PROCESSED_SCHEMAS = {"train": PROCESSED_TRAIN, "test": PROCESSED_TEST}


@dataclass(frozen=True)
class FeatureTables:
    """Output locations for one run of the feature job.

    Every name includes the suffix, so a trial run can share a directory with the full run.
    """

    spark: SparkSession
    folder: str
    suffix: str = ""

    def path(self, source: str) -> str:
        """Return the path of the processed ``train`` or ``test`` table."""
        return f"{self.folder}/processed_{source}{self.suffix}"

    def rejected_name(self, source: str) -> str:
        """Return the quarantine name for the source's clicks with a null category."""
        return f"null_category_{source}{self.suffix}"

    @property
    def code_index_path(self) -> str:
        """The path of the code index used for one-hot encoding."""
        return f"{self.folder}/code_index{self.suffix}"

    def exist(self) -> bool:
        """Return whether both tables and the code index were fully written."""
        paths = (*map(self.path, SOURCES), self.code_index_path)
        return all(files.is_complete(self.spark, path) for path in paths)

    def read(self, source: str) -> DataFrame:
        """Read the processed ``train`` or ``test`` table and validate its schema."""
        df = self.spark.read.parquet(self.path(source))
        check_schema(df, PROCESSED_SCHEMAS[source], self.path(source))
        return df

    def code_index(self) -> CodeIndex:
        """Load the code index used for one-hot encoding."""
        return CodeIndex.load(self.spark, self.code_index_path)

    def first_date(self, source: str) -> datetime.date | None:
        """Return the date on which the source's ``time_index`` is 0, or None if it is empty."""
        report = read_report(
            self.spark, self.folder, click_table_name(source, self.suffix)
        )
        first_click = report["first_click"]
        return (
            datetime.datetime.fromisoformat(first_click).date() if first_click else None
        )


def _report_and_quarantine(
    tables: FeatureTables, source: str, raw: DataFrame, clicks: DataFrame, strict: bool
) -> None:
    table_name = click_table_name(source, tables.suffix)
    report = build_cleaning_report(raw, clicks)
    write_report(tables.spark, tables.folder, table_name, report)
    _, rejected_df = split_complete(clicks.drop(*COUNT_FEATURES), CATEGORIES)
    if not any(report["null_counts"][category] for category in CATEGORIES):
        # Skip the scan, but still overwrite any quarantine output from a previous run.
        rejected_df = rejected_df.limit(0)
    quarantine(rejected_df, tables.folder, tables.rejected_name(source), strict=strict)


def _write_processed(
    tables: FeatureTables,
    source: str,
    clicks: DataFrame,
    code_index: CodeIndex,
    extra_counts: tuple[str, ...],
) -> None:
    if extra_counts:
        clicks = add_code_counts(clicks, extra_counts, code_index.size)
    # Rejected clicks still count as traffic, so filter them out only after computing the counts.
    valid_df, _ = split_complete(
        add_time_features(clicks, tables.first_date(source)), CATEGORIES
    )
    columns = [
        *PROCESSED_SCHEMAS[source].names,
        *(f"{c}_click_count" for c in extra_counts),
    ]
    write_table(code_index.add_vectors(valid_df).select(columns), tables.path(source))


def build_feature_tables(
    data_dir: str,
    tables: FeatureTables,
    *,
    strict: bool = False,
    keep_repeats: bool = False,
    extra_counts: tuple[str, ...] = (),
) -> None:
    """Write the processed tables, code index, reports and quarantined rows.

    Time and count features are computed per table. The code index is fitted on both tables, so no
    test click has an unseen code.

    Args:
        strict: Fail on clicks with a null category instead of skipping them.
        keep_repeats: Skip deduplication and treat identical rows as separate clicks.
        extra_counts: Additional columns to compute click counts for.
    """
    spark = tables.spark

    def run_per_source(step: Callable[[str], Result]) -> dict[str, Result]:
        return dict(
            zip(SOURCES, run_concurrently(spark, (partial(step, s) for s in SOURCES)))
        )

    def write_with_counts(scratch_dir: str, source: str) -> DataFrame:
        clean = drop_install_time if keep_repeats else distinct_clicks
        return write_table(
            clicks_with_counts(raw[source], clean), f"{scratch_dir}/{source}"
        )

    raw = run_per_source(
        lambda source: read_table(
            spark, data_dir, click_table_name(source, tables.suffix)
        )
    )
    # Materialise the job's only shuffle, since several steps each read a few of its columns.
    with scratch_folder(spark) as scratch_dir:
        clicks = run_per_source(partial(write_with_counts, scratch_dir))
        fit_index = partial(
            CodeIndex.fit,
            union_category_codes(*clicks.values()),
            tables.code_index_path,
        )
        quality_checks = (
            partial(_report_and_quarantine, tables, s, raw[s], clicks[s], strict)
            for s in SOURCES
        )
        code_index, *_ = run_concurrently(spark, [fit_index, *quality_checks])
        run_per_source(
            lambda s: _write_processed(tables, s, clicks[s], code_index, extra_counts)
        )


def feature_stage(data_dir: str, tables: FeatureTables, **options: Any) -> Stage:
    """Wrap ``build_feature_tables`` in a stage that later jobs in the same directory can reuse."""
    quarantine_paths = (
        quarantine_path(tables.folder, tables.rejected_name(s)) for s in SOURCES
    )
    return Stage(
        f"features{tables.suffix}",
        partial(build_feature_tables, data_dir, tables, **options),
        inputs=[
            table_path(data_dir, click_table_name(source, tables.suffix))
            for source in SOURCES
        ],
        outputs=[*map(tables.path, SOURCES), tables.code_index_path, *quarantine_paths],
        options={
            name: value for name, value in options.items() if value and name != "strict"
        },
    )


def ensure_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    suffix: str = "",
    **options: Any,
) -> FeatureTables:
    """Return the processed tables in ``output_dir``, building them if missing, incomplete or stale.

    If the raw tables are no longer available, the existing processed tables are used as is.
    """
    tables = FeatureTables(spark, output_dir, suffix)
    stage = feature_stage(data_dir, tables, **options)
    if not tables.exist() or all(files.exists(spark, path) for path in stage.inputs):
        run_stages(spark, output_dir, [stage])
    return tables


def stored_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str, suffix: str = ""
) -> FeatureTables:
    """Return the processed tables in ``output_dir``, building only if missing or incomplete."""
    tables = FeatureTables(spark, output_dir, suffix)
    if not tables.exist():
        feature_stage(data_dir, tables).run(spark, output_dir)
    return tables


def prepare_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    suffix: str = "",
    strict: bool = False,
    keep_repeats: bool = False,
) -> DataFrame:
    """Build and write tables of time, count and one-hot features from raw train and test clicks.

    Returns the union of both tables, with each one-hot vector given as its active index and size.
    """
    output_dir = output_folder(spark, output_dir, "prepare_feature_tables")
    tables = FeatureTables(spark, output_dir, suffix)
    feature_stage(data_dir, tables, strict=strict, keep_repeats=keep_repeats).run(
        spark, output_dir
    )
    train, test = (
        tables.read(source).withColumn("source", lit(source)) for source in SOURCES
    )
    return train.unionByName(test, allowMissingColumns=True).select(
        "source",
        "click_id",
        "is_attributed",
        *NUMERIC_FEATURES,
        *(one_hot_index(col(f"{c}_vector")).alias(f"{c}_slot") for c in CATEGORIES),
        *(vector_size(col(f"{c}_vector")).alias(f"{c}_size") for c in CATEGORIES),
    )
