"""Load CSV lines from the collectors and merge them into the labelled clicks table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.types import StructType

from clicksieve.schemas import CLICK_KEY, RAW_TRAIN
from clicksieve.session import cached, run_concurrently
from clicksieve.sources.lines import CLICK_LINE, malformed_lines, parse_click_lines
from clicksieve.sources.reports import quarantine
from clicksieve.sources.stored import SnapshotTable, content_digest
from clicksieve.sources.tables import read_table, write_table
from clicksieve.sources.workspace import output_folder

STORED_CLICKS_SCHEMA = StructType(list(RAW_TRAIN)).add("outcome", "string")


def _click_date() -> Column:
    return col("click_time").cast("date")


def load_click_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the collectors' CSV lines into a typed Parquet table partitioned by click date.

    Malformed lines are quarantined and never fail the job. Returns one row per line, read back from
    both outputs, with status ``loaded`` (and its parsed values) or ``rejected``.
    """
    output_dir = output_folder(spark, output_dir, "load_click_lines")
    lines = read_table(spark, data_dir, "click_lines")
    clicks = parse_click_lines(lines).withColumn("click_date", _click_date())
    clicks = clicks.hint("rebalance", "click_date")
    malformed = malformed_lines(lines, CLICK_LINE)
    loaded, rejected = run_concurrently(
        spark,
        [
            lambda: write_table(clicks, f"{output_dir}/loaded_clicks", ["click_date"]),
            lambda: quarantine(malformed, output_dir, "malformed_click_lines"),
        ],
    )
    return loaded.select(
        "line_id", lit("loaded").alias("status"), *RAW_TRAIN.names
    ).unionByName(
        rejected.select("line_id", lit("rejected").alias("status")),
        allowMissingColumns=True,
    )


def _label_aggregates() -> list[Column]:
    """Return aggregates for a click's earliest install time and whether any row is an install."""
    install_time = when(col("is_attributed") == 1, col("attributed_time"))
    return [
        F.min(install_time).alias("attributed_time"),
        F.max("is_attributed").alias("is_attributed"),
    ]


def _merge_clicks(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge existing and incoming rows into one row per click, with one aggregation and no join."""

    def get_existing_value(column: Column) -> Column:
        return F.max(when(col("outcome").isNotNull(), column))

    merged = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*CLICK_KEY)
        .agg(
            *_label_aggregates(),
            get_existing_value(col("is_attributed")).alias("stored_label"),
            get_existing_value(col("attributed_time")).alias("stored_time"),
            bool_or(col("outcome") == "inserted").alias("inserted_before"),
            bool_or(col("outcome") == "updated").alias("updated_before"),
        )
    )
    same_label = col("is_attributed") == col("stored_label")
    same_time = col("attributed_time").eqNullSafe(col("stored_time"))
    outcome = (
        when(col("stored_label").isNull() | col("inserted_before"), "inserted")
        .when(~(same_label & same_time) | col("updated_before"), "updated")
        .otherwise("unchanged")
    )
    return merged.withColumn("outcome", outcome)


def load_initial_clicks(target: SnapshotTable, raw: DataFrame) -> None:
    """Initialise the table with one row per labelled click, if it has no snapshot yet."""
    if not target.latest().number:
        outcome = lit("unchanged").alias("outcome")
        clicks = raw.groupBy(*CLICK_KEY).agg(*_label_aggregates(), outcome)
        target.replace_partitions("starting table", clicks, _click_date())


def merge_delivery(target: SnapshotTable, lines: DataFrame, output_dir: str) -> None:
    """Merge a batch of click lines, reading and rewriting only the affected date partitions."""
    batch_id = content_digest(lines)
    if batch_id in target.applied_batches():
        return
    malformed = malformed_lines(lines, CLICK_LINE)
    quarantine(malformed, output_dir, f"malformed_deliveries/delivery={batch_id}")
    with cached(parse_click_lines(lines).select(RAW_TRAIN.names)) as incoming:
        affected_dates = (
            incoming.select(_click_date().cast("string")).distinct().collect()
        )
        existing = target.read(date for (date,) in affected_dates)
        target.replace_partitions(
            batch_id, _merge_clicks(existing, incoming), _click_date()
        )


def merge_delivered_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new clicks and late-arriving install confirmations into the labelled clicks table.

    The first run loads the train clicks as the initial snapshot. An install is never reverted, and
    ``outcome`` is a click's status relative to that snapshot: inserted, updated or unchanged.
    """
    output_dir = output_folder(spark, output_dir, "merge_delivered_clicks")
    target = SnapshotTable(spark, f"{output_dir}/labelled_clicks", STORED_CLICKS_SCHEMA)
    load_initial_clicks(target, read_table(spark, data_dir, "train_clicks"))
    merge_delivery(target, read_table(spark, data_dir, "click_lines"), output_dir)
    return target.read()
