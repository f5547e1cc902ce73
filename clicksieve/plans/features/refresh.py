"""Refresh the processed train table as new batches of clicks arrive.

A batch can change any stored row: an earlier date shifts every day index, and a new category code
widens every vector. Each batch therefore produces a full snapshot, using one shuffle by IP. The
code index is written before the commit, so a failure in between leaves the old snapshot active.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField, StructType

from clicksieve.operators.cleaning import distinct_clicks, split_complete
from clicksieve.operators.encoding import CodeIndex, union_category_codes
from clicksieve.operators.features import (
    add_time_features,
    clicks_with_counts,
    clicks_with_features,
    first_click_date,
)
from clicksieve.schemas import (
    CATEGORIES,
    CLEAN_TRAIN,
    COUNT_FEATURES,
    LABELLED_CLICK_COLUMNS,
    PROCESSED_TRAIN,
    TIME_FEATURES,
)
from clicksieve.sources.lines import CLICK_LINE, malformed_lines, parse_click_lines
from clicksieve.sources.reports import quarantine
from clicksieve.sources.stored import SnapshotTable, content_digest
from clicksieve.sources.tables import read_table, write_table
from clicksieve.sources.workspace import output_folder, scratch_folder

_INITIAL_BATCH = "start"


class RefreshedTable:
    """Snapshot table of processed train rows, with their source click columns and code index.

    Clicks with a null category are also stored, without vectors, as they contribute to the counts.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        field_types = {
            field.name: field.dataType for field in (*CLEAN_TRAIN, *PROCESSED_TRAIN)
        }
        schema = StructType([StructField(*field) for field in field_types.items()])
        schema.add("outcome", "string")
        self._folder = output_dir
        self._stored = SnapshotTable(spark, f"{output_dir}/refreshed_train", schema)

    def exists(self) -> bool:
        """Return whether the initial snapshot has been committed."""
        return self._stored.latest().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot, excluding rows with a null category."""
        return split_complete(self._stored.read(), CATEGORIES)[0]

    def code_index(self) -> CodeIndex:
        """Load the code index used to encode the current snapshot."""
        return CodeIndex.load(
            self._stored.spark, self._index_path(self._stored.latest().batch)
        )

    def start(self, train: DataFrame, test: DataFrame) -> None:
        """Process the raw train clicks as the feature job does and commit the initial snapshot."""
        with scratch_folder(self._stored.spark) as scratch_dir:
            clicks = write_table(clicks_with_features(train), f"{scratch_dir}/clicks")
            category_codes = union_category_codes(clicks, distinct_clicks(test))
            code_index = CodeIndex.fit(category_codes, self._index_path(_INITIAL_BATCH))
            self._commit(
                _INITIAL_BATCH,
                clicks.withColumn("outcome", lit("unchanged")),
                code_index,
            )

    def apply(self, lines: DataFrame) -> None:
        """Merge a batch of click lines, skipping it if an identical batch was already applied."""
        batch_id = content_digest(lines)
        if batch_id in self._stored.applied_batches():
            return
        malformed_df = malformed_lines(lines, CLICK_LINE)
        quarantine(
            malformed_df, self._folder, f"malformed_deliveries/delivery={batch_id}"
        )
        with scratch_folder(self._stored.spark) as scratch_dir:
            clicks = _recompute_features(self._stored.read(), parse_click_lines(lines))
            clicks = write_table(clicks, f"{scratch_dir}/clicks")
            code_index = self.code_index().extend(clicks, self._index_path(batch_id))
            self._commit(batch_id, clicks, code_index)

    def _index_path(self, batch_id: str) -> str:
        return f"{self._stored.path}/code_index/{batch_id}"

    def _commit(self, batch_id: str, clicks: DataFrame, code_index: CodeIndex) -> None:
        _, rejected_df = split_complete(
            clicks.select(*LABELLED_CLICK_COLUMNS), CATEGORIES
        )
        quarantine(rejected_df, self._folder, "null_category_refreshed")
        self._stored.replace(batch_id, code_index.add_vectors(clicks))


def _recompute_features(snapshot_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Merge and deduplicate stored and incoming clicks, then recompute features and ``outcome``."""
    previous_state = {
        "old_time_index": col("time_index"),
        "old_ip_click_count": col("ip_click_count"),
        "was_inserted": col("outcome") == "inserted",
        "was_updated": col("outcome") == "updated",
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*LABELLED_CLICK_COLUMNS).agg(
            *(F.max(name).alias(name) for name in previous_state)
        )

    existing_df = snapshot_df.withColumns(previous_state).select(
        *LABELLED_CLICK_COLUMNS, *previous_state
    )
    combined_df = existing_df.unionByName(
        batch_df.select(*LABELLED_CLICK_COLUMNS), allowMissingColumns=True
    )
    clicks = add_time_features(
        clicks_with_counts(combined_df, deduplicate), first_click_date(combined_df)
    )
    # Counts only increase, and any increase in click_count also increases ip_click_count.
    count_changed = col("ip_click_count") != col("old_ip_click_count")
    time_index_changed = col("time_index") != col("old_time_index")
    outcome = (
        when(coalesce("was_inserted", lit(True)), "inserted")
        .when(col("was_updated") | time_index_changed | count_changed, "updated")
        .otherwise("unchanged")
    )
    return clicks.withColumn("outcome", outcome).drop(*previous_state)


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming clicks into the stored processed train table and recompute its counts.

    The first run writes the initial snapshot; later runs take only ``click_lines`` as input.
    Existing codes keep their indexes and new codes are appended. ``outcome`` is each row's change
    type relative to the initial snapshot: inserted, updated or unchanged.
    """
    table = RefreshedTable(
        spark, output_folder(spark, output_dir, "refresh_feature_table")
    )
    if not table.exists():
        table.start(
            *(
                read_table(spark, data_dir, f"{source}_clicks")
                for source in ("train", "test")
            )
        )
    table.apply(read_table(spark, data_dir, "click_lines"))
    index_columns = (f"{category}_index" for category in CATEGORIES)
    df = table.code_index().add_indexes(table.read())
    return df.select(
        "ip",
        *index_columns,
        *TIME_FEATURES,
        *COUNT_FEATURES,
        "is_attributed",
        "outcome",
    )
