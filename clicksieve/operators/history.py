"""Features for new clicks, looked up from precomputed historical click counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from clicksieve.operators.features import COUNT_KEY, add_time_features
from clicksieve.operators.joins import attach_lookup, keep_matching
from clicksieve.operators.totals import aggregate_by_ip
from clicksieve.sources.tables import write_table


class _StoredCountTable:
    """A stored table of counts by key. Its row count is computed once and reused across batches."""

    def __init__(self, df: DataFrame, keys: Sequence[str], count: str):
        self._table = df.select(*keys, count)
        self._keys = keys
        self._rows = df.count()

    def attach(
        self, df: DataFrame, batch: DataFrame, batch_size: int, key_filter: Column
    ) -> DataFrame:
        """Left-join the count column to ``df``, which must be derived from ``batch``.

        Every key in the batch must satisfy ``key_filter``.
        """
        lookup = self._table.where(key_filter)
        lookup_rows = self._rows
        if batch_size < lookup_rows:
            lookup = keep_matching(lookup, batch.select(*self._keys), batch_size)
        return attach_lookup(
            df, lookup, self._keys, lookup_rows=min(lookup_rows, batch_size)
        )


class ClickHistory:
    """Click counts from a raw labelled log, read from the tables ``store`` wrote under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        group_counts, ip_counts = (
            spark.read.parquet(f"{path}/{t}") for t in ("groups", "addresses")
        )
        self._groups = _StoredCountTable(group_counts, COUNT_KEY, "in_group")
        self._addresses = _StoredCountTable(ip_counts, ["ip"], "from_ip")
        self._first_date = spark.read.parquet(f"{path}/first_date").first()[0]

    @staticmethod
    def store(raw_df: DataFrame, path: str) -> None:
        """Write the log's click counts and first date under ``path``.

        The count tables are sorted by ``ip`` so that reads skip data outside a batch's IP range.
        """
        group_counts = aggregate_by_ip(raw_df, by=["device", "app"])
        group_counts = group_counts.select(*COUNT_KEY, col("clicks").alias("in_group"))
        group_counts = write_table(
            group_counts.sortWithinPartitions("ip"), f"{path}/groups"
        )
        ip_counts = group_counts.groupBy("ip").agg(F.sum("in_group").alias("from_ip"))
        write_table(ip_counts.sortWithinPartitions("ip"), f"{path}/addresses")
        write_table(
            raw_df.agg(F.min("click_time").cast("date").alias("day")),
            f"{path}/first_date",
        )

    def add_features(self, clicks: DataFrame) -> DataFrame:
        """Add numeric features, treating each click as the only one appended to the history."""
        click_count, min_ip, max_ip = clicks.agg(
            F.count("*"), F.min("ip"), F.max("ip")
        ).first()
        with_counts = clicks
        ip_filter = col("ip").between(min_ip, max_ip)
        for count_table in (self._groups, self._addresses):
            with_counts = count_table.attach(
                with_counts, clicks, click_count, ip_filter
            )
        features_df = with_counts.select(
            *clicks.columns,
            log(zeroifnull("in_group") + 1).alias("click_count"),
            (zeroifnull("from_ip") + 1).alias("ip_click_count"),
        )
        return add_time_features(features_df, self._first_date)
