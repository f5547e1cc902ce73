"""Exact click, install and distinct IP counts for a raw labelled log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clicksieve.operators.addresses import per_address


def click_totals() -> list[Column]:
    """Return the ``clicks`` and ``installs`` aggregate expressions for labelled clicks."""
    return [count("*").alias("clicks"), F.sum("is_attributed").alias("installs")]


def aggregate_by_ip(
    raw_df: DataFrame,
    by: Sequence[Column | str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``click_totals`` and any extra aggregates, grouped by non-null ``ip`` and ``by``."""
    return per_address(
        raw_df.dropna(subset="ip"),
        lambda clicks: clicks.groupBy("ip", *by).agg(*click_totals(), *aggregates),
    )


def aggregate_traffic(raw_df: DataFrame, by: Column | str) -> DataFrame:
    """Count ``clicks``, ``installs`` and distinct non-null ``ips`` for each value of ``by``.

    ``by`` may be a column or a generator expression. Each IP is pre-aggregated within its
    partition, so the distinct count needs no extra shuffle of IPs.
    """
    keys = raw_df.select(by).columns

    def compute_ip_totals(clicks: DataFrame) -> DataFrame:
        return (
            clicks.select("ip", "is_attributed", by)
            .groupBy("ip", *keys)
            .agg(*click_totals())
        )

    return (
        per_address(raw_df, compute_ip_totals)
        .groupBy(*keys)
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("installs").alias("installs"),
            count("ip").alias("ips"),
        )
    )
