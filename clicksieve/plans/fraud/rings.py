"""Click farm detection: groups of suspect IPs that click in lockstep."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from clicksieve.operators.blacklists import MIN_SUSPECT_CLICKS, is_suspect
from clicksieve.operators.components import component_roots
from clicksieve.operators.joins import (
    GROUP_ROWS,
    attach_groups,
    attach_lookup,
    summarise_groups,
)
from clicksieve.operators.totals import aggregate_by_ip
from clicksieve.schemas import CATEGORIES, CLICK_KEY
from clicksieve.sources.tables import read_table
from clicksieve.sources.workspace import checkpoint_rows

_LOCKSTEP_KEY = (*CATEGORIES, "click_time")


def _build_lockstep_edges(raw: DataFrame, suspect_ips: DataFrame) -> DataFrame:
    """Build edges from each suspect IP to the lowest one with the same click in the same second.

    This yields the same connected components as all-pairs edges, with one edge per IP in a group.
    """
    joined = attach_lookup(raw.select(*CLICK_KEY).dropna(), suspect_ips, ["ip"])
    suspect_clicks = joined.dropna(subset="clicks").select(*CLICK_KEY)
    is_shared = (F.min("ip") < F.max("ip")).alias("is_shared")
    groups = summarise_groups(
        suspect_clicks, _LOCKSTEP_KEY, F.min("ip").alias("leader"), is_shared
    )
    edges = attach_groups(suspect_clicks, groups.where("is_shared"), _LOCKSTEP_KEY)
    return edges.where(col("ip") != col("leader")).select("ip", "leader").distinct()


def lockstep_ip_rings(
    spark: SparkSession, data_dir: str, *, min_clicks: int = MIN_SUSPECT_CLICKS
) -> DataFrame:
    """Group suspect IPs into rings: connected components of IPs that share identical clicks.

    Returns one row per suspect IP, with its ring's ID (the lowest IP), size and click count.
    """
    raw = read_table(spark, data_dir, "train_clicks")
    suspect_ips = checkpoint_rows(
        aggregate_by_ip(raw).where(is_suspect(min_clicks)).select("ip", "clicks")
    )
    roots = component_roots(_build_lockstep_edges(raw, suspect_ips)).withColumnRenamed(
        "node", "ip"
    )
    members = suspect_ips.join(roots, "ip", "left").withColumn(
        "ring_id", coalesce("root", "ip")
    )
    rings = summarise_groups(members, ["ring_id"], F.sum("clicks").alias("ring_clicks"))
    return attach_groups(members, rings, ["ring_id"]).select(
        "ip", "ring_id", col(GROUP_ROWS).alias("ring_size"), "ring_clicks"
    )
