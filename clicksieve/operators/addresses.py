"""Deduplicate and transform clicks per IP address using a single shuffle.

Duplicate clicks share an IP. Once the raw rows are partitioned by ``ip``, deduplication and any
aggregation or window keyed by IP can run without another shuffle. Gateways are the exception: these
hot IPs have enough rows to overload a single task, so their rows are partitioned by click key
instead and their totals are merged from partial aggregates.

In both cases the partition count scales with the row count, so per-task memory does not grow with
the size of the log.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from clicksieve.operators.cleaning import distinct_clicks
from clicksieve.operators.joins import find_hot_keys
from clicksieve.schemas import CLICK_KEY
from clicksieve.session import partition_by_keys, task_count

Step = Callable[[DataFrame], DataFrame]
GatewayStep = Callable[[DataFrame, int], DataFrame]


def _ip_is_in(ips: list[int | None]) -> Column:
    in_list = ", ".join("NULL" if ip is None else f"{ip}L" for ip in ips)
    return coalesce(expr(f"ip IN ({in_list})"), col("ip").isNull() & (None in ips))


def per_address(
    raw: DataFrame,
    step: Step,
    gateway_step: GatewayStep | None = None,
    clean: Step = distinct_clicks,
) -> DataFrame:
    """Clean a raw log and apply a transformation that processes each IP's clicks independently.

    Args:
        step: Transformation applied to clicks that are already partitioned by ``ip``.
        gateway_step: Skew-safe equivalent of ``step`` that does not shuffle all of an IP's clicks
            into one task. Also receives the number of partitions its input needs. Defaults to
            ``step``, which is suitable for any transformation that starts with an aggregation.
        clean: Converts raw rows into clicks.
    """
    gateway_ips = [row.ip for row in find_hot_keys(raw, ["ip"]).collect()]
    if not gateway_ips:
        return step(clean(partition_by_keys(raw, ["ip"], raw.count())))
    is_gateway = _ip_is_in(gateway_ips)
    row_counts = raw.agg(count("*"), count_if(is_gateway)).first()
    num_partitions, gateway_partitions = (
        task_count(raw.sparkSession, n) for n in row_counts
    )
    regular_result = step(
        clean(raw.where(~is_gateway).repartition(num_partitions, "ip"))
    )
    partition_keys = [
        column for column in (*CLICK_KEY, "click_id") if column in raw.columns
    ]
    gateway_clicks = clean(
        raw.where(is_gateway).repartition(gateway_partitions, *partition_keys)
    )
    gateway_result = (
        gateway_step(gateway_clicks, gateway_partitions)
        if gateway_step
        else step(gateway_clicks)
    )
    return regular_result.unionByName(gateway_result)
