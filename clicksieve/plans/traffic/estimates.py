"""Fast IP statistics computed from sketches and histograms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    posexplode,
)

from clicksieve.operators.ordered import add_running_totals, histogram_quantile
from clicksieve.operators.totals import aggregate_by_ip
from clicksieve.sources.tables import read_table

# 2**15 registers give a standard error of about 0.6%, in at most 16 kB per sketch.
SKETCH_BITS = 15

HEAVY_ONE_IN = 1000
QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 99)

_COUNT_BUCKET_WIDTH = 4096


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per channel, both daily and across all days (null ``click_date``).

    Builds one HyperLogLog sketch per channel and day, then merges the sketches for the totals.
    """
    clicks = read_table(spark, data_dir, "train_clicks").dropna(subset="channel")
    sketches = clicks.groupBy(
        "channel", col("click_time").cast("date").alias("click_date")
    ).agg(count("*").alias("row_count"), hll_sketch_agg("ip", SKETCH_BITS).alias("ips"))
    grouping_sets = [("channel", "click_date"), ("channel",)]
    return sketches.groupingSets(grouping_sets, "channel", "click_date").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ips")).alias("estimated_ips"),
    )


def approx_heavy_clickers(
    spark: SparkSession, data_dir: str, *, one_in: int = HEAVY_ONE_IN
) -> DataFrame:
    """Find heavy hitters: IPs with at least ``1 / one_in`` of the raw log (0.1% by default).

    A frequent-items sketch yields at most ``2 * one_in`` candidates, with no false negatives.
    A second scan counts only those candidates, so the reported counts are exact.
    """
    ips = read_table(spark, data_dir, "train_clicks").select("ip").dropna()
    frequent_items = ips.stat.freqItems(["ip"], support=0.5 / one_in)
    candidates = frequent_items.select(explode("ip_freqItems").alias("candidate"))
    # Non-candidate IPs are grouped under a null key so that they still count towards the total.
    counts = (
        ips.join(broadcast(candidates), col("ip") == col("candidate"), "left")
        .groupBy(col("candidate").alias("ip"))
        .agg(count("*").alias("estimated_rows"))
    )
    return (
        counts.withColumn("total_rows", counts.agg(F.sum("estimated_rows")).scalar())
        .where(col("estimated_rows") * one_in >= col("total_rows"))
        .dropna(subset="ip")
    )


def approx_click_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the per-IP click count, separately for installs and non-installs.

    Useful for choosing a blacklist threshold. N clicks yield at most ``sqrt(2 * N)`` distinct
    counts, so the histogram is small, needs no join back to the clicks, and gives exact quantiles.
    """
    ip_totals = aggregate_by_ip(read_table(spark, data_dir, "train_clicks"))
    clicks_by_label = array(F.sum(col("clicks") - col("installs")), F.sum("installs"))
    histogram = (
        ip_totals.groupBy(col("clicks").alias("count"))
        .agg(clicks_by_label.alias("by_label"))
        .select("count", posexplode("by_label").alias("is_attributed", "weight"))
        .where(col("weight") > 0)
    )
    count_bucket = floor(col("count") / _COUNT_BUCKET_WIDTH)
    quantiles = map_from_arrays(
        lit(list(QUANTILE_PERCENTS)),
        array(
            *(
                histogram_quantile("count", "weight", percent)
                for percent in QUANTILE_PERCENTS
            )
        ),
    )
    return (
        add_running_totals(
            histogram, ["is_attributed"], "count", count_bucket, ["weight"]
        )
        .groupBy("is_attributed")
        .agg(F.sum("weight").alias("clicks"), quantiles.alias("quantiles"))
        .select("*", explode("quantiles").alias("percent", "ip_click_count"))
        .select("is_attributed", "percent", "clicks", "ip_click_count")
    )
