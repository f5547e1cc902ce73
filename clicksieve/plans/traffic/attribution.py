"""Install attribution: sessions, conversion paths and click-to-install time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, struct, when

from clicksieve.functions.clock import HOUR_SECONDS, seconds_between
from clicksieve.operators.joins import attach_lookup
from clicksieve.operators.journeys import SESSION_GAP_SECONDS, sessionize_clicks
from clicksieve.operators.ordered import add_running_totals, histogram_quantile
from clicksieve.schemas import CLICK_KEY, USER_KEY
from clicksieve.sources.tables import read_table
from clicksieve.sources.workspace import checkpoint_rows

# Minimum plausible time for a real user to download and open an app.
INSTANT_SECONDS = 10


def click_journeys(
    spark: SparkSession, data_dir: str, *, pause_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's clicks by inactivity gap and aggregate each session's outcomes."""
    return sessionize_clicks(read_table(spark, data_dir, "train_clicks"), pause_seconds)


def _earliest_click() -> Column:
    """Aggregate to the first click's time and channel. Break ties by lowest channel, nulls last."""
    return F.min(struct("click_time", col("channel").isNull(), "channel"))


def paths_to_first_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the path to first install per user and app, with first- and last-touch channels.

    Installs are rare, so they are aggregated first. Only clicks on their paths are deduplicated.
    """
    keys = [*USER_KEY, "app"]
    raw = read_table(spark, data_dir, "train_clicks").dropna(subset=keys)
    first_installs = checkpoint_rows(
        raw.where(col("is_attributed") == 1)
        .groupBy(*keys)
        .agg(
            _earliest_click()["click_time"].alias("install_click_time"),
            _earliest_click()["channel"].alias("install_channel"),
        )
    )
    click_time = col("click_time")
    install_click_time = col("install_click_time")
    # Clicks before the first install all have the same label, so deduplication can ignore it.
    path_clicks = attach_lookup(raw.select(*CLICK_KEY), first_installs, keys).where(
        click_time <= install_click_time
    )
    return (
        path_clicks.distinct()
        .groupBy(*keys, "install_click_time", "install_channel")
        .agg(
            _earliest_click()["channel"].alias("first_channel"),
            count_if(click_time < install_click_time).alias("earlier_clicks"),
            seconds_between(F.min(click_time), install_click_time).alias(
                "seconds_from_first"
            ),
        )
    )


def install_delay_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact click-to-install delays per channel; very short ones suggest click injection.

    Installs with a null or negative delay count as ``untimed`` and are excluded from the quantiles.
    """
    installs = read_table(spark, data_dir, "train_clicks").where(
        col("is_attributed") == 1
    )
    delay_seconds = seconds_between(col("click_time"), F.min("attributed_time"))
    delay = col("delay")
    histogram = (
        installs.groupBy(*CLICK_KEY)
        .agg(when(delay_seconds >= 0, delay_seconds).alias("delay"))
        .groupBy("channel", "delay")
        .agg(count("*").alias("installs"), count("delay").alias("timed"))
    )
    hour_bucket = floor(delay / HOUR_SECONDS)
    return (
        add_running_totals(histogram, ["channel"], "delay", hour_bucket, ["timed"])
        .groupBy("channel")
        .agg(
            F.sum("installs").alias("installs"),
            F.sum(col("installs") - col("timed")).alias("untimed"),
            F.sum(when(delay < INSTANT_SECONDS, col("timed")).otherwise(0)).alias(
                "instant"
            ),
            histogram_quantile("delay", "timed", 50).alias("median_seconds"),
            histogram_quantile("delay", "timed", 90).alias("p90_seconds"),
        )
    )
