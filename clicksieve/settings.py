"""Thresholds that select execution strategies. Each is a Spark setting; none affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a narrow lookup table (a few numeric columns per key).
BROADCAST_ROWS = IntSetting("spark.clicksieve.broadcastRows", 1_000_000)

# Keys with at least this many rows are hot (skewed), and are distributed across many tasks.
HOT_KEY_ROWS = IntSetting("spark.clicksieve.hotKeyRows", 100_000)

# Only the N largest hot keys are distributed. Any other key holds less than 1/N of the rows.
MAX_HOT_KEYS = IntSetting("spark.clicksieve.mostHotKeys", 100_000)

# Approximate maximum rows per task for stages that hold their rows in memory.
ROWS_PER_TASK = IntSetting("spark.clicksieve.taskRows", 500_000)
