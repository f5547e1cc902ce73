"""Working directories on the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from clicksieve.errors import ConfigurationError
from clicksieve.session import is_local_mode
from clicksieve.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session that names none gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicksieve-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path on shared storage."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{shared_root(spark)}/clicksieve/{job_name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a context-managed temporary directory for intermediate tables."""
    return TemporaryFolder(spark, f"{shared_root(spark)}/clicksieve")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint on shared storage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()
