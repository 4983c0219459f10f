"""Session helpers: the shared checkpoint folder and the batch clock."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder Spark checkpoints into, as the cluster configures it.

    ``spark.checkpoint.dir`` names a folder shared by all executors.  When it
    is unset and the session runs in local mode (one machine), a private
    temporary folder is configured; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used as the default partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stage(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` once as Parquet to the shared checkpoint folder; return it read back and its rows.

    Used for small intermediate results (dimensions, per-file verdicts) that
    several later steps read: they are computed once, their exact size is
    known (observed during the write) for broadcast decisions, and the lineage
    of later jobs starts at the stored files, which survive lost executors.
    The observed count is exact when the plan's last stage reads each row once;
    a range repartition there samples its input in an extra job, which the
    observation also counts, so callers staging such plans ignore the count.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/strata-stage-{uuid.uuid4().hex}"
    obs = Observation(f"staged_rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(obs.get["rows"])
