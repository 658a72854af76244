"""Session helpers: a tuned SparkSession and the shared work folder for jobs that write.

Jobs that write tables, quarantine folders, progress ledgers or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage (HDFS, S3, ...); it is read from the session and never replaced. Only a local-mode session
with the setting unset gets a fresh folder of its own, so that tests and laptop runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is designed around: adaptive execution re-plans joins at run time
# (broadcasting a side only when its measured size is below the threshold) and splits skewed
# shuffle partitions; timestamps are wall-clock values, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpointed key sets and delivery statuses are small and short-lived; let Spark remove
    # their files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "quarry",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or get) a SparkSession with the settings the jobs assume.

    ``driver_memory`` only takes effect when this call starts the JVM (local mode runs the
    executors inside the driver, so it is the memory of the whole job).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written state, from ``spark.checkpoint.dir``.

    The setting is read from the session and also registered as the context's checkpoint folder
    if the context has none yet. A local-mode session without the setting gets a new folder
    under the system temp folder as its context checkpoint folder. A cluster session without it
    is an error, because a machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if context_dir:
        return context_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder on a cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder path under the shared checkpoint root (Spark makes the folder
    when it first writes there)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
