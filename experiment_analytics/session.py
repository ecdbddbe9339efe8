"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage on a
cluster. Only in local mode, when nothing is set, does :func:`work_dir` make one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for. AQE re-plans joins at runtime (broadcast a
# side that turned out small, split skewed partitions, coalesce tiny ones) and merges
# shuffle partitions towards the advisory size. Scans read only a few columns of the
# log, so 512 MB of Parquet per scan task stays well inside executor memory while
# keeping the task count of a 100 TB scan near 200k instead of 800k.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "512m",
    # Where units are too many to broadcast, a filter built from them thins out the log before its shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "4g",
    # Streaming state (one entry per unit, kept for late rows) lives in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "experiment-analytics",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`. ``master`` None keeps the one ``spark-submit``
    set (a plain Python process then runs ``local[*]``)."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the checkpoint folder already
    set on the SparkContext.

    In local mode with neither, a fresh folder is made and set as the context's checkpoint
    folder, as tests do (``spark.checkpoint.dir`` itself cannot be changed on a running
    session). On a cluster the setting is required: a machine-local folder would not
    survive the loss of the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running write jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="experiment-analytics-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where a small derived table (one row per unit, per value, per name) feeds several
    branches of a plan: without it each branch would recompute it from the activity log,
    because Catalyst prunes each branch differently and the shuffles cannot be reused.
    The checkpoint files live in ``spark.checkpoint.dir``, so they survive executor loss.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
