"""Session settings and the shared work folder.

Jobs never create their own session.  Streaming jobs and iterative jobs need a
folder every executor can reach (checkpoints, staged models, snapshots); it is
taken from the session's ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings recommended for every session that runs these jobs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # iterative jobs leave a checkpoint behind in every round
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidings") -> SparkSession:
    """A local-mode session with the recommended settings (for tests and trials)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it
    is unset on a local-mode session a temporary folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tidings-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """An unused path for one run of ``job`` under the shared checkpoint folder; Spark creates it on write."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tidings/{job}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Give a small scan at least one partition per core.

    Large inputs already arrive split by file and row group, so this adds no
    shuffle there; a table stored as one row group would otherwise run its
    text work on a single core.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df



def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint, computing it only once.

    A checkpoint's write re-runs the plan unless the data is cached, so the
    frame is persisted for the duration of the write; the returned frame
    reads the checkpoint files and has a cut lineage.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
