"""Session-level helpers: the shared work folder and reproducible scratch paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def work_root(spark: SparkSession) -> str:
    """Folder for written intermediate tables and stream checkpoints.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that folder is
    used as is. Only when nothing is configured (a plain local session, as in
    tests) does this fall back to a folder under the system temp directory, and it
    then registers it as the checkpoint directory so ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    folder = tempfile.mkdtemp(prefix="martline-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder for one table of one run."""
    return f"{work_root(spark)}/martline/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``; a store that can't be reached raises an error."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Bytes of a stored table that one task reads, and that a shuffle of the whole table deals to one partition.
READ_BYTES, DEALT_BYTES = 16 << 20, 8 << 20


def size_tasks(spark: SparkSession, path: str) -> None:
    """Let jobs on the table at ``path`` use more tasks for a larger table, not larger tasks.

    Shuffles start with a number of partitions that follows the table's size, and adaptive execution
    joins those that turn out small. In a join, a key that holds many times more than others is split
    over several tasks. Finer settings of the session stay.
    """
    if not exists(spark, path):
        return
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    spark.conf.set(INITIAL_PARTITIONS, max(-(-size // DEALT_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    for name, most in (("spark.sql.files.maxPartitionBytes", READ_BYTES),
                       ("spark.sql.adaptive.advisoryPartitionSizeInBytes", READ_BYTES),
                       ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 2 * READ_BYTES)):
        now = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
        spark.conf.set(name, min(now, most))


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of partitions that a shuffle starts with."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable (shared) directory."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()

