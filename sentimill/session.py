"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "sentimill", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs rely on.

    Adaptive execution is switched on so shuffle partitions coalesce and skewed
    join partitions split at run time; the session clock is UTC so stored
    microsecond timestamps round-trip unchanged.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, named by ``spark.checkpoint.dir``.

    The SparkContext is pointed at it so that ``DataFrame.checkpoint()`` writes
    there too. Where the setting is missing, a session on a local master gets a
    temporary folder of its own; on a cluster no machine's folder would do, so
    the job stops.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if root:
        return root
    root = context.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        root = tempfile.mkdtemp(prefix="sentimill-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result below the checkpoint folder and read it back, so that it is computed once."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _storage(spark: SparkSession, path: str) -> tuple:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a storage error raises instead of reading as absence."""
    storage, target = _storage(spark, path)
    return storage.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder; raises if there is nothing."""
    storage, target = _storage(spark, path)
    return storage.getFileStatus(target).isDirectory()
