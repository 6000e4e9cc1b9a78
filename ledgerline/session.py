"""Spark session helpers: UTC clock, shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None, local_memory: str = "8g") -> SparkSession:
    """Create or reuse a session configured the way the jobs expect.

    UTC session time zone (every hour and day in this library is a UTC hour
    or day), adaptive execution with skew-join handling, and the Spark UI off.
    In local mode the single JVM is both driver and executor, so it gets
    ``local_memory``; on a cluster, memory comes from the deployment.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", local_memory)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC so hour and day boundaries are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of
    its own, which is then recorded as the setting.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever store it lies; an unreachable store raises."""
    store, target = _file_system(spark, path)
    return store.exists(target)


def make_folder(spark: SparkSession, path: str) -> str:
    store, target = _file_system(spark, path)
    store.mkdirs(target)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Only for folders that the caller made itself in the same run."""
    store, target = _file_system(spark, path)
    store.delete(target, True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    return make_folder(spark, f"{root}/{purpose}-{uuid.uuid4().hex[:12]}")
