"""Session helpers: building a session and finding shared working folders.

Jobs that cut lineage, keep streaming state or write intermediate tables do so
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
names a shared file system that every executor and the driver can reach.
"""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_REMOVE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "reeltag",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time; the session time zone is UTC because
    every time-of-day feature is defined in UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.legacy.javaCharsets", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and register it with the context.

    The folder comes from ``spark.checkpoint.dir``, or from a folder that the
    caller has already set on the SparkContext.  With neither, there is no
    place that all executors are known to share, so this raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unique folder for one run of a job, under the shared root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Tables written inside leave no shuffle files on the executors' disks.

    Without this, Spark keeps those files until the driver's garbage is collected.
    """
    before = spark.conf.get(_REMOVE_SHUFFLES_KEY, None)
    spark.conf.set(_REMOVE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES_KEY)
        else:
            spark.conf.set(_REMOVE_SHUFFLES_KEY, before)


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Collect the driver's garbage, so that Spark removes the shuffle files and blocks that nothing refers to."""
    gc.collect()
    for _ in range(2):  # Python lets go of the driver's objects in the background, and cached blocks hold on to others
        time.sleep(0.5)
        spark.sparkContext._jvm.System.gc()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and return the written table.

    This cuts the lineage: what follows reads files that survive the loss of an
    executor, and the work that made them is done once.
    """
    path = work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be opened by Python code."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
