"""Session helpers: where jobs keep checkpoints and intermediate tables.

Jobs that write tables (training data, quarantine, metadata, reports) or keep
streaming progress need a folder every executor can reach.  That folder is
the one the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh folder of its own, so tests run anywhere;
a cluster session without it is an error rather than a silent write to one
machine's disk.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Only a local session without one gets a new folder, which is
    then registered as its checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="ratingsmith-checkpoints-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one job run, under the checkpoint root."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}ratingsmith/{name}/{uuid.uuid4().hex}"


class ScratchDir:
    """A new folder for tables that are needed for a while only; leaving its ``with`` block deletes it."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self.path = spark, work_dir(spark, name)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error: object) -> None:
        self.delete()

    def delete(self) -> None:
        context = self._spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a directory; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of datasets that nobody refers to any more.

    Spark does so once the garbage collector has found them, which can take
    half an hour on a driver with little to do.  References that Python gives up
    reach the JVM about a second later, and some datasets are only free once
    those made from them are gone.
    """
    for _ in range(2):
        gc.collect()
        time.sleep(1.5)
        spark.sparkContext._jvm.System.gc()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds inside the block only."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def dropping_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside the block, what a query shuffles is deleted as soon as the query ends."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def store(table: DataFrame, path: str, *by: str) -> DataFrame:
    """Write a table as Parquet, in one folder for each value of ``by``, and read it back.

    What was shuffled for it is deleted as soon as it is written, so that it takes
    no disk while later steps run.
    """
    spark = table.sparkSession
    with dropping_shuffles(spark):
        table.write.partitionBy(*by).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


__all__ = [
    "drop_unused_shuffles",
    "store",
    "setting",
    "ScratchDir",
    "dropping_shuffles",
    "checkpoint_root",
    "work_dir",
    "ensure_checkpoint_dir",
    "path_exists",
]
