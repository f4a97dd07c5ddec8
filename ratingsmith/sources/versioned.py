"""Output folders that are never overwritten in place.

Spark cannot overwrite a Parquet folder it is reading from, and a job must
not delete output it did not make.  So a table or report that is rewritten
(a keyed merge, a rerun of an export) is kept as numbered versions
``<path>/v=<n>``: each write goes to the next number and readers take the
highest complete one (the writer's ``_SUCCESS`` marker decides).  Older
versions stay for rollback; the only deletions are of versions a streaming
run wrote itself and has since superseded twice (``OwnVersions``).

Streaming batches that may be replayed after a failure write into
``<path>/batch=<id>/attempt=<uuid>``; readers take one complete attempt per
batch, so a replayed batch is counted once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="
_HIDDEN = "."  # readers pass over names that begin so


def _jvm_path(spark: SparkSession, path: str, child: str | None = None):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if child is not None:
        jpath = jvm.org.apache.hadoop.fs.Path(jpath, child)
    return jpath


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _complete(spark: SparkSession, fs, jdir) -> bool:
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jdir, "_SUCCESS")))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete version numbers under ``path``, ascending."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if _complete(spark, fs, status.getPath()):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(path: str, n: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{n:06d}"


def current_path(spark: SparkSession, path: str) -> str | None:
    """Path of the newest complete version, or None."""
    vs = versions(spark, path)
    return version_path(path, vs[-1]) if vs else None


def next_path(spark: SparkSession, path: str) -> str:
    """Path the next version should be written to."""
    jpath, fs = _fs(spark, path)
    taken = []
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName().removeprefix(_HIDDEN)
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                taken.append(int(name[len(_PREFIX):]))
    return version_path(path, (max(taken) + 1) if taken else 1)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version as Parquet, or None for a new table."""
    current = current_path(spark, path)
    return None if current is None else spark.read.parquet(current)


def write_next(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next Parquet version and return a DataFrame over it."""
    target = next_path(spark, path)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


class OwnVersions:
    """Versions written by one run, so that run can drop its own older ones.

    A long-running stream writes a version per micro-batch; keeping only the
    newest ``keep`` versions it wrote bounds storage.  Versions written by
    earlier runs are never touched.
    """

    def __init__(self, keep: int = 2):
        self.keep = keep
        self.written: list[str] = []

    def write(self, spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
        target = next_path(spark, path)
        df.write.mode("errorifexists").parquet(target)
        self.written.append(target)
        if len(self.written) > self.keep:
            old, self.written = self.written[: -self.keep], self.written[-self.keep :]
            remove_own(spark, old)
        return spark.read.parquet(target)


def remove_own(spark: SparkSession, paths: list[str]) -> None:
    """Delete version folders that the caller itself wrote earlier in this run."""
    for p in paths:
        jpath, fs = _fs(spark, p)
        if fs.exists(jpath):
            fs.delete(jpath, True)


def write_next_with(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(target)`` for the next version's path; return that path."""
    target = next_path(spark, path)
    write(target)
    return target


def replace_with(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Like ``write_next_with``, then hide the earlier versions.

    They are renamed, not deleted, so that a plain reader of the whole folder
    sees the newest version only.
    """
    target = write_next_with(spark, path, write)
    jpath, fs = _fs(spark, path)
    for n in versions(spark, path):
        old = version_path(path, n)
        if old != target:
            name = old.rpartition("/")[2]
            fs.rename(_jvm_path(spark, old), _jvm_path(spark, path, f"{_HIDDEN}{name}"))
    return target


def attempt_path(path: str, batch_id: int) -> str:
    """A fresh folder for one attempt at one streaming batch."""
    return f"{path.rstrip('/')}/batch={batch_id:010d}/attempt={uuid.uuid4().hex}"


def batch_paths(spark: SparkSession, path: str) -> list[str]:
    """One complete attempt folder per batch under ``path``."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    chosen = []
    for batch in sorted(fs.listStatus(jpath), key=lambda s: s.getPath().getName()):
        if not (batch.isDirectory() and batch.getPath().getName().startswith("batch=")):
            continue
        attempts = sorted(
            (a for a in fs.listStatus(batch.getPath()) if a.isDirectory() and _complete(spark, fs, a.getPath())),
            key=lambda a: a.getPath().getName(),
        )
        if attempts:
            chosen.append(attempts[0].getPath().toString())
    return chosen
