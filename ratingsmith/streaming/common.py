"""Streaming sources and keyed-table sinks shared by the streaming jobs.

Sinks merge each micro-batch into a keyed table kept as numbered versions
(see ``sources.versioned``).  Aggregating jobs run in update mode, so every
output row carries the full running value of its key; merging it replaces
the stored row.  Replaying a batch after a failure therefore writes the same
content again, and the checkpointed source offsets and state make each input
row count exactly once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ratingsmith.operators.topk import top_k_per_group
from ratingsmith.sources import tables, versioned


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a stream of its files, with its declared schema.

    A table stored as a folder of part files is streamed file by file; a
    table stored as one file is picked out of its folder by name.
    """
    reader = spark.readStream.schema(tables.INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = tables.table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def replace_by_key(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same key."""
    if current is None:
        return updates
    return current.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)


def keep_latest(order: Callable[[], list[Column]], keys: Sequence[str]):
    """Merge rule: per key keep the greatest row under ``order``."""

    def merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if current is None else current.unionByName(updates)
        return top_k_per_group(rows, list(keys), order(), 1, rank_col="_keep").drop("_keep")

    return merge


def merge_into(path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], after=None):
    """A ``foreachBatch`` function merging each batch into the table at ``path``.

    Each merge writes the next version; versions this run wrote earlier are
    dropped once two newer ones exist, so storage stays bounded.
    """
    own = versioned.OwnVersions(keep=2)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = own.write(spark, merge(versioned.read_current(spark, path), batch), path)
        if after is not None:
            after(merged, batch_id)

    return run


def read_merged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that a stream merged into; empty if no batch ever ran."""
    current = versioned.read_current(spark, path)
    return spark.createDataFrame([], schema) if current is None else current


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is checkpointed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
