"""Structured Streaming jobs over the ratings and the lookup log.

Each job reads its input table as a stream, keeps its running state in
Spark's checkpointed state store and merges every micro-batch into keyed
tables under ``out_dir``.  Pass the same ``out_dir`` again to resume after a
stop: the checkpoint sits inside it, so no row is lost or counted twice.
The functions run until the input available now is processed and return
the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith import session
from ratingsmith.operators import lookups, prepare, stats
from ratingsmith.operators.lookups import latest_order
from ratingsmith.plans import analysis, inputs
from ratingsmith.sources import tables, versioned
from ratingsmith.streaming.common import keep_latest, merge_into, read_merged, replace_by_key, run_to_end, stream_table

LATENESS = "3 days"

# Schemas of the merged tables, for streams that have had no input yet.
ITEM_STATS = "item_id int, num_ratings bigint, avg_rating double"
LATEST = "anime_id bigint, fetch_id bigint, requested_at timestamp, http_status int, error string"
HOURLY = "window_start timestamp, lookups bigint, ok bigint, failed bigint, no_response bigint, avg_latency_ms double"
OPEN = "anime_id bigint, requested_at timestamp, fetch_id bigint, ok boolean, error string"

# Files per micro-batch: a large backlog is processed in bounded batches, so
# progress is checkpointed as it goes and a restart repeats little work.
MAX_FILES_PER_TRIGGER = 1000


def _dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or session.work_dir(spark, name)


def _running_item_stats(ratings: DataFrame) -> DataFrame:
    cast = prepare.cast_ratings(ratings)
    return stats.item_stats(cast)


def stream_item_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Per-title rating statistics kept current while ratings stream in."""
    out = _dir(spark, out_dir, "stream_item_stats")
    source = stream_table(spark, data_dir, tables.RATINGS, max_files_per_trigger)
    sink = merge_into(f"{out}/item_stats", lambda cur, upd: replace_by_key(cur, upd, ["item_id"]))
    writer = _running_item_stats(source).writeStream.outputMode("update").foreachBatch(sink)
    run_to_end(writer, f"{out}/_checkpoint")
    return read_merged(spark, f"{out}/item_stats", ITEM_STATS).select("item_id", "num_ratings", "avg_rating")


def stream_best_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = analysis.DEFAULT_K_ITEMS,
    min_ratings: int = analysis.DEFAULT_MIN_RATINGS,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """A best-titles leaderboard rewritten after every batch of ratings."""
    out = _dir(spark, out_dir, "stream_best_items")
    catalog = inputs.catalog(spark, data_dir)
    boards = versioned.OwnVersions(keep=2)

    def rewrite_board(item_stats: DataFrame, batch_id: int) -> None:
        board = analysis.ranked_items(stats.join_stats_catalog(item_stats, catalog), k, min_ratings, best=True)
        boards.write(spark, board, f"{out}/leaderboard")

    source = stream_table(spark, data_dir, tables.RATINGS, max_files_per_trigger)
    sink = merge_into(f"{out}/item_stats", lambda cur, upd: replace_by_key(cur, upd, ["item_id"]), after=rewrite_board)
    writer = _running_item_stats(source).writeStream.outputMode("update").foreachBatch(sink)
    run_to_end(writer, f"{out}/_checkpoint")
    board = versioned.read_current(spark, f"{out}/leaderboard")
    if board is None:
        board = analysis.ranked_items(stats.join_stats_catalog(spark.createDataFrame([], ITEM_STATS), catalog), k, min_ratings, best=True)
    return board.select(*analysis.ITEM_COLUMNS)


def stream_validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Cast and judge streaming ratings; append kept rows and quarantine the rest.

    Each attempt at a batch writes its own folder under the batch id and
    readers take one complete attempt per batch, so a replayed batch is not
    counted twice and nothing written earlier is deleted.
    """
    out = _dir(spark, out_dir, "stream_validate_ratings")
    shared = stream_table(spark, data_dir, tables.RATINGS, max_files_per_trigger)
    personal = stream_table(spark, data_dir, tables.PERSONAL, max_files_per_trigger)
    judged = prepare.with_outcome(prepare.cast_ratings(shared.unionByName(personal)))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept = batch.where(F.col("outcome") == prepare.OUTCOME_KEPT).drop("outcome")
        kept.write.mode("errorifexists").parquet(versioned.attempt_path(f"{out}/training", batch_id))
        dropped = batch.where(F.col("outcome") != prepare.OUTCOME_KEPT).withColumnRenamed("outcome", "reason")
        dropped.write.mode("errorifexists").parquet(versioned.attempt_path(f"{out}/quarantine", batch_id))
        batch.unpersist()

    run_to_end(judged.writeStream.foreachBatch(append), f"{out}/_checkpoint")
    return prepare.outcome_counts(validated_rows(spark, out))


def validated_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcome of every row written by ``stream_validate_ratings`` so far."""
    empty = spark.createDataFrame([], "outcome string")
    training = versioned.batch_paths(spark, f"{out_dir}/training")
    quarantine = versioned.batch_paths(spark, f"{out_dir}/quarantine")
    kept = spark.read.parquet(*training).select(F.lit(prepare.OUTCOME_KEPT).alias("outcome")) if training else empty
    dropped = spark.read.parquet(*quarantine).select(F.col("reason").alias("outcome")) if quarantine else empty
    return kept.unionByName(dropped)


LATEST_COLUMNS = ["anime_id", "fetch_id", "requested_at", "http_status", "error"]


def stream_latest_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Each title's latest lookup, kept while the log streams in with late rows.

    The running maximum of (requested_at, fetch_id) per title lives in the
    state store; no watermark is set, so a late row is always compared and
    an older one never replaces a newer one.
    """
    out = _dir(spark, out_dir, "stream_latest_lookup")
    source = stream_table(spark, data_dir, tables.LOOKUPS, max_files_per_trigger)
    latest = source.groupBy("anime_id").agg(
        F.max(F.struct("requested_at", "fetch_id", "http_status", "error")).alias("m")
    ).select("anime_id", "m.fetch_id", "m.requested_at", "m.http_status", "m.error")
    sink = merge_into(f"{out}/latest", keep_latest(latest_order, ["anime_id"]))
    run_to_end(latest.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return read_merged(spark, f"{out}/latest", LATEST).select(*LATEST_COLUMNS)


def stream_lookup_outcomes_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = LATENESS,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Hourly lookup counts by outcome; rows up to ``lateness`` late still count."""
    out = _dir(spark, out_dir, "stream_lookup_outcomes_hourly")
    source = stream_table(spark, data_dir, tables.LOOKUPS, max_files_per_trigger)
    ok = (F.col("http_status") == 200) & F.col("error").isNull()
    hourly = (
        source.withWatermark("requested_at", lateness)
        .groupBy(F.window("requested_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lookups"),
            F.count_if(ok).alias("ok"),
            F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed"),
            F.count_if(F.col("http_status").isNull()).alias("no_response"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
        .select(F.col("w.start").alias("window_start"), "lookups", "ok", "failed", "no_response", "avg_latency_ms")
    )
    sink = merge_into(f"{out}/hourly", lambda cur, upd: replace_by_key(cur, upd, ["window_start"]))
    run_to_end(hourly.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return read_merged(spark, f"{out}/hourly", HOURLY)


def lookup_retry_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_hours: float = lookups.FIRST_DELAY_HOURS,
    longest_hours: float = lookups.LONGEST_DELAY_HOURS,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """When each title whose last lookup failed is due for another try, while the log streams in.

    The stored table keeps only attempts that are not settled by a later success, so it
    is much smaller than the log, and any order of rows or batches gives the same result.
    """
    out = _dir(spark, out_dir, "retry_schedule")
    source = stream_table(spark, data_dir, tables.LOOKUPS, max_files_per_trigger)
    run_to_end(source.writeStream.foreachBatch(merge_into(f"{out}/open", lookups.open_attempts)), f"{out}/_checkpoint")
    return lookups.retry_schedule(read_merged(spark, f"{out}/open", OPEN), first_hours, longest_hours)
