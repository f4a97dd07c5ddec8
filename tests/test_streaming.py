"""Streaming jobs: final tables equal their batch definitions, also across
many micro-batches, late rows and a stop followed by a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import lookups
from ratingsmith.streaming import jobs
from ratingsmith.streaming import reference_sql as ref
from tests.oracle import assert_same

CASES = [
    ("stream_item_stats", jobs.stream_item_stats, ref.STREAM_ITEM_STATS_SQL),
    ("stream_best_items", jobs.stream_best_items, ref.STREAM_BEST_ITEMS_SQL),
    ("stream_validate_ratings", jobs.stream_validate_ratings, ref.STREAM_VALIDATE_RATINGS_SQL),
    ("stream_latest_lookup", jobs.stream_latest_lookup, ref.STREAM_LATEST_LOOKUP_SQL),
    ("stream_lookup_outcomes_hourly", jobs.stream_lookup_outcomes_hourly, ref.STREAM_LOOKUP_OUTCOMES_HOURLY_SQL),
    ("lookup_retry_schedule", jobs.lookup_retry_schedule, ref.LOOKUP_RETRY_SCHEDULE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf01(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), sql, sf01)


def _split_copy(src_dir: str, dst_dir: str, name: str, parts: int, first: int) -> list:
    """Copy table ``name`` as a folder of ``parts`` files in table order; write the first ``first`` now."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in range(first):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))
    return [(os.path.join(folder, f"part-{i:03d}.parquet"), chunks[i]) for i in range(first, parts)]


def _stage(src: str, names: list[str], parts: int, first: int):
    work = tempfile.mkdtemp(prefix="stream-input-")
    rest = []
    for n in ["anime", "anime_ratings", "own_ratings", "api_payloads"]:
        if n in names:
            rest += _split_copy(src, work, n, parts, first)
        else:
            shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(work, f"{n}.parquet"))
    return work, rest


@pytest.mark.parametrize(
    "name,fn,sql,tables",
    [
        ("stream_item_stats", jobs.stream_item_stats, ref.STREAM_ITEM_STATS_SQL, ["anime_ratings"]),
        ("stream_best_items", jobs.stream_best_items, ref.STREAM_BEST_ITEMS_SQL, ["anime_ratings"]),
        ("stream_validate_ratings", jobs.stream_validate_ratings, ref.STREAM_VALIDATE_RATINGS_SQL, ["anime_ratings", "own_ratings"]),
        ("stream_latest_lookup", jobs.stream_latest_lookup, ref.STREAM_LATEST_LOOKUP_SQL, ["api_payloads"]),
        ("stream_lookup_outcomes_hourly", jobs.stream_lookup_outcomes_hourly, ref.STREAM_LOOKUP_OUTCOMES_HOURLY_SQL, ["api_payloads"]),
        ("lookup_retry_schedule", jobs.lookup_retry_schedule, ref.LOOKUP_RETRY_SCHEDULE_SQL, ["api_payloads"]),
    ],
    ids=lambda v: v if isinstance(v, str) and v.startswith("stream") else "",
)
def test_many_batches_and_restart(spark, sf01, name, fn, sql, tables):
    work, rest = _stage(sf01, tables, parts=6, first=3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    fn(spark, work, out_dir=out, max_files_per_trigger=1)
    for path, chunk in rest:
        pq.write_table(chunk, path)
    result = fn(spark, work, out_dir=out, max_files_per_trigger=1)
    assert_same(result, sql, sf01)


def test_streams_without_input(spark, tmp_path):
    for name in ["anime", "anime_ratings", "own_ratings", "api_payloads"]:
        (tmp_path / f"{name}.parquet").mkdir()
    for job in (jobs.stream_item_stats, jobs.stream_latest_lookup, jobs.stream_lookup_outcomes_hourly, jobs.lookup_retry_schedule):
        assert job(spark, str(tmp_path)).count() == 0


def test_a_late_success_settles_earlier_failures(spark):
    # made-up lookups of one title, the success among them arriving last
    def log(*rows):
        found = [(i, 5, at, status, 1, "{}" if status == 200 else None, error) for i, at, status, error in rows]
        schema = "fetch_id bigint, anime_id bigint, at string, http_status int, latency_ms int, payload string, error string"
        return spark.createDataFrame(found, schema).withColumn("requested_at", F.to_timestamp("at"))

    failures = log(*[(i, f"2025-01-01 {i:02d}:00", 500, "down") for i in range(12)])
    attempts = lookups.open_attempts(None, failures)
    first = lookups.retry_schedule(attempts).first()
    assert (first.failures, first.due_at.day - first.last_requested_at.day) == (12, 7)
    late = lookups.open_attempts(attempts, log((50, "2025-01-01 09:30", 200, None)).unionByName(failures))
    row = lookups.retry_schedule(late).first()
    assert (row.failures, row.last_error, row.due_at.hour) == (2, "down", 13)
    assert lookups.retry_schedule(lookups.open_attempts(late, log((51, "2025-01-02 00:00", 200, None)))).count() == 0
