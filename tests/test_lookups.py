"""Lookup-log reports against their reference SQL, and merge properties."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import lookups as lk
from ratingsmith.plans import lookups
from tests.oracle import assert_same, normalize

CASES = [
    ("latest_lookup_per_item", lookups.latest_lookup_per_item, lookups.LATEST_LOOKUP_PER_ITEM_SQL),
    ("item_metadata", lookups.item_metadata, lookups.ITEM_METADATA_SQL),
    ("failed_lookups", lookups.failed_lookups, lookups.FAILED_LOOKUPS_SQL),
    ("display_titles", lookups.display_titles, lookups.DISPLAY_TITLES_SQL),
    ("lookup_outcomes_by_status", lookups.lookup_outcomes_by_status, lookups.LOOKUP_OUTCOMES_BY_STATUS_SQL),
    ("items_pending_lookup", lookups.items_pending_lookup, lookups.ITEMS_PENDING_LOOKUP_SQL),
    ("upsert_item_metadata", lookups.upsert_item_metadata, lookups.UPSERT_ITEM_METADATA_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf01(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), sql, odd)


def test_failed_and_clean_partition_latest(spark, sf01):
    meta = lookups.item_metadata(spark, sf01)
    failed = lookups.failed_lookups(spark, sf01)
    clean = meta.where(F.col("error").isNull()).select("anime_id")
    assert failed.join(clean, "anime_id").count() == 0
    assert failed.count() + clean.count() == lookups.latest_lookup_per_item(spark, sf01).count()


def test_merge_is_order_and_batch_independent(spark, sf01):
    log = lookups.inputs.lookups(spark, sf01)
    whole = lookups.upsert_item_metadata(spark, sf01, tempfile.mkdtemp(prefix="meta-whole-"))
    path = tempfile.mkdtemp(prefix="meta-batches-")
    # newest rows first, so older rows arrive late in later batches
    for lo, hi in [(150, 10**9), (60, 150), (0, 60)]:
        batch = log.where((F.col("fetch_id") >= lo) & (F.col("fetch_id") < hi))
        out = lookups.merge_into_metadata_table(spark, path, batch)
    again = lookups.merge_into_metadata_table(spark, path, log)
    expected = normalize([tuple(r) for r in whole.collect()])
    assert normalize([tuple(r) for r in out.collect()]) == expected
    assert normalize([tuple(r) for r in again.collect()]) == expected


def test_metadata_cases(spark):
    # made-up answer bodies for the test: complete, empty, nulls, truncated, failed
    rows = [
        (1, 1, 200, '{"data": {"title_english": "A", "synopsis": " S. [Written by Staff Rewrite] \\n", "episodes": 12, '
         '"score": 8.0, "genres": [{"name": "X"}, {"name": "Y"}], "trailer": {"url": "", "embed_url": "e"}}}', None),
        (2, 2, 200, '{"data": {}}', None),
        (3, 3, 200, '{"data": {"title_english": "", "synopsis": null, "score": null, "genres": [], "duration": ""}}', None),
        (4, 4, 200, '{"data": {"score": 8', None),
        (5, 5, 404, '{"status": 404}', "HTTP 404"),
        (6, 6, 200, '{"data": null}', None),
        (7, 7, 200, "{'data': {}}", None),
        (8, 8, 200, '{"data": {"score": NaN}}', None),
        (9, 9, 200, '{"data": {}} trailing', None),
        (10, 10, 200, ' {"data": {"status": "x"}}\n', None),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, anime_id long, http_status int, payload string, error string")
    out = {r["anime_id"]: r for r in lk.item_metadata(df.withColumn("requested_at", F.current_timestamp())).collect()}
    na = "Información no disponible"
    assert out[1]["synopsis"] == "S." and out[1]["episodes"] == "12" and out[1]["score"] == "8.0"
    assert out[1]["genres"] == ["X", "Y"] and out[1]["trailer_url"] == "e" and out[1]["image_url"] == na
    assert out[2]["synopsis"] == na and out[2]["genres"] == [] and out[2]["title_english"] is None
    assert out[3]["title_english"] is None and out[3]["score"] == na and out[3]["duration"] == ""
    assert out[4]["error"] == "malformed payload" and out[4]["synopsis"] is None
    assert out[5]["error"] == "HTTP 404"
    assert out[6]["error"] is None and out[6]["status"] == na
    assert [out[i]["error"] for i in (7, 8, 9)] == ["malformed payload"] * 3
    assert out[10]["error"] is None and out[10]["status"] == "x"


def test_completed_catalog_fills_only_what_is_missing(spark, tmp_path):
    from ratingsmith import schemas

    at = datetime.datetime(2025, 1, 1)
    body = '{"data": {"title_english": "New", "genres": [{"name": "A"}, {"name": null}, {"name": "B"}], "studios": []}}'
    titles = [(1, "One", " Unknown ", None, "", "TV"), (2, "Two", "Kept ", "X", "S", "TV"), (3, "Three", None, "Unknown", "S", None)]
    rows = [(*t, None, None, None, 0) for t in titles]
    spark.createDataFrame(rows, schemas.CATALOG).write.parquet(str(tmp_path / "anime.parquet"))
    log = [(1, 1, at, 200, 1, body, None), (2, 2, at, 200, 1, body, None), (3, 3, at, 500, 1, None, "HTTP 500"), (4, 9, at, 200, 1, body, None)]
    spark.createDataFrame(log, schemas.LOOKUPS).write.parquet(str(tmp_path / "api_payloads.parquet"))
    got = {r.item_id: tuple(r)[1:] for r in lookups.complete_catalog(spark, str(tmp_path)).collect()}
    assert got == {
        1: ("One", "New", "A, B", "", "TV", ["english_name", "genres"]),
        2: ("Two", "Kept ", "X", "S", "TV", []),
        3: ("Three", None, "Unknown", "S", None, []),
    }


def test_failed_lookups_parse_each_body_once(spark, odd):
    plan = lookups.failed_lookups(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_numbers_keep_their_written_form(spark):
    # made-up answers; the synopsis quotes a score too
    def body(score, episodes):
        return '{"data": {"synopsis": "its \\"score\\": 8.1", "stats": {"score": 3.50}, "score": %s, "episodes": %s}}' % (score, episodes)

    cases = [("8.10", "12"), ("8.0", "1e2"), ("3.5", "-0"), ('"8.1"', "null"), ("7.830", '"n/a"')]
    rows = [(k, k, None, 200, 1, body(*case), None) for k, case in enumerate(cases)]
    table = spark.createDataFrame(rows, "fetch_id bigint, anime_id bigint, requested_at timestamp, http_status int, latency_ms int, payload string, error string")
    got = {r.anime_id: (r.score, r.episodes) for r in lk.item_metadata(table).collect()}
    assert got[0] == ("8.10", "12") and got[1] == ("8.0", "1e2") and got[4] == ("7.830", "n/a")
    assert got[3][0] == "8.1"
