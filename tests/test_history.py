"""Metadata history: reference SQL, and any order and portions of the lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import history
from ratingsmith.plans import inputs, lookups
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_matches_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(lookups.metadata_history(spark, folder), lookups.METADATA_HISTORY_SQL, folder)


def test_any_portions_give_the_same_history(spark, sf01, tmp_path):
    log = inputs.lookups(spark, sf01)
    whole = sorted(map(str, lookups.metadata_history(spark, sf01).collect()))
    runs = None
    for k, part in enumerate([3, 0, 2, 0, 1]):  # one portion arrives twice
        merged = history.merge_history(runs, log.where(F.pmod(F.hash("fetch_id"), F.lit(4)) == part))
        merged.write.parquet(f"{tmp_path}/{k}")
        runs = spark.read.parquet(f"{tmp_path}/{k}")
    assert sorted(map(str, history.intervals(runs).collect())) == whole


def test_current_values_are_those_of_the_latest_lookup(spark, sf01):
    now = lookups.metadata_history(spark, sf01).where("valid_to is null").groupBy("anime_id").pivot("field").agg(F.first("value"))
    kept = lookups.upsert_item_metadata(spark, sf01).withColumn("studios", F.array_join("studios", ", "))
    columns = ["anime_id", "title_english", "synopsis", "score", "studios"]
    assert sorted(map(str, now.select(columns).collect())) == sorted(map(str, kept.select(columns).collect()))


def test_a_late_lookup_splits_an_interval(spark):
    # made-up answers of one title
    def log(*rows):
        found = [(i, 5, at, 200, 1, '{"data": {"status": "%s"}}' % status, None) for i, at, status in rows]
        return spark.createDataFrame(found, "fetch_id bigint, anime_id bigint, at string, http_status int, latency_ms int, payload string, error string").withColumn(
            "requested_at", F.to_timestamp("at")
        )

    runs = history.merge_history(None, log((1, "2025-01-01 10:00", "on"), (2, "2025-01-03 10:00", "on")))
    late = history.merge_history(runs, log((3, "2025-01-02 10:00", "off"), (4, "2025-01-03 10:00", "on")))
    for table, expected in ((runs, [("on", 1, None, 2)]), (late, [("on", 1, 2, 1), ("off", 2, 3, 1), ("on", 3, None, 1)])):
        got = history.intervals(table).where("field = 'status'").orderBy("valid_from").collect()
        assert [(r.value, r.valid_from.day, r.valid_to and r.valid_to.day, r.num_lookups) for r in got] == expected
