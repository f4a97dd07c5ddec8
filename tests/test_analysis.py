"""Leaderboards and statistics against their reference SQL, on two scales."""

from __future__ import annotations

import pytest

from ratingsmith.plans import analysis
from tests.oracle import assert_same

CASES = [
    ("item_stats", analysis.item_stats, analysis.ITEM_STATS_SQL),
    ("item_stats_with_catalog", analysis.item_stats_with_catalog, analysis.ITEM_STATS_WITH_CATALOG_SQL),
    ("best_items", analysis.best_items, analysis.BEST_ITEMS_SQL),
    ("worst_items", analysis.worst_items, analysis.WORST_ITEMS_SQL),
    ("genre_stats", analysis.genre_stats, analysis.GENRE_STATS_SQL),
    ("studio_stats", analysis.studio_stats, analysis.STUDIO_STATS_SQL),
    ("top_genres", analysis.top_genres, analysis.TOP_GENRES_SQL),
    ("top_studios", analysis.top_studios, analysis.TOP_STUDIOS_SQL),
    ("ratings_leaderboards", analysis.ratings_leaderboards, analysis.RATINGS_LEADERBOARDS_SQL),
    ("rating_histogram_per_item", analysis.rating_histogram_per_item, analysis.RATING_HISTOGRAM_PER_ITEM_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), sql, odd)


def test_best_items_plan_is_top_k(spark, sf001):
    plan = analysis.best_items(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_best_items_ranks_are_dense_and_ordered(spark, sf01):
    rows = analysis.best_items(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    means = [round(r["avg_rating"], 6) for r in rows]
    assert means == sorted(means, reverse=True)
    assert all(r["num_ratings"] >= 1000 for r in rows)
