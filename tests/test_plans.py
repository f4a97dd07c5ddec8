"""Physical plan shapes that the jobs rely on at scale."""

from __future__ import annotations

from ratingsmith.operators import candidates
from ratingsmith.plans import analysis, lookups


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _initial(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_latest_per_title_limits_before_the_shuffle(spark, sf01):
    plan = _initial(lookups.latest_lookup_per_item(spark, sf01))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan[partial:]
    assert plan.count("WindowGroupLimit") == 2


def test_pool_cut_limits_before_the_shuffle(spark):
    scores = spark.createDataFrame(
        [(u, i, float((u * 7 + i) % 13)) for u in range(5) for i in range(40)],
        "user_id int, item_id int, predicted_rating double",
    )
    plan = _initial(candidates.candidate_pool(scores, 10))
    assert plan.count("WindowGroupLimit") == 2


def test_title_statistics_prune_columns_and_aggregate_partially(spark, sf01):
    plan = _initial(analysis.item_stats(spark, sf01))
    assert "ReadSchema: struct<anime_id:bigint,rating:string>" in plan
    assert "partial_count" in plan and "partial_avg" in plan


def test_best_items_is_a_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in _initial(analysis.best_items(spark, sf01))


def test_leaderboards_read_ratings_once(spark, sf01):
    plan = _executed(analysis.ratings_leaderboards(spark, sf01))
    assert "anime_ratings" not in plan


def test_lookup_bodies_are_parsed_once(spark, sf01):
    plan = lookups.item_metadata(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
