"""Core operators on hand-sized rows with known answers, odd rows included.

All titles, ratings and scores below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from ratingsmith.functions.tags import explode_tags
from ratingsmith.operators import candidates, prepare, stats
from ratingsmith.sources import reports

CATALOG_CSV = (
    "ID,Name,English name,Genres,Studios,Type\n"
    "1,Alpha,Alpha,\"Action, Drama\",North,TV\n"
    "2,\"Beta, the \"\"Movie\"\"\",Unknown,Drama,\"North, South\",Movie\n"
    "3,Gamma°,Gamma,\"Action,Comedy\",Unknown,TV\n"
    "4,\"Delta\nTwo\",Delta,,South,OVA\n"
    "5,Epsilon,Epsilon,Drama,North,Movie\n"
)

RATINGS = [(1, 1, "10"), (2, 1, "8"), (3, 1, "9"), (1, 2, "5"), (2, 2, None), (1, 3, "9"), (2, 3, "9"), (3, 4, "2"), (3, 99, "7")]
PERSONAL = [(666666, 1, "9.0"), (666666, 4, "7.9")]


@pytest.fixture(scope="module")
def ratings(spark):
    raw = spark.createDataFrame(RATINGS, "user_id bigint, anime_id bigint, rating string")
    return prepare.cast_ratings(raw)


@pytest.fixture(scope="module")
def personal(spark):
    return prepare.cast_ratings(spark.createDataFrame(PERSONAL, "user_id bigint, anime_id bigint, rating string"))


def test_personal_scores_truncate(personal):
    assert [r["rating"] for r in personal.orderBy("item_id").collect()] == [9, 7]


def test_item_stats_skip_null_scores(ratings):
    got = {r["item_id"]: (r["num_ratings"], r["avg_rating"]) for r in stats.item_stats(ratings).collect()}
    assert got == {1: (3, 9.0), 2: (1, 5.0), 3: (2, 9.0), 4: (1, 2.0), 99: (1, 7.0)}


def test_tag_split_keeps_pieces_as_written(spark):
    df = spark.createDataFrame(
        [(1, "Action, Drama, "), (2, ""), (3, None), (4, "action, Action, Action"), (5, "A,B")], "item_id int, genres string"
    )
    rows = explode_tags(df, "genres", "tag", position_col="position").orderBy("item_id", "position").collect()
    assert [(r["item_id"], r["position"], r["tag"]) for r in rows] == [
        (1, 1, "Action"), (1, 2, "Drama"), (1, 3, ""),
        (2, 1, ""),
        (4, 1, "action"), (4, 2, "Action"), (4, 3, "Action"),
        (5, 1, "A,B"),
    ]


def test_type_match_is_exact(spark):
    cat = spark.createDataFrame(
        [(1, "a", "a", "TV"), (2, "b", "b", "TV "), (3, "c", "c", "tv"), (4, "d", "d", "Movie"), (5, "e", "e", None)],
        "item_id int, name string, english_name string, type string",
    )
    scores = spark.createDataFrame([(7, i, 10.0 - i) for i in range(1, 6)], "user_id int, item_id int, predicted_rating double")
    rated = spark.createDataFrame([], "user_id int, item_id int")
    lists = candidates.rank_unseen_by_type(candidates.candidate_pool(scores, 50), cat, rated).collect()
    assert sorted((r["type"], r["item_id"]) for r in lists) == [("Movie", 4), ("TV", 1)]


def test_scores_above_ten_are_not_clipped(spark):
    cat = spark.createDataFrame([(1, "a", "Unknown", "Movie")], "item_id int, name string, english_name string, type string")
    scores = spark.createDataFrame([(7, 1, 10.034)], "user_id int, item_id int, predicted_rating double")
    rated = spark.createDataFrame([], "user_id int, item_id int")
    row = candidates.rank_unseen_by_type(candidates.candidate_pool(scores), cat, rated).collect()[0]
    assert row["rating"] == 10.03 and row["english_name"] == "Unknown"


def test_concat_puts_series_first(spark):
    lists = spark.createDataFrame(
        [(1, "Movie", 1, 10, "m", "m", 9.0), (1, "TV", 2, 11, "t2", "t2", 8.0), (1, "TV", 1, 12, "t1", "t1", 9.5)],
        "user_id int, type string, rank int, item_id int, name string, english_name string, rating double",
    )
    rows = candidates.concat_lists(lists).orderBy("position").collect()
    assert [(r["position"], r["list_order"], r["item_id"]) for r in rows] == [(1, 1, 12), (2, 1, 11), (3, 2, 10)]


def test_outcomes_are_judged_in_order(spark):
    rows = [(None, None, None), (1, None, None), (1, 2, None), (1, 2, 0), (1, 2, 11), (1, 2, 11)]
    judged = prepare.with_outcome(spark.createDataFrame(rows, "user_id int, item_id int, rating int"))
    got = {r["outcome"]: r["num_rows"] for r in prepare.outcome_counts(judged).collect()}
    assert got == {"user_id": 1, "anime_id": 1, "rating": 1, "kept": 3}
    empty = prepare.outcome_counts(spark.createDataFrame([], "user_id int, item_id int, rating int").transform(prepare.with_outcome))
    assert {r["outcome"]: r["num_rows"] for r in empty.collect()} == {"user_id": 0, "anime_id": 0, "rating": 0, "kept": 0}


def test_rated_counts_whatever_the_score(spark):
    merged = spark.createDataFrame([(1, 5, None), (1, 5, 3), (1, None, 4), (2, 6, 1)], "user_id int, item_id int, rating int")
    users = spark.createDataFrame([(1,)], "user_id int")
    assert sorted(tuple(r) for r in prepare.rated_items(merged, users).collect()) == [(1, 5)]


def test_sample_rows_follow_the_order(spark, ratings):
    from ratingsmith.operators.topk import sample_rows

    rows = sample_rows(ratings, ["item_id", "user_id"], 3).collect()
    assert [(r["item_id"], r["user_id"]) for r in rows] == [(1, 1), (1, 2), (1, 3)]


def test_lookup_url_has_no_padding(spark):
    from ratingsmith.functions.text import lookup_url

    df = spark.createDataFrame([(7,), (40028,)], "item_id int")
    urls = [r[0] for r in df.select(lookup_url("https://service.test/anime/", "item_id")).collect()]
    assert urls == ["https://service.test/anime/7", "https://service.test/anime/40028"]


def test_exported_lists_are_shared_out_among_tasks(spark, tmp_path):
    lists = spark.range(40).selectExpr(
        "int(id) user_id", "'TV' type", "1 rank", "int(id) item_id", "'made up' name", "'made up' english_name", "9.3D rating"
    )
    out = reports.write_lists_csv(lists, str(tmp_path / "csv"))
    files = list(Path(out.removeprefix("file:")).rglob("part-*.csv"))
    assert len(files) == 40
    assert len({file.name.split("-")[1] for file in files}) > 1
