"""Input preparation reports against their reference SQL, plus sketch accuracy."""

from __future__ import annotations

import pytest

from ratingsmith.plans import inputs, prepare
from tests.oracle import assert_same, duckdb_rows

CASES = [
    ("cast_ratings", prepare.cast_ratings, prepare.CAST_RATINGS_SQL),
    ("cast_personal_ratings", prepare.cast_personal_ratings, prepare.CAST_PERSONAL_RATINGS_SQL),
    ("merge_personal_ratings", prepare.merge_personal_ratings, prepare.MERGE_PERSONAL_RATINGS_SQL),
    ("personal_overlap_counts", prepare.personal_overlap_counts, prepare.PERSONAL_OVERLAP_COUNTS_SQL),
    ("normalize_catalog", prepare.normalize_catalog, prepare.NORMALIZE_CATALOG_SQL),
    ("explode_catalog_tags", prepare.explode_catalog_tags, prepare.EXPLODE_CATALOG_TAGS_SQL),
    ("orphan_rated_titles", prepare.orphan_rated_titles, prepare.ORPHAN_RATED_TITLES_SQL),
    ("unrated_catalog_titles", prepare.unrated_catalog_titles, prepare.UNRATED_CATALOG_TITLES_SQL),
    ("preview_inputs", prepare.preview_inputs, prepare.PREVIEW_INPUTS_SQL),
    ("input_row_counts", prepare.input_row_counts, prepare.INPUT_ROW_COUNTS_SQL),
    ("load_and_profile_inputs", prepare.load_and_profile_inputs, prepare.LOAD_AND_PROFILE_INPUTS_SQL),
    ("validate_training_ratings", prepare.validate_training_ratings, prepare.VALIDATE_TRAINING_RATINGS_SQL),
    ("rated_items", prepare.rated_items, prepare.RATED_ITEMS_SQL),
    ("unscored_users", prepare.unscored_users, prepare.UNSCORED_USERS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), sql, odd)


@pytest.mark.parametrize("name,fn,sql", CASES[:4] + CASES[10:], ids=[c[0] for c in CASES[:4] + CASES[10:]])
def test_matches_sql_sf001(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


SKETCHES = [
    (prepare.approx_distinct_raters_per_item, prepare.EXACT_DISTINCT_RATERS_PER_ITEM_SQL),
    (prepare.approx_distinct_raters_per_genre, prepare.EXACT_DISTINCT_RATERS_PER_GENRE_SQL),
    (prepare.approx_rated_items_per_user, prepare.EXACT_RATED_ITEMS_PER_USER_SQL),
]


@pytest.mark.parametrize("fn,sql", SKETCHES, ids=["per_item", "per_genre", "per_user"])
def test_sketch_estimates_within_five_percent(spark, odd, fn, sql):
    df = fn(spark, odd)
    got = {r[0]: r[1] for r in df.collect()}
    _, rows = duckdb_rows(sql, odd)
    exact = {r[0]: r[1] for r in rows}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_casting_edge_values(spark):
    from ratingsmith.operators.prepare import cast_ratings

    # score texts made up for the test, covering the odd forms people type
    raw = spark.createDataFrame(
        [
            (1, 10, "8"), (1, 10, " 8"), (1, 10, "8 "), (1, 10, "8.7"), (1, 10, "-1"), (1, 10, "1e1"),
            (1, 10, "8,5"), (1, 10, "n/a"), (1, 10, "ten"), (1, 10, "?"), (1, 10, ""), (1, 10, None),
            (3000000000, None, "7"), (1, 10, "-8.7"), (1, 10, "99999999999"), (1, 10, ".5"),
        ],
        "user_id bigint, anime_id bigint, rating string",
    )
    got = [tuple(r) for r in cast_ratings(raw).collect()]
    assert [g[2] for g in got] == [8, 8, 8, 8, -1, 10, None, None, None, None, None, None, 7, -8, None, 0]
    assert got[12][:2] == (None, None)


def test_outcomes_are_written_without_sorting(spark, sf001, tmp_path, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    write = prepare.versioned.write_next_with

    def recorded(*args):
        seen.append(int(spark.conf.get(key)))
        return write(*args)

    before = spark.conf.get(key)
    monkeypatch.setattr(prepare.versioned, "write_next_with", recorded)
    prepare.write_validated(inputs.merged(spark, sf001), str(tmp_path / "judged"))
    assert seen == [4]  # one open file for each outcome
    assert spark.conf.get(key) == before
