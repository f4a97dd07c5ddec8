"""Opinion reports against reference SQL, brute force and made-up raters."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from ratingsmith.plans import inputs
from ratingsmith.plans import opinions as plans
from tests.oracle import assert_same

RATING = "user_id int, item_id int, rating int"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (plans.titles_liked_together, plans.TITLES_LIKED_TOGETHER_SQL),
        (plans.compare_personal_taste, plans.COMPARE_PERSONAL_TASTE_SQL),
        (plans.score_spread_per_item, plans.SCORE_SPREAD_PER_ITEM_SQL),
    ],
)
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), sql, folder)


def solved(rows, damping):
    """Both offsets from all equations at once."""
    users, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = np.mean([r[2] for r in rows])
    width = len(users) + len(items)
    left, right = damping * np.eye(width), np.zeros(width)
    for user, item, score in rows:
        at = [users.index(user), len(users) + items.index(item)]
        left[np.ix_(at, at)] += 1
        right[at] += score - mean
    return dict(zip(items, mean + np.linalg.solve(left, right)[len(users):]))


def test_fair_ranks(spark, sf01):
    rows = plans.rank_items_fairly(spark, sf01, min_ratings=300).collect()
    ranked = sorted((r for r in rows if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) > 10
    assert ranked == sorted(ranked, key=lambda r: (-r.fair_rating, r.item_id))
    assert all(r.rank is None for r in rows if r.num_ratings < 300 or r.name is None)
