"""Mined negatives against scoring every pair, on made-up vectors with many ties."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratingsmith.llm.hard_negatives import VectorIndex, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def mined(rows, step, positives=5, negatives=3):
    kept = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, whole), whole)
    out = set()
    for anchor, (label, vector) in kept.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, k) for i, (k, v) in kept.items() if i != anchor)
        for goal, positive, _ in [x for x in scored if x[2] == label][:positives]:
            inside = [x for x in scored if x[2] != label and 50 * -goal <= 100 * -x[0] <= 95 * -goal]
            for rank, (score, negative, _) in enumerate(inside[:negatives], 1):
                out.add((anchor, positive, rank, negative, -goal, -score))
    return out


@pytest.mark.parametrize("spread", [0.004, 0.3])
def test_negatives_equal_scoring_every_pair(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 9))
    rows = []
    for i in range(700):
        label = int(rng.integers(4))
        vector = centres[(label + (i % 7 == 0)) % 4] + rng.normal(size=9) * spread
        rows.append((i, [float(x) for x in np.round(vector, 1)], label))
    rows += [
        (900, None, 1), (901, [1.0] * 9, None), (902, [1.0, None], 1), (903, [float("nan")], 1), (904, [float("inf")], 1),
        (None, [1.0] * 9, 1), (10, [9.0] * 9, 3), (20, rows[20][1], rows[20][2]), (910, [], 2), (920, [0.0] * 9, 2), (930, [1.0, 1.0], 0),
    ]
    table = spark.createDataFrame([(*x, "extra") for x in rows], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(table, 10).collect()]
    assert len(got) == len(set(got))
    assert set(got) == mined(rows, 10)


def test_the_index_finds_every_pair_above_the_threshold():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 11)) * 40 * rng.choice([0, 0.1, 1], (300, 1)))
    anchors = vectors[:50]
    exact = anchors @ vectors.T
    for floor in [-1e9, 0, 900, 9000, 1e9]:
        floors = np.full(50, float(floor)) + np.arange(50)
        a, r, score = VectorIndex(vectors).search(anchors, floors)
        assert set(zip(a, r)) == set(zip(*np.nonzero(exact >= floors[:, None])))
        assert (score == exact[a, r]).all()


def test_no_vectors_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(7, [1.0], 1, "x"), (8, [1.0], 2, "x")], SCHEMA)).count() == 0
