"""The similarity join against comparing every pair, on made-up near copies."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from ratingsmith.llm.components import connected_components
from ratingsmith.llm.near_duplicates import (
    MOST_GROUPS,
    group_hashes,
    least_shared,
    link_sets,
    near_duplicate_groups,
    size_classes,
)


def shingle_set(text, size):
    words = (text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, likeness):
    sets = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    home = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= likeness * len(sets[a] | sets[b]):
                low, high = sorted((home[a], home[b]))
                home = {k: low if v == high else v for k, v in home.items()}
    return sets, home


@pytest.mark.parametrize(("size", "likeness"), [(4, Fraction(85, 100)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
def test_groups_equal_comparing_every_pair(documents, size, likeness):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for length in [1, 2, 3, 4, 5, 6, 8, 12, 20, 35, 60, 120, 300]:
        base = rng.choices(vocabulary, k=length)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3, " ".join(copy)))
    rows += [(9001, None), (9002, ""), (9003, " \t")]
    rng.shuffle(rows)
    sets, home = components(rows, size, likeness)
    got = {r.doc_id: r for r in near_duplicate_groups(documents(rows), size, likeness).collect()}
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(x) for k, x in sets.items()}
    assert {k: r.component_id for k, r in got.items()} == home


def test_case_repeated_rows_and_no_documents(documents):
    rows = [(5, "One two THREE four five"), (3, "one TWO three\nfour  five"), (3, "one two three four five")]
    got = near_duplicate_groups(documents([*rows, (None, "alone here")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [(3, 3), (3, 3), (5, 3)]
    assert len(got) == 4
    assert near_duplicate_groups(documents([])).count() == 0


def test_sets_that_can_link_share_a_group_hash():
    rng = np.random.default_rng(1)
    likeness = Fraction(4, 5)
    bounds = size_classes(likeness)
    for size in [5, 9, 10, 25, 26, 80, 400]:
        for _ in range(200):
            a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            gone = int(len(a) * (1 - likeness))  # a subset is the hardest partner of another size
            b = np.sort(rng.permutation(a)[gone:])
            shared = set(group_hashes(a, likeness, bounds).tolist()) & set(group_hashes(b, likeness, bounds).tolist())
            assert shared


def test_long_texts_have_no_more_group_hashes_than_short_ones():
    bounds = size_classes(Fraction(4, 5))
    for size in [400, 4000, 40000]:
        found = np.unique(np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64))
        assert len(group_hashes(found, Fraction(4, 5), bounds)) <= 2 * MOST_GROUPS


def test_long_chains_become_one_component(spark):
    chain = spark.range(1, 200).selectExpr("id * 7919 % 200 as a", "(id + 1) * 7919 % 200 as b")
    extra = spark.createDataFrame([(500, 501), (501, 500), (7, 7), (None, 3)], "a bigint, b bigint")
    got = connected_components(chain.unionByName(extra)).collect()
    nodes = {x for row in chain.collect() for x in row}
    assert len(got) == len(nodes) + 2
    assert {r.component for r in got if r.node < 500} == {min(nodes)}
    assert {r.component for r in got if r.node >= 500} == {500}


def test_links_within_a_neighbourhood_join_what_all_links_would():
    rng = random.Random(7)
    for _ in range(150):
        likeness = Fraction(rng.choice([60, 80, 85, 100]), 100)
        base = rng.sample(range(10**6), rng.randint(1, 40))
        sets = {tuple(sorted({rng.choice([x, x, x, x, x, x, rng.randrange(90)]) for x in base})) for _ in range(25)}
        arrays = [np.array(x, np.uint64) for x in sets]
        home = list(range(len(arrays)))
        joined = list(home)

        def join(homes, a, b):
            return [homes[a] if h == homes[b] else h for h in homes]

        for a, b in link_sets(home, arrays, likeness):
            joined = join(joined, a, b)
        for a, x in enumerate(map(set, sets)):
            for b, y in enumerate(map(set, sets)):
                if a < b and len(x & y) >= likeness * len(x | y):
                    home = join(home, a, b)
        group = lambda homes: {frozenset(i for i, h in enumerate(homes) if h == root) for root in homes}
        assert group(joined) == group(home)


def test_linked_sets_share_enough_groups():
    rng = np.random.default_rng(3)
    for likeness in (Fraction(4, 5), Fraction(85, 100)):
        bounds = size_classes(likeness)
        for size in [150, 260, 400, 900, 2500]:
            for _ in range(60):
                a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
                gone = int(len(a) * (1 - likeness))
                b = np.sort(rng.permutation(a)[gone:])
                shared = set(group_hashes(a, likeness, bounds).tolist()) & set(group_hashes(b, likeness, bounds).tolist())
                many = [sum(x % 2 == odd for x in shared) for odd in (0, 1)]
                for x in (a, b):
                    least = least_shared(len(x), likeness, bounds)
                    assert many[0] >= least[0] or many[1] >= least[1]


def test_a_common_passage_does_not_link_texts(documents):
    rng = random.Random(9)
    passage = " ".join(f"p{k}" for k in range(200))
    rows = [(k, passage + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(200))) for k in range(40)]
    rows += [(100 + k, text + " end") for k, text in rows[:10]]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(rows)).collect()}
    assert got == {k: k % 100 for k in got}
