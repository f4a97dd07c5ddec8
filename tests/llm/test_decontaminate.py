"""Benchmark search against a plain edit-distance table, on made-up passages."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ratingsmith.llm.decontaminate import EDITS, ItemIndex, best_alignment, find_passages, plain


def least_edits(item, text):
    """Edits between an item and the nearest stretch of a text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@settings(deadline=None)
@given(st.binary(min_size=1, max_size=9), st.binary(max_size=20))
def test_alignment_costs_the_least_edits(item, text):
    item, text = bytes(x % 3 for x in item), bytes(x % 3 for x in text)
    edits, start, end = best_alignment(item, text, len(item))
    assert edits == least_edits(item, text)
    assert least_edits(item, text[start:end]) == edits


def test_exact_and_edited_passages_are_found(spark, documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(40)) for i in range(12)]
    rows, expected = [], {}
    for doc_id in range(60):
        item_id, passage = items[doc_id % 12]
        letters = list(passage.upper() if doc_id % 5 == 0 else passage)
        changes = doc_id % 4 * 3
        for _ in range(changes):
            place = rng.randrange(len(letters))
            rng.choice([lambda: letters.pop(place), lambda: letters.insert(place, "z"), lambda: letters.__setitem__(place, "z")])()
        text = prose(rng.randint(0, 300)) + ",  \n" + "".join(letters) + "! " + prose(9)
        rows.append((doc_id, text))
        edits = least_edits(plain(passage), plain(text))
        if edits <= int(len(plain(passage)) * EDITS):
            expected[doc_id, item_id] = edits
    rows += [(100, None), (101, ""), (102, prose(5000)), (None, items[3][1]), (103, items[4][1][:100])]
    expected[None, 3] = 0
    benchmark = spark.createDataFrame([*items, (50, None), (51, "?!"), (None, items[0][1])], "item_id int, text string")
    got = find_passages(documents(rows), benchmark).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in got if r.item_id is not None}
    assert found == expected
    assert len(set(expected.values())) > 4


def test_nothing_to_search(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_passages(documents([(1, "a" * 100)]), none).count() == 0
    some = spark.createDataFrame([(1, "a b c d " * 9)], "item_id int, text string")
    assert find_passages(documents([]), some).count() == 0


def test_short_items_are_found_as_whole_words():
    items = [(1, b"42"), (2, b"the red sea"), (3, b"blue"), (4, b"x" * 22)]
    text = b"42 the red seas 42 42 the red sea blueish 142 the red sea blue"
    got = ItemIndex(items).search(text)
    assert [(i, text[a:b]) for i, a, b, _ in got] == [(1, b"42")] * 3 + [(2, b"the red sea")] * 2 + [(3, b"blue")]
    assert {(i, a) for i, a, _, _ in got} == {(1, 0), (1, 16), (1, 19), (2, 22), (2, 46), (3, 58)}


def test_repetitive_texts_stay_small():
    passage = b"again " * 100
    index = ItemIndex([(1, passage.strip()), (2, b"other words that are not there at all")])
    text = b"again " * 500_000
    got = index.search(text.strip())
    assert got and {(i, edits) for i, _, _, edits in got} == {(1, 0)}
    assert all(a[2] <= b[1] for a, b in zip(got, got[1:])) and len(got) < len(text) / len(passage)
    assert index.search(b"begin " * 50 + passage[:-30] + b"agian again " * 2)[0][3] > 0
