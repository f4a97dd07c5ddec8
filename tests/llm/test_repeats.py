"""Removed repeats against comparing every string of the texts, on made-up passages."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ratingsmith.llm import repeats
from ratingsmith.llm.repeats import places, remove_repeats, string_ids


def plainly(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        spans = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(text) else 0
        out.append((doc_id, len(text), int(gone.sum()), spans, sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    text = lambda n: "".join(rng.choices("abcd é", k=n))
    passages = [text(rng.choice([30, 39, 40, 41, 60, 90, 200])) for _ in range(12)]
    made = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            cut = rng.randrange(20)
            parts.append(rng.choice([text(rng.randint(0, 60)), passage, passage[cut:], passage[: len(passage) - cut]]))
        made.append("".join(parts))
    made += made[:20] + ["ab" * 300, "x" * 100, "x" * 40, "x" * 39, "", None, passages[11] * 3, "z" + "ab" * 30]
    return [(k, x) for k, x in enumerate(made)] + [(0, made[0]), (None, made[0]), (None, text(100))]


@pytest.mark.parametrize(("edges", "part"), [(20_000, 1 << 20), (2, 64)])
def test_removal_equals_comparing_every_string(documents, rows, monkeypatch, edges, part):
    monkeypatch.setattr(repeats, "EDGES", edges)
    monkeypatch.setattr(repeats, "SLICE", part)
    got = remove_repeats(documents(rows), 40).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == plainly(rows, 40)
    for r in got:
        assert r.n_removed == sum(x.stop - x.start for x in r.spans) and r.n_spans == len(r.spans)


def test_every_string_has_one_place_that_follows_from_its_bytes():
    rng = random.Random(4)
    text = bytes(rng.choices(b"ab", k=900)) + b"a" * 100
    chosen = {}
    starts = []
    for place, first, last in places(text, 50):
        for i in range(first, last + 1):
            starts.append(i)
            assert 0 <= place - i < 25
            assert chosen.setdefault(text[i : i + 50], place - i) == place - i
    assert starts == list(range(len(text) - 49))
    assert list(places(b"short", 50)) == []


def test_identifiers_are_equal_where_strings_are():
    text = b"abcabcabcabcabcabcabcabcabcabcabd" * 3
    for length in (16, 17, 31, 40):
        ids = string_ids(text, length)
        assert len(ids) == len(text) - length + 1
        assert len(set(ids.tolist())) == len({text[i : i + length] for i in range(len(ids))})


def test_no_documents(documents):
    assert remove_repeats(documents([])).count() == 0
