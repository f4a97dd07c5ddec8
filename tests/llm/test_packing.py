"""Packing against an exhaustive search, and exact tiling of every document."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ratingsmith.llm.packing import SEQUENCE_COST, choose_cuts, pack_documents, padding


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cost(cuts, costs, window):
    total, last = 0, 0
    for cut in cuts:
        total += padding(cut - last, window) + costs[cut] + SEQUENCE_COST
        last = cut
    return total


@given(st.lists(st.tuples(st.integers(1, 40), st.integers(0, 9)), min_size=1, max_size=9))
def test_cuts_cost_as_little_as_the_best_of_all(steps):
    window = 48
    places = list(itertools.accumulate(step for step, _ in steps))
    costs = dict(zip(places, (c for _, c in steps)))
    got = choose_cuts(places, list(costs.values()), window, least_unpadded=1)
    assert got[-1] == places[-1]
    assert all(b - a <= window for a, b in zip([0, *got], got))
    ways = [
        [*inner, places[-1]] for n in range(len(places)) for inner in itertools.combinations(places[:-1], n)
    ]
    allowed = [cuts for cuts in ways if all(b - a <= window for a, b in zip([0, *cuts], cuts))]
    best = min(cost(cuts, costs, window) for cuts in allowed)
    assert cost(got, costs, window) == best


def test_pieces_tile_documents_and_sequences(documents):
    from tokenizers import Tokenizer

    rows = [
        (1, "One sentence. Another one!\nA third"),
        (2, None),
        (3, ""),
        (None, "no id here"),
        (5, "word " * 900 + "end."),
        (6, "x" * 3000),
        (7, "Σάς  two  spaces\tand <|endoftext|> marks."),
    ]
    got = pack_documents(documents(rows), tokenizer_file(), window=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == {doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_no_documents_give_no_pieces(documents):
    assert pack_documents(documents([]), tokenizer_file()).count() == 0
