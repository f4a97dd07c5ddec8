"""Token counts against the public unigram tokenizer itself."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingsmith.llm.unigram_counts import SPACE, PieceCounter, count_tokens, read_pieces


def library(pieces):
    from tokenizers import Tokenizer, models, pre_tokenizers

    # the placeholder scores like the rarest piece, so it changes no minimum
    unknown = ("\U0010fffe", min(score for _, score in pieces))
    tokenizer = Tokenizer(models.Unigram([unknown, *pieces], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


# many ties: scores are equal or sums of each other
SMALL = [(SPACE, -1.0), (SPACE + "a", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("bb", -1.5)]
COUNTER, EXACT = PieceCounter(SMALL), library(SMALL)


@settings(deadline=None, max_examples=500)
@given(st.text(st.sampled_from("aabbcé \n" + SPACE), max_size=14))
def test_ties_and_unknown_runs_count_as_in_the_library(text):
    assert COUNTER.count(text)[0] == EXACT(text)


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_whole_documents(spark, sf001, documents, pieces):
    exact = library(pieces)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = [*map(tuple, texts), (None, "no id"), (-1, None), (-2, ""), (-3, " x" * 9000)]
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(rows), pieces).collect()}
    assert got == {doc_id: exact(text or "") for doc_id, text in rows}


def test_no_documents(documents):
    assert count_tokens(documents([]), SMALL).count() == 0
