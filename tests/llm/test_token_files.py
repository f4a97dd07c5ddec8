"""Exact round trips of the id codec and of whole token files."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingsmith.llm import rans
from ratingsmith.llm.token_files import read_token_files, write_token_files
from ratingsmith.llm.tokens import SpacedEncoder


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def exact():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def remembered():
    return SpacedEncoder(tokenizer_file())


@pytest.mark.parametrize("size", [0, 1, 511, 513, rans.BLOCK + 7, 3 * rans.BLOCK])
def test_segments_round_trip_and_blocks_decode_alone(size):
    rng = np.random.default_rng(size)
    ids = (rng.pareto(0.7, size) % 50_000).astype("<u4")
    segment = rans.Segment(rans.encode(ids))
    assert (segment.ids() == ids).all()
    for k in reversed(range(len(segment.checkpoints))):
        assert (segment.block(k) == ids[k * rans.BLOCK : (k + 1) * rans.BLOCK]).all()


def test_one_repeated_id_and_damage():
    ids = np.full(5000, 4_000_000_000, "<u4")
    assert (rans.Segment(rans.encode(ids)).ids() == ids).all()
    ids = np.arange(5000, dtype="<u4")
    data = bytearray(rans.encode(ids))
    data[-40] ^= 1
    with pytest.raises(ValueError):
        rans.Segment(bytes(data)).ids()


@settings(deadline=None)
@given(text=st.text(st.sampled_from("ab1é'.s \n\t \u001c<|>"), max_size=30))
def test_remembered_words_give_the_tokenizers_ids(exact, remembered, text):
    got = np.frombuffer(remembered(text), "<u4").tolist()
    assert got == exact(text)


def test_files_return_every_document_in_order(spark, documents, exact, tmp_path):
    rows = [(9, "last one  here"), (2, None), (None, "no id"), (4, "same"), (4, "same"), (5, "a b " * 3000)]
    write_token_files(documents(rows), tokenizer_file(), str(tmp_path / "ids"))
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 2, 4, 4, 5, 9]
    texts, at = dict(rows), 0
    for r in got:
        ids = np.array([*exact(texts[r.doc_id] or ""), 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), crc32(ids.tobytes()))
        at += len(ids)


def test_no_documents_give_empty_files(spark, documents, tmp_path):
    write_token_files(documents([]), tokenizer_file(), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
