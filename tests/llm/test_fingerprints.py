"""Fingerprints against plain set arithmetic on the same paragraphs."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ratingsmith.llm.fingerprints import PIECE_END, WIDTH, fingerprint_versions, peel, sketch, subtract


def paragraphs(text):
    return {part for part in re.split("\n|" + PIECE_END, text) if part}


def alike(a, b):
    a, b = paragraphs(a), paragraphs(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_versions_equal_plain_sets(documents):
    rng = random.Random(3)
    lines = [f"Line {i} é. And more {i}.\n" for i in range(300)]
    rows = [(i * 7, "".join(rng.sample(lines, rng.choice([1, 3, 10, 80])))) for i in range(40)]
    rows += [(1000, None), (1001, ""), (1002, rows[5][1]), (1003, rows[5][1]), (None, "no id\nat all"), (2000, "ä" * 5001)]
    got = {r.doc_id: r for r in fingerprint_versions(documents(rows)).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    for (doc_id, text), (_, after) in zip(order, [*order[1:], order[0]]):
        text, after, r = text or "", after or "", got[doc_id]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(r.near_edited - alike(text, edited)) < 1e-9
        assert abs(r.near_next - alike(text, after)) < 1e-9
    assert got[1002].fingerprint == got[1003].fingerprint != got[1000].fingerprint == got[1001].fingerprint


def test_full_sketches_do_not_peel(spark):
    digests = F.transform(F.sequence(F.lit(1), F.col("id").cast("int")), lambda x: F.xxhash64(x))
    none = F.array().cast("array<bigint>")
    left = subtract(sketch(none, WIDTH), sketch(digests, WIDTH))
    got = [r[0] for r in spark.range(1, 200, 60).select(peel(left, WIDTH)).collect()]
    assert got == [1, None, None, None]


def test_one_or_no_document(documents):
    one = fingerprint_versions(documents([(5, "a\nb")])).first()
    assert one.near_next == 1.0
    assert fingerprint_versions(documents([])).count() == 0
