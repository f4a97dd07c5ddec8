"""Mined phrases against counting every run of words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratingsmith.llm import phrases
from ratingsmith.llm.phrases import Shard, frequent_phrases, mine_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pieces(text):
    return [re.findall(r"[^\x20\x09]+", x) for x in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER))]


def counted(rows, longest):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        for piece in pieces(text):
            words[lang or "und"] += len(piece)
            for size in range(1, longest + 1):
                for i in range(len(piece) - size + 1):
                    counts[lang or "und", tuple(piece[i : i + size])] += 1
    return counts, words


def mined(rows, support, longest, top):
    counts, words = counted(rows, longest)
    kept = {k: a for k, a in counts.items() if a >= support and len(k[1]) > 1}
    scored = []
    for (lang, phrase), a in kept.items():
        n = words[lang]
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        longer = [p for (other, p), b in kept.items() if other == lang and len(p) > len(phrase) and b >= a]
        if not any(p[i : i + len(phrase)] == phrase for p in longer for i in range(len(p))):
            scored.append((lang, -score, -a, " ".join(phrase).encode(), left, right, n))
    out, ranks = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["of", "The", "the", "é", "𝒳", " ", "\x1c", "red", "sea", "New", "york", "city", "a" * 300]
    texts = []
    for _ in range(400):
        text = ""
        for _ in range(rng.randint(0, 30)):
            text += rng.choice([rng.choice(words), "new York city", "red sea of the", "the the the the the the"])
            text += rng.choice([" ", " ", " ", " ", "  \t", ", ", ".", "\n", "\x0b", "\r\n"])
        texts.append((rng.choice(["en", "en", "en", "de", None]), text))
    return [*texts, ("en", None), ("fr", ""), ("fr", "single"), ("en", "red sea " * 5000)]


@pytest.mark.parametrize(("support", "shard"), [(25, 1 << 25), (25, 3000), (3, 3000)])
def test_phrases_equal_counting_all_runs(spark, rows, monkeypatch, support, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    monkeypatch.setattr(phrases, "COUNT_BYTES", shard)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 700)
    table = spark.createDataFrame([(*x, 7, "a") for x in rows], "lang string, text string, n int, phrase string")
    got = [tuple(r) for r in mine_collocations(table, support, 5, 60).orderBy("lang", "rank").collect()]
    assert got == mined(rows, support, 5, 60)


def test_counts_are_whole(spark, rows):
    table = spark.createDataFrame(rows, "lang string, text string")
    counts, words = counted(rows, 3)
    got = {(r.lang, r.phrase): r.a for r in frequent_phrases(table, 10, 3).collect()}
    expected = {(lang, " ".join(p)): a for (lang, p), a in counts.items() if a >= 10}
    assert got == expected | {(lang, None): n for lang, n in (words | {"fr": 1}).items()}


def test_words_of_a_shard():
    shard = Shard([b"One two", b"", b"three,four  FIVE"])
    assert [shard.phrase(k, 1) for k in range(5)] == [b"one", b"two", b"three", b"four", b"five"]
    assert shard.phrase(3, 2) == b"four five"
    assert (shard.sequence() == 0).tolist() == [False, False, True, False, True, False, False, True]
    assert len(Shard([b""]).words) == len(Shard([b", ."]).words) == 0


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
