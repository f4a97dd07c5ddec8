"""Toxicity scores on made-up texts whose insults are invented word stems."""

from __future__ import annotations

import random

import pytest

from ratingsmith.llm.toxicity import SpellingModels, score_toxicity, spellings


@pytest.fixture(scope="module")
def scored(spark, documents):
    rng = random.Random(5)
    syllables = ["ta", "re", "mi", "no", "ka", "lu", "se"]
    rows, labels = [], []
    for doc_id in range(600):
        text = ["".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(20, 200))]
        toxic = doc_id % 5 == 0
        if toxic:
            text[rng.randrange(len(text))] = "blorg" + rng.choice(syllables) + rng.choice(syllables)
        rows.append((doc_id, " ".join(text)))
        labels.append((doc_id, int(toxic)))
    rows += [(9000, None), (9001, "  "), (None, "tare mino"), (9002, "tare " * 20_000 + "BLORGtare!")]
    table = spark.createDataFrame([*labels, (None, 1), (7777, None)], "doc_id bigint, toxic int")
    return score_toxicity(documents(rows), table).collect()


def test_held_out_texts_are_told_apart(scored):
    held = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(held) > 100
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in held)


def test_odd_texts(scored):
    got = {r.doc_id: r for r in scored}
    assert len(scored) == 604
    assert all(0 <= r.score <= 1 for r in scored)
    assert got[9000].score == got[9001].score and got[9000].predicted == 0
    assert (got[None].predicted, got[9002].predicted) == (0, 1)


def test_without_labels_nothing_is_toxic(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    got = score_toxicity(documents([(1, "a"), (2, None)]), labels).collect()
    assert [r.predicted for r in got] == [0, 0]
    assert score_toxicity(documents([]), labels).count() == 0


def test_unseen_words_say_nothing():
    models = SpellingModels([("hello", 5, 5), ("again", 5, 5)])
    assert abs(models.ratio("zzqy")) < 1e-9
    assert spellings("ab") == ["^a", "^ab", "^ab$"]


def test_a_word_seen_once_speaks_for_its_class():
    models = SpellingModels([("hello", 50, 50), ("again", 50, 50), ("zzqy", 0, 1), ("wrux", 1, 0)])
    assert models.ratio("zzqy") > 1
    assert models.ratio("wrux") < -1
