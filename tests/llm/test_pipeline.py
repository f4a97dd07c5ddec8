"""The whole pipeline on a small made-up corpus with one planted case of each kind."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels whose toxic texts hold an invented insult, the texts they label, and one passage."""
    rng = random.Random(3)
    path = tmp_path_factory.mktemp("corpus")
    prose = lambda n: ["".join(rng.choices(["ta", "re", "mi", "no", "ka", "lu", "se"], k=3)) for _ in range(n)]
    rows = [(k, " ".join(prose(40) + ["blorgta"] * (k % 6 == 0))) for k in range(300)]
    spark.createDataFrame([(k, int(k % 6 == 0)) for k, _ in rows], "doc_id bigint, toxic int").write.parquet(str(path / "labels.parquet"))
    passage = " ".join(prose(30))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path), rows, passage


def test_clean_rows_stay_beside_rejected_ones_of_the_same_id(spark, documents, folder):
    path, rows, passage = folder
    clean = [(None, rows[1][1]), (None, rows[2][1]), (7000, rows[3][1])]
    toxic = [(None, rows[4][1] + " blorgta"), (7000, rows[5][1] + " blorgta")]
    docs = documents([*rows, *clean, *toxic])
    kept = corpus_pipeline.drop_toxic(spark, docs, path).where("doc_id is null or doc_id = 7000")
    assert {(r.doc_id, r.text) for r in kept.collect()} == set(clean)
    docs = documents([*clean, (None, passage), (7000, "tare " + passage)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, path)
    assert {(r.doc_id, r.text) for r in kept.collect()} == set(clean)


def test_one_row_of_each_group_of_copies_stays(spark, documents, folder):
    path, rows, _ = folder
    (_, a), (_, b), (_, c), (_, d) = rows[1:5]
    docs = documents([(5, a)] * 3 + [(None, b)] * 2 + [(None, b + " mino"), (None, c), (8, c + " mino"), (9, d), (None, ""), (None, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, path).collect()
    found = [(r.doc_id, r.text) for r in kept]
    assert sum(text in (b, b + " mino") for _, text in found) == 1
    assert sorted(x for x in found if x[0]) == [(5, a), (8, c + " mino"), (9, d)]
    assert len(found) == 6


def test_each_stage_removes_its_cases_only(spark, tmp_path):
    rng = random.Random(2)
    syllables = ["ta", "re", "mi", "no", "ka", "lu", "se"]
    prose = lambda n: ["".join(rng.choices(syllables, k=3)) for _ in range(n)]
    passage = " ".join(prose(30))
    rows, labels, toxic = [], [], set()
    for doc_id in range(300):
        text = prose(rng.randint(30, 90))
        if doc_id % 6 == 0:
            text[4] = "blorg" + rng.choice(syllables)
            toxic.add(doc_id)
        rows.append((doc_id, " ".join(text)))
        labels.append((doc_id, int(doc_id % 6 == 0)))
    clean = {doc_id for doc_id, _ in rows} - toxic
    rows += [(900, rows[1][1]), (901, rows[2][1] + " mino"), (902, "Mino. " + passage + " tare"), (903, None), (904, "")]
    docs = spark.createDataFrame([(*r, "xx", "a", 1) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.collect()})
    every = clean | {900, 901, 902, 903, 904}
    assert left == [every, every - {900, 901}, every - {900, 901, 902}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[-1]
