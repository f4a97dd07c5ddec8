"""Clean a text corpus and pack it for training, stage by stage.

Each stage takes what the one before it kept.  All but the last return rows of
the documents table, unchanged; the last returns pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import read_corpus, row_key
from ratingsmith.llm.decontaminate import LEAST_EDITED, find_passages
from ratingsmith.llm.near_duplicates import surplus_rows
from ratingsmith.llm.packing import pack_documents
from ratingsmith.llm.toxicity import score_toxicity
from ratingsmith.session import store, work_dir


def _without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """The documents whose row key is not among the rejected ones in column ``key``."""
    gone = rejected.select(F.col(key).alias("gone")).distinct()
    return docs.join(gone, row_key(docs) == gone["gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted toxic, learning from the folder's labels."""
    keyed = docs.withColumn("row", row_key(docs))
    scores = score_toxicity(keyed, read_corpus(spark, data_dir, "labels"), "row")
    return _without(docs, scores.where("predicted = 1"), "row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, with the lowest id, of each group of near copies and repeated rows."""
    surplus = store(surplus_rows(docs), work_dir(spark, "surplus_rows"), "repeated")
    repeated = surplus.where("repeated").select("row")
    once = docs.join(repeated, row_key(docs) == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, surplus, "row").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark.

    Items of a few words also stand in texts that never saw the benchmark, so they
    reject nothing.
    """
    keyed = docs.withColumn("doc_id", row_key(docs))
    return _without(docs, find_passages(keyed, read_corpus(spark, data_dir, "benchmark"), LEAST_EDITED), "doc_id")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of each document and the training sequences that hold them."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one returns."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), work_dir(spark, name))
    return docs
