"""Write a corpus as compact files of token ids, and read them back.

Documents are range partitioned by id, so the files, taken in order, hold the
ids in ascending order of documents.  Each task encodes its documents once
and writes segments of the format in ``rans``; a segment is one row, so any
store that Spark reaches can hold the files and any task can decode its part.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingsmith.llm import rans
from ratingsmith.llm.common import read_corpus, text_of
from ratingsmith.llm.tokens import SpacedEncoder
from ratingsmith.session import work_dir

SEGMENT = 1 << 21

_SEGMENTS = pa.schema(
    [
        ("part", pa.int64()),
        ("first", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)
SEGMENTS = (
    "part bigint, first bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"
)
_DOCUMENTS = pa.schema(
    [(name, pa.int64()) for name in ("part", "doc_id", "start", "n_tokens", "ids_crc32")]
)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every text, add ``end_id``, and write the ids under ``path``.

    Takes columns ``doc_id`` and ``text``.  A null text is empty and keeps its
    end id; a null id sorts first; repeated ids stand next to each other.  A
    document is never split over segments, however long it is.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = SpacedEncoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def segment() -> pa.RecordBatch:
            data = rans.encode(np.frombuffer(b"".join(texts), "<u4"))
            row = [part, first, size // 4, doc_ids, [len(x) // 4 for x in texts], data]
            return pa.RecordBatch.from_pylist([dict(zip(_SEGMENTS.names, row))], schema=_SEGMENTS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
                if size >= 4 * SEGMENT:
                    yield segment()
                    first += size // 4
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield segment()

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of(docs).alias("text"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every segment; one row per document with its place in the whole stream."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = rans.Segment(row["data"]).ids()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                checks = [crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [[row["part"]] * len(ends), row["doc_ids"], starts + row["first"], row["lengths"], checks]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], schema=_DOCUMENTS)

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # one row per file, so a single ordered window stays small
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        segments.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    documents = segments.select("part", "first", "doc_ids", "lengths", "data").mapInArrow(
        decode, "part bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return documents.join(files, "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as token files and return what reading them gives."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token_files")
    write_token_files(read_corpus(spark, data_dir), tokenizer, path)
    return read_token_files(spark, path)
