"""What the corpus operators share: reading tables and working on words.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased,
so Python's own byte methods split and lower-case whole texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the data folder, as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def text_of(docs: DataFrame, text_col: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """A hash of a row's id and text, either of which may be null; only repeated rows share it."""
    return F.xxhash64(docs["doc_id"].cast("bigint"), text_of(docs))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's text, modulo ``modulus``: a stable way to deal ids into folds.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows a thousand at a time, so that results held for a batch stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def words(text: str) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8 bytes."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def letter_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()
