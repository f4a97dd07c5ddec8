"""Pack documents, in their order, into training sequences of a fixed length.

The corpus is one stream of tokens, each document followed by an end id.  A
dynamic program chooses where to cut it: a cut is free at a document's end,
costs a little at a sentence's end and more inside a sentence, and a sequence
costs its padding.  Within a stretch the cheapest start for every possible
cut comes from a monotone queue, so the work is linear in the candidates.

Documents keep the order in which the table stores them.  Each task packs its
own stretch of the table, about ``STRETCH`` tokens at a time, so nothing is
shuffled and a lost task repeats only its own sequences.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import read_corpus, text_of
from ratingsmith.llm.tokens import SentenceEncoder

STRETCH = 1 << 20
SENTENCE_CUT = 2
INNER_CUT = 8
INNER_STEP = 16
SEQUENCE_COST = 16
LEAST_UNPADDED = 64

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint"
)
_ARROW = pa.schema([(column.split()[0], pa.int64()) for column in PIECES.split(", ")])


def padding(length: int, window: int) -> int:
    """Pad tokens of a sequence: up to the window, none at a power of two."""
    return 0 if length & (length - 1) == 0 else window - length


def _unpadded_pairs(at: list[int], window: int, least_unpadded: int) -> tuple[list[int], list[int]]:
    """(ends, starts): numbers of places that lie a power of two apart, by end and then by length."""
    places = np.array(at)
    number = np.full(at[-1] + 1, -1)
    number[places] = np.arange(len(at))
    ends, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k in range(window.bit_length()):
        if least_unpadded <= 1 << k < window:
            end = np.flatnonzero(places >= 1 << k)
            start = number[places[end] - (1 << k)]
            ends.append(end[start >= 0])
            starts.append(start[start >= 0])
    order = np.argsort(np.concatenate(ends), kind="stable")
    return [x[order].tolist() for x in map(np.concatenate, (ends, starts))]


def choose_cuts(
    places: list[int], costs: list[int], window: int, least_unpadded: int = LEAST_UNPADDED
) -> list[int]:
    """The places at which to cut a stream so that padding plus cut costs are least.

    ``places`` are rising token positions where a cut is allowed, the stream's
    end last, no two further apart than ``window``; ``costs`` are the costs of
    cutting there.  Sequences below ``least_unpadded`` are never sought for their
    length alone.  Returns the chosen places, the end included.
    """
    at = [0, *places]
    best = [0]  # least cost of everything before a place
    came = [0]
    ends, starts = _unpadded_pairs(at, window, least_unpadded)
    ends.append(len(at))
    pair = 0
    queue: deque[int] = deque([0])  # starts within the window by rising key
    keys = [0]  # best + place: what a padded sequence from there costs, up to its end
    for j, (place, cost) in enumerate(zip(places, costs), 1):
        while at[queue[0]] < place - window:
            queue.popleft()
        start = queue[0]
        value = keys[start] + window - place
        while ends[pair] == j:
            i = starts[pair]
            if best[i] < value:
                value, start = best[i], i
            pair += 1
        value += cost + SEQUENCE_COST
        best.append(value)
        came.append(start)
        key = value + place
        keys.append(key)
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def _places(sentences: list[bytes], start: int, places: list[int], costs: list[int], step: int) -> int:
    """Add the allowed cuts of one document that begins at ``start``; returns its end."""
    place = start
    for sentence in sentences:
        end = place + len(sentence) // 4
        if end > place:
            inner = range(place + step, end, step)
            places.extend(inner)
            costs.extend([INNER_CUT] * len(inner))
            places.append(end)
            costs.append(SENTENCE_CUT)
            place = end
    if place > start:  # the end id stays with the last sentence
        places.pop()
        costs.pop()
    places.append(place + 1)
    costs.append(0)
    return place + 1


def pack_stretch(docs: list[tuple[int | None, list[bytes]]], end_id: int, window: int) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, crc32, doc_tokens, sequence, offset) of some documents."""
    places: list[int] = []
    costs: list[int] = []
    total, tail = 0, array("I", [end_id]).tobytes()
    for _, sentences in docs:
        total = _places(sentences, total, places, costs, min(INNER_STEP, max(1, window // 2)))
    cuts = choose_cuts(places, costs, window)
    sequence, opened, begin = 0, 0, 0
    for doc_id, sentences in docs:
        ids = b"".join(sentences) + tail
        count, start = len(ids) // 4, 0
        while start < count:
            end = min(count, cuts[sequence] - begin)
            yield doc_id, start, end - start, crc32(ids[4 * start : 4 * end]), count, sequence, begin + start - opened
            start = end
            if begin + end == cuts[sequence]:
                opened = cuts[sequence]
                sequence += 1
        begin += count


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """One row per piece of a document and the sequence that holds it.

    Takes columns ``doc_id`` and ``text``; others are ignored.  A null text is
    empty and still yields its end id; null and repeated ids stay as they are,
    each row packed on its own.  No documents give no rows.  A text of any
    length is cut into as many pieces as it needs.  ``sequence_id`` is unique
    but not gapless across tasks.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = SentenceEncoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        held, tokens = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            columns = [list(x) for x in zip(*pack_stretch(held, end_id, window))]
            columns[5] = [sequence + x for x in columns[5]]
            sequence = columns[5][-1] + 1
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                sentences = encode(text.as_py())
                held.append((doc_id, sentences))
                tokens += sum(map(len, sentences)) // 4 + 1
                if tokens >= STRETCH:
                    yield packed()
                    held, tokens = [], 0
        if held:
            yield packed()

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of(docs).alias("text"))
    return narrow.mapInArrow(pack, PIECES)


def pack_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_corpus(spark, data_dir), tokenizer)
