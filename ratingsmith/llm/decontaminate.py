"""Find benchmark passages in texts, exact or with a few edits.

A passage with at most ``k`` edits keeps all but ``k * q`` of its q-grams, and
they lie within ``k`` places of one diagonal.  So the q-grams a text shares
with a benchmark item are counted in overlapping bands of diagonals, bands
with too few are passed over, and the rest are verified by aligning the item
with that stretch of the text.

Texts are compared in lower case with every run of other characters than
letters and digits as one space.  Items too short for edits are found where they
stand as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import read_corpus, text_of

Q = 8  # bytes in a q-gram, read as one 64-bit number
EDITS = 0.05  # edits allowed for each byte of an item
LEAST_EDITED = 24  # shorter items are found as exact whole words only
SLICE = 1 << 20  # bytes of a long text searched at a time
BLOCK_BYTES = 4 << 20  # benchmark text searched at a time
FILTER_BITS = 22

_SEPARATORS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_RUNS = re.compile(rb"  +")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

FOUND = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
_ARROW = pa.schema([(column.split()[0], pa.int64()) for column in FOUND.split(", ")])


def plain(text: str) -> bytes:
    """Lower-cased letters and digits with single spaces between them."""
    return _RUNS.sub(b" ", text.encode("utf-8", "surrogatepass").translate(_SEPARATORS)).strip()


def q_grams(text: bytes) -> np.ndarray:
    """Every ``Q`` bytes in a row as a 64-bit number, by place."""
    count = len(text) - Q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(count, np.uint64)
    for shift in range(min(Q, count)):
        part = np.frombuffer(text, "<u8", (len(text) - shift) // Q, shift)
        out[shift::Q] = part[: len(out[shift::Q])]
    return out


def best_alignment(item: bytes, text: bytes, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the stretch of ``text`` nearest to ``item``, if within budget.

    Either end of the text is free.  Rows run along the item; each cell keeps
    the place where its alignment began.
    """
    if (at := text.find(item)) >= 0:
        return 0, at, at + len(item)
    letters = np.frombuffer(text, np.uint8)
    places = np.arange(len(text) + 1)
    costs, begins = np.zeros(len(text) + 1, np.int64), places.copy()
    for letter in item:
        across = costs[:-1] + (letters != letter)
        down = costs[1:] + 1
        new = np.concatenate(([costs[0] + 1], np.minimum(across, down)))
        start = np.concatenate(([begins[0]], np.where(across <= down, begins[:-1], begins[1:])))
        # moving along the text costs one a place: the running least of cost minus place
        level = new - places
        source = np.maximum.accumulate(np.where(level == np.minimum.accumulate(level), places, 0))
        costs, begins = level[source] + places, start[source]
        if costs.min() > budget:
            return None
    end = int(costs.argmin())
    return int(costs[end]), int(begins[end]), end


class ItemIndex:
    """The q-grams of some benchmark items, with their places.

    An item that repeats the same few q-grams would meet a text of that kind at
    every pair of places.  Its q-grams are listed once, at no place, so that bands
    of it are stretches of the text about twice as long as the item.
    """

    def __init__(self, items: list[tuple[int | None, bytes]]) -> None:
        short = [len(text) < LEAST_EDITED for _, text in items]
        self.items = [(i, b" " + text + b" " if few else text) for (i, text), few in zip(items, short)]
        self.tiny = [(i, text) for i, text in self.items if len(text) < Q]
        self.items = [(i, text) for i, text in self.items if len(text) >= Q]
        lengths = np.array([len(text) for _, text in self.items], np.int64)
        self.longest = int(lengths.max(initial=Q))
        exact = np.array([text.startswith(b" ") for _, text in self.items], bool)  # a plain text never does
        self.budget = np.where(exact, 0, (lengths * EDITS).astype(np.int64))
        self.least = np.maximum(1, lengths - Q + 1 - self.budget * Q)
        self.width = 2 * self.budget + 2
        grams, places = [], []
        for k, (_, text) in enumerate(self.items):
            every = q_grams(text)
            once, many = np.unique(every, return_counts=True)
            if (many**2).sum() > 4 * len(every):
                self.width[k] = 2 * (lengths[k] + 2 * self.budget[k]) + 2
                every = once
            grams.append(every)
            places.append(np.arange(len(every)) if every is not once else np.zeros(len(every), np.int64))
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *places])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._slots(every)] = True

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint64(64 - FILTER_BITS)

    def search(self, text: bytes) -> list[tuple[int | None, int, int, int]]:
        """(item_id, start, end, edits) of every item's stretches in a plain text.

        Of stretches of one item that overlap, the nearest to the item is kept.
        """
        text = b" " + text + b" "
        found = []
        for item_id, words in self.tiny:
            at = text.find(words)
            while at >= 0:
                found.append((item_id, at, at + len(words), 0))
                at = text.find(words, at + 1)
        for start in range(0, len(text), SLICE):
            part = text[start : start + SLICE + 4 * self.longest]
            found += [(i, start + begin, start + end, edits) for i, begin, end, edits in self._search(part)]
        kept: list[tuple[int | None, int, int, int]] = []
        for hit in sorted(set(found), key=lambda x: (x[0] is None, x[0] or 0, x[1], x[3])):
            if kept and kept[-1][0] == hit[0] and hit[1] < kept[-1][2] - 1:  # whole words may share a space
                if hit[3] < kept[-1][3]:
                    kept[-1] = hit
            else:
                kept.append(hit)
        # places count without the space before the text, and those around whole words
        return [(i, *self._bare(text, begin, end), edits) for i, begin, end, edits in kept]

    @staticmethod
    def _bare(text: bytes, begin: int, end: int) -> tuple[int, int]:
        inner = text[begin:end]
        return begin + len(inner) - len(inner.lstrip()) - 1, begin + len(inner.rstrip()) - 1

    def _search(self, text: bytes) -> Iterator[tuple[int | None, int, int, int]]:
        grams = q_grams(text)
        at = np.flatnonzero(self.filter[self._slots(grams)])
        low = np.searchsorted(self.grams, grams[at], "left")
        many = np.searchsorted(self.grams, grams[at], "right") - low
        if not many.any():
            return
        at, low, many = at[many > 0], low[many > 0], many[many > 0]
        hit = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
        item, diagonal = self.item[hit], np.repeat(at, many) - self.place[hit]
        # every diagonal lies in two bands, so some band holds all that an alignment touches
        width = self.width[item]
        for half in (0, 1):
            band = (diagonal + half * width // 2) // width
            order = np.lexsort((band, item))
            i, b = item[order], band[order]
            first = np.flatnonzero(np.concatenate(([True], (i[1:] != i[:-1]) | (b[1:] != b[:-1]))))
            counts = np.diff(np.append(first, len(i)))
            for k in first[counts >= self.least[i[first]]].tolist():
                item_id, words = self.items[i[k]]
                budget, w = int(self.budget[i[k]]), int(self.width[i[k]])
                begin = int(b[k]) * w - half * w // 2 - budget
                begin, end = max(0, begin), min(len(text), begin + w + 2 * budget + len(words))
                found = best_alignment(words, text[begin:end], budget)
                if found and found[0] <= budget:
                    yield item_id, begin + found[1], begin + found[2], found[0]


def find_passages(docs: DataFrame, benchmark: DataFrame, least_item: int = 1) -> DataFrame:
    """One row per document, item and place: doc_id, item_id, start, end, edits.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the
    benchmark.  Places are bytes of the plain text.  Items of fewer than
    ``LEAST_EDITED`` plain bytes are found as exact whole words; those of fewer than
    ``least_item`` are left out.  Null texts and
    items without letters or digits find nothing; repeated items and documents are
    found each on their own.  The benchmark is
    a set of questions for all documents: it is searched in blocks of bounded
    size, one pass over the corpus for each.
    """

    def block(items: list[tuple[int, bytes]]) -> DataFrame:
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items)
            for batch in batches:
                rows = [
                    (doc_id, *found)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for found in index.search(plain(text.as_py()))
                ]
                columns = zip(*rows) if rows else [[] for _ in _ARROW]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], schema=_ARROW)

        return narrow.mapInArrow(search, FOUND)

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of(docs).alias("text"))
    found, items, size = [], [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        words = plain(text or "")
        if len(words) < least_item:
            continue
        if size + len(words) > BLOCK_BYTES and items:
            found.append(block(items))
            items, size = [], 0
        items.append((item_id, words))
        size += len(words)
    result = block(items)
    for part in found:
        result = result.unionByName(part)
    return result


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for the benchmark's passages."""
    return find_passages(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
