"""Remove passages that occur more than once in a corpus, byte for byte.

All strings of a fixed length are put into buckets that are refined until strings in
one bucket are equal, as when a suffix array is built, but without listing every
place.  Each string is represented by the place within it where a hash of a few bytes
is least, so equal strings are represented at equal places, and neighbouring strings
mostly share one.

1. The bytes that follow each such place are the first buckets.  Places alone in
   their bucket are done: none of their strings occur elsewhere.
2. The others are refined by all bytes that their strings cover.  Places that still
   share a bucket have all their strings in common and are done too.
3. What is left lies at the edges of repeated passages.  There, identifiers of ever
   longer parts are made from those of two shorter ones, up to whole strings.

Sets of identifiers travel as bitmaps of fixed size, whose false hits only bring
places on that a later step finds alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import read_corpus, row_key, small_batches, text_of
from ratingsmith.llm.phrases import bitmap, in_map
from ratingsmith.session import work_dir

GRAM = 8  # bytes whose hash chooses a string's place
SLICE = 1 << 20  # strings of a long text that are looked at together
EDGES = 20_000  # edges that one task refines, on average, and at most of one bucket
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _grams(text: bytes, start: int, many: int) -> np.ndarray:
    """The eight bytes at each place, as numbers."""
    return np.ndarray(many, np.dtype("<u8"), text, start, (1,))


def places(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(place, first, last): the strings that start from first to last are represented by the place.

    Every string of the text is represented once, at a place in its first half.
    """
    reach = length // 2  # places that are compared for each string
    for start in range(0, len(text) - length + 1, SLICE):
        strings = min(SLICE, len(text) - length + 1 - start)
        many = strings + reach - 1
        least = (_grams(text, start, many) * _MIX) >> np.uint64(32) << np.uint64(32) | np.arange(many, dtype=np.uint64)
        width = 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:strings], least[reach - width : reach - width + strings])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], strings) - 1
        chosen = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        yield from zip((chosen + start).tolist(), (first + start).tolist(), (last + start).tolist())


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _heads(length: int) -> Callable:
    """A hash of the bytes behind each place that all its strings have."""
    head = length - length // 2 + 1

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                found += [xxhash.xxh3_64_intdigest(text[p : p + head]) for p, _, _ in places(text, length)]
            yield pa.RecordBatch.from_arrays([_signed(found)], names=["key"])

    return scan


def _shared(length: int, heads: np.ndarray) -> Callable:
    """Places whose head may occur elsewhere, with a hash of all that their strings cover."""
    head = length - length // 2 + 1

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, spans, rows = [], [], []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                found = list(places(text, length))
                keys += [xxhash.xxh3_64_intdigest(text[p : p + head]) for p, _, _ in found]
                spans += [(text, *x) for x in found]
                rows += [row] * len(found)
            kept = np.flatnonzero(in_map(heads, np.array(keys, np.uint64))).tolist()
            cover = [xxhash.xxh3_64_intdigest(t[i : j + length], seed=p - i) for t, p, i, j in map(spans.__getitem__, kept)]
            columns = [_signed([keys[k] for k in kept]), _signed(cover), pa.array([rows[k] for k in kept], pa.int64())]
            columns += [pa.array([spans[k][side] for k in kept], pa.int32()) for side in (2, 3)]
            yield pa.RecordBatch.from_arrays(columns, names=["head", "cover", "row", "first", "last"])

    return scan


def string_ids(text: bytes, length: int) -> np.ndarray:
    """An identifier of the string of this length at each place of a text.

    Identifiers of twice as many bytes are made from two that lie so far apart.
    """
    ids, width = _grams(text, 0, len(text) - GRAM + 1) * _MIX, GRAM
    while width < length:
        step = min(width, length - width)
        low, high = ids[: len(ids) - step], ids[step:]
        ids = (low ^ (low >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + (high ^ (high >> np.uint64(32))) * _MIX
        width += step
    return ids


def _cut_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each edge with the bytes that its strings cover, cut from the whole text."""
    for batch in small_batches(batches, 100):
        rows = []
        for row, text, edges in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("edges").to_pylist()):
            text = text.as_py()
            rows += [(row, e["head"], e["many"], e["kinds"], e["first"], text[e["first"] : e["stop"]]) for e in edges]
        yield pa.RecordBatch.from_pylist([dict(zip(_EDGE.names, x)) for x in rows], schema=_EDGE)


_EDGE = pa.schema(
    [("row", pa.int64()), ("head", pa.int64()), ("many", pa.int64()), ("kinds", pa.int64()), ("first", pa.int32()), ("bytes", pa.binary())]
)
_EDGE_TYPE = "row bigint, head bigint, many bigint, kinds bigint, first int, bytes binary"
_SPAN_TYPE = "row bigint, start int, stop int"


def _edge_strings(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(identifier, edge, start) of every string of a batch of edges."""
    texts = batch.column("bytes").to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    strings = sizes - length + 1
    edge = np.repeat(np.arange(len(texts)), strings)
    within = np.arange(len(edge)) - np.repeat(np.cumsum(strings) - strings, strings)
    ids = string_ids(b"".join(texts), length)
    return ids[np.repeat(np.cumsum(sizes) - sizes, strings) + within], edge, within + batch.column("first").to_numpy()[edge]


def _refine(length: int) -> Callable:
    """Spans of the edges' strings that occur again among the edges of this task."""

    def refine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, starts, many = [np.empty(0, np.uint64)], *([np.empty(0, np.int64)] for _ in range(3))
        for batch in small_batches(batches):
            found, edge, start = _edge_strings(batch, length)
            ids.append(found)
            starts.append(start)
            rows.append(batch.column("row").to_numpy()[edge])
            many.append(batch.column("many").to_numpy()[edge])
        ids, rows, starts, many = map(np.concatenate, (ids, rows, starts, many))
        _, alike = np.unique(ids, return_inverse=True)
        again = np.flatnonzero((np.bincount(alike, many)[alike] > 1) & (many == 1)) if len(ids) else np.empty(0, np.int64)
        rows, starts = rows[again], starts[again]
        new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)))[: len(rows)]
        end = np.append(np.flatnonzero(new)[1:], len(rows)) - 1 if len(rows) else np.empty(0, np.int64)
        columns = rows[new], starts[new], starts[end] + length
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(t)) for x, t in zip(columns, (np.int64, np.int32, np.int32))], names=["row", "start", "stop"]
        )

    return refine


def _strings(length: int) -> Callable:
    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, edge, start = _edge_strings(batch, length)
            columns = [pa.array(ids.view(np.int64)), batch.column("row").take(pa.array(edge)), pa.array(start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("many").take(pa.array(edge))], names=["id", "row", "start", "many"])

    return strings


def _edge_spans(edges: DataFrame, total: int, length: int) -> DataFrame:
    """Spans of the edges' strings that occur elsewhere, large buckets string by string."""
    few = edges.where(F.col("kinds") <= EDGES).repartition(total // EDGES + 1, "head")
    listed = edges.where(F.col("kinds") > EDGES).mapInArrow(_strings(length), "id bigint, row bigint, start int, many bigint")
    again = listed.groupBy("id").agg(F.sum("many").alias("all")).where("all > 1").select("id")
    large = listed.where("many = 1").join(again, "id").select("row", "start", (F.col("start") + length).alias("stop"))
    return few.mapInArrow(_refine(length), _SPAN_TYPE).unionByName(large)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row, start, stop`` of spans that cover every string of ``length`` bytes that starts elsewhere too.

    ``texts`` has ``row`` and ``text`` as binary; spans may overlap.
    """
    spark = texts.sparkSession
    heads = texts.select("text").mapInArrow(_heads(length), "key bigint").groupBy("key").count().where("count > 1")
    path = work_dir(spark, "shared_places")
    scan = _shared(length, bitmap(heads))
    texts.mapInArrow(scan, "head bigint, cover bigint, row bigint, first int, last int").write.parquet(path)
    shared = spark.read.parquet(path)

    covers = work_dir(spark, "covers")
    one = F.min(F.struct("row", "first", "last")).alias("one")
    shared.groupBy("head", "cover").agg(F.count("*").alias("many"), one).write.parquet(covers)
    groups = spark.read.parquet(covers)
    stop = (F.col("last") + length).alias("stop")
    whole = shared.join(groups.where("many > 1").select("head", "cover"), ["head", "cover"]).select("row", F.col("first").alias("start"), stop)

    mixed = groups.groupBy("head").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = groups.join(mixed, "head").select("head", "many", "kinds", "one.row", "one.first", (F.col("one.last") + length).alias("stop"))
    asked = work_dir(spark, "edges")
    edges.groupBy("row").agg(F.collect_list(F.struct("head", "many", "kinds", "first", "stop")).alias("edges")).write.parquet(asked)
    by_row = spark.read.parquet(asked)
    total = by_row.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0))).first()[0]
    near = _with_rows(texts, bitmap(by_row.select(F.col("row").alias("key"))), True)
    cut = work_dir(spark, "edge_texts")
    near.join(by_row, "row").mapInArrow(_cut_edges, _EDGE_TYPE).write.parquet(cut)
    return whole.unionByName(_edge_spans(spark.read.parquet(cut), total, length))


def _with_rows(texts: DataFrame, bits: np.ndarray, inside: bool) -> DataFrame:
    """Texts whose row key the bitmap may hold, or those that it doesn't."""

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_map(bits, batch.column("row").to_numpy().view(np.uint64)) == inside))

    return texts.mapInArrow(select, texts.schema)


_KEPT_TYPE = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<start:bigint,stop:bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and take them out."""
    for batch in small_batches(batches, 100):
        sizes, digests, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            text, merged, kept, at = text.as_py(), [], sha256(), 0
            for span in sorted(spans or [], key=lambda x: x["start"]):
                if merged and span["start"] <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                else:
                    merged.append(span)
            for span in merged:
                kept.update(text[at : span["start"]])
                at = span["stop"]
            kept.update(text[at:])
            sizes.append(len(text))
            digests.append(kept.hexdigest())
            removed.append(merged)
        gone = [sum(x["stop"] - x["start"] for x in spans) for spans in removed]
        columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, gone, list(map(len, removed))))]
        columns += [pa.array(digests, pa.string()), pa.array(removed, _SPANS)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: its size, what was removed, the hash of what is left, and the removed spans.

    Takes ``doc_id`` and ``text``; other columns are ignored, a null text is empty.
    Every byte is removed that lies in a string of ``length`` UTF-8 bytes (16 at least)
    that starts anywhere else too, in the same text or another; so all copies go.
    Texts shorter than ``length`` stay whole.  Repeated rows are copies of each
    other, and null ids stay null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key(docs).alias("row"), text_of(docs).cast("binary").alias("text"))
    path = work_dir(spark, "repeated_spans")
    spans = repeated_spans(texts.select("row", "text"), length)
    spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).write.parquet(path)
    found = spark.read.parquet(path)
    bits = bitmap(found.select(F.col("row").alias("key")))
    changed = _with_rows(texts, bits, True).join(found, "row", "left")
    same = _with_rows(texts, bits, False).withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType))
    return changed.mapInArrow(_remove, _KEPT_TYPE).unionByName(same.mapInArrow(_remove, _KEPT_TYPE))


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take out of every document what 400 bytes or more have in common with another place."""
    return remove_repeats(read_corpus(spark, data_dir))
