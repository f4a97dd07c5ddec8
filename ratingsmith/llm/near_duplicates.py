"""Join documents whose sets of word n-grams overlap, and group what links.

Two sets that are alike enough differ in few n-grams.  Dealing every set's
n-grams into one group more than that leaves some group equal in both, so a
shared group hash brings together all sets that can link, and few others.
Each such neighbourhood is joined exactly: rare n-grams first, index lists passed
over where size or position rule out a link, and a set that links with one
already placed takes over that set's answers instead of seeking them again.
Equal sets are joined once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingsmith.llm.common import read_corpus, row_key, small_batches, text_of, words
from ratingsmith.llm.components import connected_components
from ratingsmith.session import store, work_dir

WORD_MEMORY = 200_000
BLOCK_SHINGLES = 1_000_000  # n-grams that one task joins at a time
MOST_GROUPS = 64  # of a dealing, which are hashed: enough to bring linked sets together
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finishing steps of a public hash)."""
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


def _scaled(number: int) -> np.uint64:
    """A well-spread seed for each small number."""
    return np.uint64(number * int(_BASE) % (1 << 64))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_MEMORY:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: str, size: int, hashes: _WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams.

    A text of fewer words counts as one n-gram; one without words has none.
    """
    found = np.fromiter(map(hashes.__getitem__, words(text)), np.uint64)
    if not len(found):
        return found
    width = min(size, len(found))
    rolled = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = rolled * _BASE + found[k : len(found) - width + 1 + k]
    return np.unique(mix(rolled))


def size_classes(likeness: Fraction, largest: int = 1 << 40) -> list[int]:
    """Least set size of each class; sets link only within a class or with the next."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(int(bounds[-1] / likeness) + 1)
    return bounds


def group_hashes(found: np.ndarray, likeness: Fraction, bounds: list[int]) -> np.ndarray:
    """Hashes of which two linked sets have at least one in common.

    Few groups may leave only an empty one in common, which has no hash, so
    they are dealt several times.  Of many groups the first ``MOST_GROUPS`` are
    hashed, over a third of which linked sets share, so a long text has no more
    hashes than a short one.  The chance to miss a link stays below 1e-8.
    ``bounds`` are the size classes.  The lowest bit tells the two dealings apart.
    """
    own = int(np.searchsorted(bounds, len(found), "right")) - 1
    out = []
    for scheme in range(max(0, own - 1), own + 1):
        groups = group_count(scheme, likeness, bounds)
        for deal in range(1 if groups > 20 else 2 if groups > 8 else 8):
            dealt = mix(found + _scaled(deal + 1))
            group = dealt % np.uint64(groups)
            if groups > MOST_GROUPS:
                hashed = group < MOST_GROUPS
                dealt, group = dealt[hashed], group[hashed]
            order = np.argsort(group)
            group = group[order]
            first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            label = _scaled((scheme << 4) + deal) + group[first]
            hashes = mix(np.add.reduceat(mix(dealt[order]), first) + mix(label))
            out.append(hashes >> np.uint64(1) << np.uint64(1) | np.uint64(scheme & 1))
    return np.concatenate(out)


def group_count(scheme: int, likeness: Fraction, bounds: list[int]) -> int:
    """One more group than two linked sets of a size class can differ in n-grams."""
    return int((bounds[scheme + 1] - 1) * (1 - likeness) / likeness) + 1


def least_shared(size: int, likeness: Fraction, bounds: list[int]) -> list[int]:
    """How many group hashes of even and of odd dealing a set must share to have a link at all.

    Where two linked sets differ, their n-grams fall into random groups, so over a
    third of many groups stay equal; the bar lies so far below that that less than
    one linked set in 1e8 misses it.
    """
    own = int(np.searchsorted(bounds, size, "right")) - 1
    least = [1 << 30, 1 << 30]
    for scheme in range(max(0, own - 1), own + 1):
        groups = min(MOST_GROUPS, group_count(scheme, likeness, bounds))
        least[scheme & 1] = max(1, int(0.34 * groups - 2.2 * groups**0.5))
    return least


def set_hash(found: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def sets_of(docs: DataFrame, size: int, likeness: Fraction) -> DataFrame:
    """doc_id, row key, n_shingles, set hash (null for an empty set), and group hashes.

    Group hashes come once per set and task, so that copies do not pile up, and with
    them ``least``, how many of each dealing must be shared.
    """
    names = ["doc_id", "row", "n_shingles", "set"]
    lists = [(name, pa.list_(pa.int64())) for name in ("groups", "least")]
    schema = pa.schema([*((name, pa.int64()) for name in names), *lists])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, bounds = _WordHashes(), set(), size_classes(likeness)
        for batch in small_batches(batches):
            counts, keys, groups, least = [], [], [], []
            for text in batch.column(2):
                found = shingles(text.as_py(), size, hashes)
                counts.append(len(found))
                key = set_hash(found) if len(found) else None
                keys.append(key)
                new = key is not None and key not in seen
                groups.append(group_hashes(found, likeness, bounds).view(np.int64) if new else None)
                least.append(least_shared(len(found), likeness, bounds) if new else None)
                seen.add(key)
            columns = [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(keys, pa.int64())]
            columns += [pa.array(groups, pa.list_(pa.int64())), pa.array(least, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key(docs).alias("row"), text_of(docs).alias("text"))
    types = "doc_id bigint, row bigint, n_shingles bigint, set bigint, groups array<bigint>, least array<bigint>"
    return narrow.mapInArrow(measure, types)


def link_sets(keys: list[int], sets: list[np.ndarray], likeness: Fraction) -> list[tuple[int, int]]:
    """Links that connect the given sets just as all links between them would."""
    num, den = likeness.numerator, likeness.denominator
    size = np.array([len(x) for x in sets])
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    ranks = np.empty(len(tokens), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(tokens))
    members = [np.sort(ranks[np.searchsorted(tokens, x)]) for x in sets]
    counts.sort()
    unique = int((counts == 1).sum())  # ranks below this occur in one set only
    first = np.cumsum(counts) - counts  # where each n-gram's index list begins
    filled = np.zeros(len(tokens), np.int64)
    listed = np.empty(int(counts.sum()), np.int64)  # sets in the lists
    places = np.empty_like(listed)  # and where in them the n-gram stands
    held = np.zeros(len(tokens), bool)  # the n-grams of the set in turn
    home = np.arange(len(sets))  # component of each set
    links = []
    for x in np.argsort(size, kind="stable").tolist():
        n = int(size[x])
        prefix = members[x][: n - -(-n * num // den) + 1]
        begin = int(np.searchsorted(prefix, unique))
        shared, here = prefix[begin:], np.arange(begin, len(prefix))
        many = filled[shared]
        at = np.repeat(first[shared] - np.cumsum(many) + many, many) + np.arange(many.sum())
        others = listed[at]
        # what is left of both sets from this n-gram on bounds their intersection
        rest = np.minimum(n - np.repeat(here, many), size[others] - places[at])
        others = np.unique(others[rest * (num + den) >= num * (n + size[others])])
        held[members[x]] = True
        for y in others.tolist():
            if home[y] == home[x]:
                continue  # answered by a set that is already linked
            common = int(np.count_nonzero(held[members[y]]))
            if common * den >= num * (n + int(size[y]) - common):
                links.append((keys[x], keys[y]))
                home[home == home[x]] = home[y]
        held[members[x]] = False
        listed[first[shared] + many], places[first[shared] + many] = x, here
        filled[shared] += 1
    return links


def stars(groups: DataFrame) -> DataFrame:
    """``hash, a, b``: each set b that shares a hash, with the lowest set a that has it."""
    alike = Window.partitionBy("hash").orderBy("set")
    return groups.select("hash", F.first("set").over(alike).alias("a"), F.col("set").alias("b")).where("a <> b")


def shared_groups(members: DataFrame) -> DataFrame:
    """``hash, set`` of group hashes that several sets share, without sets that share too few.

    Texts with a passage in common share some groups, but far fewer than linked
    ones do.  Without them, neighbourhoods don't chain through common passages.
    """
    measured = members.where("groups is not null")
    near = stars(measured.select(F.explode("groups").alias("hash"), "set"))
    both = near.select("hash", F.explode(F.array("a", "b")).alias("set")).distinct()
    counts = both.groupBy("set").agg(F.count_if(F.col("hash") % 2 == 0).alias("even"), F.count_if(F.col("hash") % 2 != 0).alias("odd"))
    enough = (F.col("even") >= F.col("least")[0]) | (F.col("odd") >= F.col("least")[1])
    kept = counts.join(measured.groupBy("set").agg(F.first("least").alias("least")), "set").where(enough).select("set")
    return both.join(kept, "set").select("hash", "set")


def linked_rows(docs: DataFrame, size: int = 5, likeness: Fraction = Fraction(4, 5)) -> DataFrame:
    """One row per document: doc_id, row, n_shingles, first.

    ``row`` is the document's row key.  ``first`` holds ``doc_id`` and ``row``
    of the document with the least id reachable by links, where null ids come
    last; it is null for texts without words.
    """
    spark = docs.sparkSession
    members = store(sets_of(docs, size, likeness), work_dir(spark, "shingle_sets"))
    near = stars(store(shared_groups(members), work_dir(spark, "shared_groups"))).select("a", "b")
    hoods = connected_components(near).select(F.col("node").alias("set"), F.col("component").alias("hood"))

    # one document stands for each set; large neighbourhoods are cut into blocks
    chosen = (
        members.where("set is not null")
        .groupBy("set")
        .agg(F.min("row").alias("row"), F.first("n_shingles").alias("n"))
        .join(hoods, "set")
    )
    blocks = chosen.groupBy("hood").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = chosen.join(blocks, "hood").withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
    others = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda b: F.struct(F.least(b, F.col("block")).alias("i"), F.greatest(b, F.col("block")).alias("j")),
    )
    texts = docs.select(row_key(docs).alias("row"), text_of(docs).alias("text"))
    # repeated rows share a key, and one of them is enough
    units = placed.join(texts, "row").dropDuplicates(["row"]).withColumn("pair", F.explode(others))

    def join(key: tuple, table: pa.Table) -> pa.Table:
        hashes, found = _WordHashes(), {}
        for key, text in zip(table["set"].to_pylist(), table["text"]):
            grams = shingles(text.as_py(), size, hashes)
            if len(grams) and set_hash(grams) == key:  # another row may have the same key
                found[key] = grams
        links = link_sets(list(found), list(found.values()), likeness) if found else []
        return pa.table({name: pa.array([x[k] for x in links], pa.int64()) for k, name in enumerate("ab")})

    links = (
        units.select("hood", "pair", "set", "text")
        .groupBy("hood", "pair")
        .applyInArrow(join, "a bigint, b bigint")
    )
    linked = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("root"))
    place = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row")
    firsts = members.where("set is not null").groupBy("set").agg(F.min(place).alias("first"))
    roots = firsts.join(linked, "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = roots.groupBy("root").agg(F.min("first").alias("first"))
    answers = roots.drop("first").join(least, "root").select("set", "first")
    return members.join(answers, "set", "left").select("doc_id", "row", "n_shingles", "first")


def near_duplicate_groups(
    docs: DataFrame, size: int = 5, likeness: Fraction = Fraction(4, 5)
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when their word n-grams' intersection is at least
    ``likeness`` of the union; ``component_id`` is the least id reachable by
    links.  A null text is empty, and texts without words link with nothing.
    A null id has the component of what its text links with, or null if no
    id is reachable.  Takes ``doc_id`` and ``text``; other columns are ignored.
    """
    return linked_rows(docs, size, likeness).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def surplus_rows(docs: DataFrame) -> DataFrame:
    """Row keys of near copies: ``row``, and ``repeated`` where one row of that key should stay."""
    return (
        linked_rows(docs)
        .where("first is not null")
        .groupBy("row")
        .agg(F.first(F.col("first.row") == F.col("row")).alias("repeated"), F.count("*").alias("n"))
        .where("not repeated or n > 1")
        .select("row", "repeated")
    )


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus by four-word n-grams with at least 85 of 100 in common."""
    return near_duplicate_groups(read_corpus(spark, data_dir), 4, Fraction(85, 100))
