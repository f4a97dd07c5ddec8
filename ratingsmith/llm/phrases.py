"""Mine phrases whose words stand together more often than chance, for each language.

The corpus is read in shards.  A phrase that is frequent in all of a language is
frequent in at least one shard, at a support lowered to the shard's part of the
language's text; so what is frequent in some shard, mined completely there, holds
every answer.  A second reading counts these candidates in all shards exactly.

Single words and pairs are mined first, and longer phrases only from frequent pairs.
Candidates travel as a bitmap of fixed size.  Its false hits cost a few more counts
but change none, since counts are summed by the phrases' words themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import read_corpus, text_of
from ratingsmith.operators.topk import top_k_per_group
from ratingsmith.session import work_dir

SHARD_BYTES = 5 << 24  # text of one language that is mined at a time
COUNT_BYTES = 1 << 24  # text in which phrases are counted at a time
SLICE_BYTES = 1 << 20  # text of which words are read at a time
HELD_PHRASES = 1_000_000  # counts that one task holds at a time
PART_BITS = 2  # keys are counted in so many halvings of their range
MAP_BITS = 27
UNKNOWN = "und"  # language of texts without one

_WORD, _GAP, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _GAP
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = bytes(range(256)).lower()
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LETTERS = _mix(np.frombuffer(_LOWER, np.uint8).astype(np.uint64) + np.uint64(1))


class Shard:
    """Texts of one language: a hash, a piece number and the place of each word."""

    def __init__(self, texts: list[bytes]) -> None:
        self.text = b"\n".join(texts)
        hashes, pieces, starts, ends = [], [], [], []
        at = piece = 0
        while at < len(self.text):
            stop = self._cut(at + SLICE_BYTES)
            data = np.frombuffer(self.text, np.uint8, stop - at, at)
            kinds = _KINDS[data]
            word = np.concatenate(([False], kinds == _WORD, [False]))
            edges = np.flatnonzero(word[1:] != word[:-1])
            first, last = edges[::2], edges[1::2]
            if len(first):
                inside = data[word[1:-1]]
                lengths = last - first
                begin = np.cumsum(lengths) - lengths
                place = np.arange(len(inside)) - np.repeat(begin, lengths)
                powers = np.cumprod(np.full(int(lengths.max()), _BASE))
                hashes.append(_mix(np.add.reduceat(_LETTERS[inside] * powers[place], begin)) | np.uint64(1))
            breaks = np.cumsum(kinds == _BREAK, dtype=np.int32)
            pieces.append(breaks[first] + piece)
            piece += int(breaks[-1])
            starts.append(first + at)
            ends.append(last + at)
            at = stop
        self.words = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.pieces, self.starts, self.ends = (
            np.concatenate([np.empty(0, np.int64), *x]).astype(np.int32) for x in (pieces, starts, ends)
        )

    def _cut(self, stop: int) -> int:
        """The end of a slice: behind a space or break, so that no word is cut."""
        while stop < len(self.text) and _KINDS[self.text[stop - 1]] == _WORD:
            stop += 1
        return min(stop, len(self.text))

    def sequence(self) -> np.ndarray:
        """The words' hashes, with a zero after each piece."""
        ends = np.flatnonzero(np.diff(self.pieces)) + 1
        return np.append(np.insert(self.words, ends, 0), np.uint64(0))

    def phrase(self, at: int, size: int) -> bytes:
        return b" ".join(self.text[self.starts[at] : self.ends[at + size - 1]].lower().split())


def run_keys(words: np.ndarray, size: int, language: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    many = max(0, len(words) - size + 1)
    rolled = np.full(many, language, np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + words[k : k + many]
    return _mix(rolled)


class Miner:
    """All phrases of a shard that occur often enough, from shorter ones to longer ones.

    ``words`` are arrays of hashes with a zero after each piece, so no phrase goes over
    from one to the next.  Keys are counted a part of their range at a time, so
    little more than the words themselves is held.
    """

    def __init__(self, words: list[np.ndarray], language: int, least: int) -> None:
        self.words, self.language, self.least = words, language, least
        self.alive = [x != 0 for x in words]  # where frequent runs of the last size begin

    def _keys(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(places, keys, length) in each array of runs whose shorter parts are frequent."""
        for words, alive in zip(self.words, self.alive):
            among = alive if size == 1 else alive[:-1] & alive[1:]
            at = np.flatnonzero(among)
            yield at, run_keys(words, size, self.language)[at], len(among)

    def _keep(self, size: int, chosen: Callable[[np.ndarray], np.ndarray]) -> None:
        kept = []
        for at, keys, length in self._keys(size):
            alive = np.zeros(length, bool)
            alive[at[chosen(keys)]] = True
            kept.append(alive)
        self.alive = kept

    def skip_to_pairs(self, pairs: np.ndarray) -> None:
        """Begin with the pairs in a bitmap instead of mining them."""
        self._keep(2, lambda keys: in_map(pairs, keys))

    def mine(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of frequent runs of ``size`` words, and their counts."""
        found, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for part in range(1 << PART_BITS):
            keys = [x[x >> np.uint64(64 - PART_BITS) == part] for _, x, _ in self._keys(size)]
            seen, many = np.unique(np.concatenate(keys), return_counts=True)
            found.append(seen[many >= self.least])
            counts.append(many[many >= self.least])
        frequent = np.concatenate(found)

        def among(keys: np.ndarray) -> np.ndarray:
            near = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
            return frequent[near] == keys if len(frequent) else np.zeros(len(keys), bool)

        self._keep(size, among)
        return frequent, np.concatenate(counts)

    def parts(self) -> np.ndarray:
        """Keys of the single words in the frequent pairs mined last."""
        found = [np.empty(0, np.uint64)]
        for words, alive in zip(self.words, self.alive):
            at = np.flatnonzero(alive)
            found.append(np.unique(run_keys(words, 1, self.language)[np.concatenate([at, at + 1])]))
        return np.unique(np.concatenate(found))


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the bitmap may hold."""
    return bits[keys >> np.uint64(70 - MAP_BITS)] >> (keys & np.uint64(63)) & np.uint64(1) == 1


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (16 MB) of the hashes in column ``key``."""
    place = F.shiftrightunsigned("key", 70 - MAP_BITS).alias("place")
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")
    table = keys.select(place, bit).groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), np.int64)
    out[table["place"].to_numpy()] = table["bits"].to_numpy()
    return out.view(np.uint64)


def _language(name: str) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")


def _portions(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[str, int, Shard]]:
    """Languages' texts, as (language, bytes of the whole language, texts of about ``most`` bytes)."""
    texts: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    totals: dict[str, int] = {}
    for batch in batches:
        langs, sums, column = (batch.column(k) for k in range(3))
        for lang, total, text in zip(langs.to_pylist(), sums.to_pylist(), column):
            totals[lang] = total
            texts.setdefault(lang, []).append(text.as_py())
            sizes[lang] = sizes.get(lang, 0) + len(texts[lang][-1])
            if sizes[lang] >= most:
                yield lang, totals[lang], Shard(texts.pop(lang))
                sizes[lang] = 0
    for lang in list(texts):
        yield lang, totals[lang], Shard(texts.pop(lang))


def _mine(sizes: tuple[int, ...], support: int, pairs: np.ndarray | None, alone: bool) -> Callable:
    """Keys of locally frequent phrases; ``over`` is what their counts have beyond the least missed.

    A row without a key tells how many occurrences the shard may hide of any phrase.
    """

    def mined(lang: str, total: int, size: int, words: list[np.ndarray]) -> pa.RecordBatch:
        code, least = _language(lang), -(-support * size // total)
        miner = Miner(words, code, least)
        if sizes[0] > 1:
            miner.skip_to_pairs(pairs)
        found, counts = map(list, zip(*map(miner.mine, sizes)))
        if sizes[0] == 1 and not alone:  # each is wanted, however often it occurs elsewhere
            found[0] = miner.parts()
            counts[0] = np.full(len(found[0]), support + least - 1)
        keys = np.concatenate([np.zeros(1, np.uint64), *found]).view(np.int64)
        over = np.concatenate([[least - 1], np.concatenate(counts) - least + 1])
        columns = [
            pa.array(np.full(len(keys), code, np.uint64).view(np.int64)),
            pa.array(keys, mask=np.arange(len(keys)) == 0),
            pa.array(over.astype(np.int64)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["language", "key", "over"])

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, list[np.ndarray]] = {}
        read: dict[str, int] = {}
        totals: dict[str, int] = {}
        for lang, totals[lang], portion in _portions(batches, SLICE_BYTES):
            words.setdefault(lang, []).append(portion.sequence())
            read[lang] = read.get(lang, 0) + len(portion.text) + 1
            if read[lang] >= 2 * SHARD_BYTES:
                yield mined(lang, totals[lang], read.pop(lang), words.pop(lang))
        for lang in list(words):
            yield mined(lang, totals[lang], read.pop(lang), words.pop(lang))

    return mine


def _dealt(texts: DataFrame) -> DataFrame:
    """The texts dealt into few large shards of each language.

    That keeps the lowered support high, and the counts to be added up few.
    """
    shard = F.pmod(F.monotonically_increasing_id(), F.ceil(F.col("total") / SHARD_BYTES))
    return texts.withColumn("shard", shard).repartition("lang", "shard").select("lang", "total", "text")


def _candidates(
    texts: DataFrame, sizes: tuple[int, ...], support: int, pairs: np.ndarray | None = None, alone: bool = True
) -> DataFrame:
    """Keys of all phrases that may have the support over all shards."""
    spark = texts.sparkSession
    path = work_dir(spark, "frequent_phrases")
    found = _dealt(texts).mapInArrow(_mine(sizes, support, pairs, alone), "language bigint, key bigint, over bigint")
    found.groupBy("language", "key").agg(F.sum("over").alias("over")).write.parquet(path)
    mined = spark.read.parquet(path)
    hidden = mined.where("key is null").select("language", F.col("over").alias("hidden"))
    keys = mined.where("key is not null").join(F.broadcast(hidden), "language")  # one row for each language
    return keys.where(F.col("over") + F.col("hidden") >= support).select("key")


def _count(longest: int, wanted: np.ndarray) -> Callable:
    def counted(lang: str, seen: Counter[bytes]) -> pa.RecordBatch:
        total = seen.pop(b"", 0)
        phrases = [None, *seen]
        words = [0, *(phrase.count(b" ") + 1 for phrase in seen)]
        columns = [pa.array([lang] * len(words)), pa.array(phrases, pa.binary()), pa.array(words, pa.int32())]
        columns.append(pa.array([total, *seen.values()], pa.int64()))
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "a"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(lang, phrase, words, count) of each shard; all words count under a null phrase."""
        seen: dict[str, Counter[bytes]] = {}
        for lang, _, shard in _portions(batches, COUNT_BYTES):
            code, counts = _language(lang), seen.setdefault(lang, Counter())
            counts[b""] += len(shard.words)
            for size in range(1, longest + 1):
                keys = run_keys(shard.words, size, code)
                whole = shard.pieces[: len(keys)] == shard.pieces[size - 1 :]
                places = np.flatnonzero(whole & in_map(wanted, keys))
                _, first, many = np.unique(keys[places], return_index=True, return_counts=True)
                for at, n in zip(places[first].tolist(), many.tolist()):
                    counts[shard.phrase(at, size)] += n
            if len(counts) > HELD_PHRASES:
                yield counted(lang, seen.pop(lang))
        for lang, counts in seen.items():
            yield counted(lang, counts)

    return count


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5, alone: bool = True) -> DataFrame:
    """``lang, phrase, words, a``: phrases of up to ``longest`` words that occur ``support`` times.

    Without ``alone``, single words that no frequent pair contains may be left out.
    The row with a null phrase has the number of all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), text_of(docs).cast("binary").alias("text"))
    # a line break joins the texts of a shard, so each is a byte longer
    totals = texts.groupBy("lang").agg(F.sum(F.octet_length("text") + 1).alias("total"))
    # one row for each language
    texts = texts.join(F.broadcast(totals), "lang").select("lang", "total", "text")
    keys = _candidates(texts, (1, 2), support, alone=alone)
    if longest > 2:
        keys = keys.unionByName(_candidates(texts, tuple(range(3, longest + 1)), support, bitmap(keys)))
    counted = _dealt(texts).mapInArrow(_count(longest, bitmap(keys)), "lang string, phrase binary, words int, a bigint")
    path = work_dir(spark, "counted_phrases")
    phrase = F.col("phrase").cast("string").alias("phrase")
    counted.groupBy("lang", phrase, "words").agg(F.sum("a").alias("a")).where(
        (F.col("a") >= support) | F.col("phrase").isNull()
    ).write.parquet(path)
    return spark.read.parquet(path)


def _part(words: Column, start: Column | int, many: Column | int) -> Column:
    return F.array_join(F.slice(words, start, many), " ")


def mine_collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than by chance.

    Takes ``lang`` and ``text``; other columns are ignored.  A null text is empty and
    a null language is ``und``.  A-Z are lower-cased, phrases don't cross punctuation
    or line breaks, and words end at spaces and tabs.  Candidates have 2 to ``longest``
    words and occur at least ``support`` times.  ``score`` is a thousandfold of how
    often the phrase occurs against what its two parts make likely, at the cut where
    that is least (the first of such cuts): a * n / (l * r), rounded down, where a, l
    and r count the phrase and its parts and n all words.  A phrase that never occurs
    outside a longer candidate is left out.  Ties go to the larger a, then to
    the phrase in byte order.  A table without texts gives no rows.
    """
    found = frequent_phrases(docs, support, longest, alone=False)
    totals = found.where("phrase is null").select("lang", F.col("a").alias("n"))
    found = found.where("phrase is not null")
    several = found.where("words > 1").withColumn("split", F.split("phrase", " "))

    side = lambda name: found.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("a").alias(name))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = (
        several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("l_part", _part(F.col("split"), 1, F.col("k")))
        .withColumn("r_part", _part(F.col("split"), F.col("k") + 1, F.col("words")))
        .join(side("l"), ["lang", "l_part"])
        .join(side("r"), ["lang", "r_part"])
        .join(F.broadcast(totals), "lang")  # one row for each language
        .withColumn("most", whole("a") * whole("n") * 1000)
        .withColumn("score", F.expr("most div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    )
    least = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # if a longer phrase is as frequent, so is one that is longer by a single word
    shorter = F.array(_part(F.col("split"), 1, F.col("words") - 1), _part(F.col("split"), 2, F.col("words") - 1))
    covered = several.where("words > 2").select("lang", "a", F.explode(shorter).alias("phrase")).distinct()
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    return top_k_per_group(least.join(covered, ["lang", "phrase", "a"], "left_anti"), ["lang"], order, top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("bigint").alias("score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return mine_collocations(read_corpus(spark, data_dir))
