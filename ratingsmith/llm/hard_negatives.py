"""Mine hard negatives: rows of another label that score just below an anchor's positives.

The search is a threshold join.  An index over a block of vectors leaves out the
leading dimensions whose norm bounds their share of any score below the threshold;
what remains is accumulated, pairs whose partial score plus the norms of the omitted
part stay below the threshold are dropped, and only the others are scored in full.
Thresholds start high and fall until an anchor has all the rows it asks for.

Anchors and rows are dealt into blocks of bounded size, and each task joins one
block of each.  Answers of the blocks are merged by score, so they don't depend on
how many blocks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.topk import top_k_per_group
from ratingsmith.session import work_dir

ANCHOR_BLOCK = 1 << 16  # anchors that one task holds at most, on average
ROW_BLOCK = 1 << 17  # and rows
CELLS = 1 << 22  # scores that are held at a time
CUT_STEP = 4  # dimensions are left out of an index so many at a time
SCALE = 256
LARGEST = 1 << 22  # components are held at this size, so that scores stay exact

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class VectorIndex:
    """Vectors that are searched for pairs above a threshold."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.cuts = self._cuts(vectors)
        self.lead = self._lead(vectors)

    @staticmethod
    def _cuts(vectors: np.ndarray) -> np.ndarray:
        width = vectors.shape[1]
        return np.append(np.arange(0, width, CUT_STEP), width)

    def _lead(self, vectors: np.ndarray) -> np.ndarray:
        """The norm of each vector's dimensions before every cut."""
        squares = np.cumsum(vectors * vectors, axis=1)
        return np.sqrt(np.hstack([np.zeros((len(vectors), 1)), squares])[:, self.cuts])

    def search(self, anchors: np.ndarray, floors: np.ndarray) -> Pairs:
        """(anchor, row, score) of all pairs that score at least the anchor's floor."""
        found = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
        order = np.argsort(floors, kind="stable")
        step = max(1, CELLS // max(1, len(self.vectors)))
        for start in range(0, len(order), step):
            found += self._search(order[start : start + step], anchors, floors)
        return tuple(np.concatenate(x) for x in zip(*found))

    def _search(self, chosen: np.ndarray, anchors: np.ndarray, floors: np.ndarray) -> Iterator[Pairs]:
        queries, least = anchors[chosen], floors[chosen]
        lead = self._lead(queries)
        # rounding must not lose a pair that scores the threshold exactly
        slack = 1e-9 * (1 + lead[:, -1].max() * self.lead[:, -1].max(initial=0))
        omitted = (self.lead * lead.max(axis=0) < least.min() - slack).sum(axis=1) - 1
        for k in np.unique(omitted):
            rows = np.flatnonzero(omitted == k)
            cut = self.cuts[max(k, 0)]
            if cut == self.vectors.shape[1] and k >= 0 and cut:
                continue  # too short for any of these anchors
            part = queries[:, cut:] @ self.vectors[rows, cut:].T
            bound = part + np.outer(lead[:, max(k, 0)], self.lead[rows, max(k, 0)])
            of, at = np.nonzero(bound >= least[:, None] - slack)
            score = part[of, at] + np.einsum("ij,ij->i", queries[of, :cut], self.vectors[rows[at], :cut])
            kept = score >= least[of]
            yield chosen[of[kept]], rows[at[kept]], score[kept]


def _first(anchor: np.ndarray, ids: np.ndarray, score: np.ndarray, many: int) -> np.ndarray:
    """Places of each anchor's ``many`` highest scores, ties by smaller id."""
    order = np.lexsort((ids, -score, anchor))
    grouped = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < many]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _positives(many: int) -> Callable:
    def search(anchors: dict, rows: dict) -> Iterator[tuple]:
        """Rows of the anchor's label: (anchor, nothing, row, score)."""
        for label in np.unique(anchors["label"]):
            left = np.flatnonzero(anchors["label"] == label)
            right = np.flatnonzero(rows["label"] == label)
            index = VectorIndex(rows["vector"][right])
            reach = np.linalg.norm(anchors["vector"][left], axis=1) * index.lead[:, -1].max(initial=0)
            for level in (0.9, 0.6, 0.4, 0.3, 0.2, 0.1, -np.inf):
                floors = reach * level if np.isfinite(level) else np.full(len(left), -np.inf)
                a, r, score = index.search(anchors["vector"][left], floors)
                other = anchors["id"][left[a]] != rows["id"][right[r]]
                a, r, score = a[other], r[other], score[other]
                full = np.bincount(a, minlength=len(left)) >= many
                if not np.isfinite(level):
                    full[:] = True
                best = _first(a, rows["id"][right[r]], score, many)
                best = best[full[a[best]]]
                yield left[a[best]], np.zeros(len(best), np.int64), right[r[best]], score[best]
                left, reach = left[~full], reach[~full]
                if not len(left):
                    break

    return search


def _negatives(many: int, low: int, high: int) -> Callable:
    def search(anchors: dict, rows: dict) -> Iterator[tuple]:
        """Rows of other labels in each positive's window: (anchor, positive, row, score)."""
        goals = anchors["goals"]  # positives' scores, missing ones not a number
        lows, highs = -np.floor(-low * goals / 100), np.floor(high * goals / 100)
        asked = lows <= highs
        left = np.flatnonzero(asked.any(axis=1))
        index = VectorIndex(rows["vector"])
        for level in (0.9, 0.8, 0.7, 0.6, 0.0):
            if not len(left):
                break
            least = np.where(asked, lows, np.inf)[left].min(axis=1)
            most = np.where(asked, highs, -np.inf)[left].max(axis=1)
            floors = np.maximum(least, most * level)
            a, r, score = index.search(anchors["vector"][left], floors)
            other = anchors["label"][left[a]] != rows["label"][r]
            a, r, score = a[other], r[other], score[other]
            full = np.ones(len(left), bool)
            found = []
            for slot in range(goals.shape[1]):
                inside = np.flatnonzero((score >= lows[left[a], slot]) & (score <= highs[left[a], slot]))
                enough = np.bincount(a[inside], minlength=len(left)) >= many
                full &= enough | ~asked[left, slot]
                best = inside[_first(a[inside], rows["id"][r[inside]], score[inside], many)]
                found.append((slot, best))
            full |= floors <= least
            for slot, best in found:
                best = best[full[a[best]]]
                yield left[a[best]], np.full(len(best), slot), r[best], score[best]
            left = left[~full]

    return search


def _join_blocks(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], search: Callable) -> DataFrame:
    """Run ``search`` on each block of anchors with each block of rows: anchor_id, slot, other_id, score."""

    def join(table: pa.Table) -> pa.Table:
        width = int(pa.compute.max(pa.compute.list_value_length(table["vector"])).as_py())
        sides = []
        for side in (True, False):
            part = table.filter(pa.compute.equal(table["anchor"], side))
            goals = part["goals"].to_pylist()
            slots = max(map(len, goals), default=0)
            sides.append(
                {
                    "id": part["vec_id"].to_numpy(),
                    "label": part["label"].to_numpy(),
                    "vector": _matrix(part["vector"], width),
                    "goals": np.array([x + [np.nan] * (slots - len(x)) for x in goals], float).reshape(len(goals), slots),
                }
            )
        found = [(np.empty(0, np.int64),) * 4, *search(*sides)]
        anchor, slot, row, score = (np.concatenate(x) for x in zip(*found))
        columns = sides[0]["id"][anchor.astype(np.int64)], slot, sides[1]["id"][row.astype(np.int64)], score
        return pa.table({name: x.astype(np.int64) for name, x in zip(("anchor_id", "slot", "other_id", "score"), columns)})

    def dealt(side: DataFrame, own: int, name: str, across: int, other: str) -> DataFrame:
        numbers = F.sequence(F.lit(0), F.lit(across - 1))
        return side.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(own)).cast("int")).withColumn(
            other, F.explode(numbers)
        )

    columns = ["i", "j", "anchor", "vec_id", "label", "vector", "goals"]
    left = dealt(anchors.withColumn("anchor", F.lit(True)), blocks[0], "i", blocks[1], "j")
    none = F.array().cast("array<bigint>")
    right = dealt(rows.withColumn("anchor", F.lit(False)).withColumn("goals", none), blocks[1], "j", blocks[0], "i")
    tiles = left.select(columns).unionByName(right.select(columns)).groupBy("i", "j")
    return tiles.applyInArrow(join, "anchor_id bigint, slot bigint, other_id bigint, score bigint")


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_step: int = 50,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """One row per anchor, positive and negative, with both scores.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Components count in whole 256ths, rounded down (and held at a size of 16384),
    and a score is their inner product; shorter vectors end in zeros.  Anchors
    are the rows whose id is divisible by ``anchor_step``; their positives are the
    best-scoring other rows of the same label, their negatives the best-scoring rows
    of other labels between ``low`` and ``high`` percent of the positive's score.
    Ties go to the smaller id.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part.  An id that occurs again counts once, with its least
    label and vector.  Anchors without positives or negatives have no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(
        "embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")
    )
    path = work_dir(spark, "vectors")
    (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector")).alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.label", "row.vector")
        .write.parquet(path)
    )
    rows = spark.read.parquet(path)
    is_anchor = F.col("vec_id") % anchor_step == 0
    total, asked = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    cores = spark.sparkContext.defaultParallelism
    blocks = -(-asked // ANCHOR_BLOCK) or 1, max(-(-total // ROW_BLOCK), cores)

    anchors = rows.where(is_anchor).withColumn("goals", F.array().cast("array<bigint>"))
    alike = _join_blocks(rows, anchors, blocks, _positives(positives))
    order = [F.col("score").desc(), F.col("other_id").asc()]
    found = work_dir(spark, "positives")
    top_k_per_group(alike, ["anchor_id"], order, positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("positives")
    ).write.parquet(found)
    chosen = spark.read.schema("anchor_id bigint, positives array<struct<rank:int,other_id:bigint,score:bigint>>").parquet(found)

    goals = chosen.select(F.col("anchor_id").alias("vec_id"), F.col("positives.score").alias("goals"))
    near = _join_blocks(rows, rows.where(is_anchor).join(goals, "vec_id"), blocks, _negatives(negatives, low, high))
    return (
        top_k_per_group(near, ["anchor_id", "slot"], order, negatives)
        .join(chosen, "anchor_id")
        .withColumn("positive", F.col("positives")[F.col("slot").cast("int")])
        .select(
            "anchor_id",
            F.col("positive.other_id").alias("positive_id"),
            "rank",
            F.col("other_id").alias("negative_id"),
            F.col("positive.score").alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )
