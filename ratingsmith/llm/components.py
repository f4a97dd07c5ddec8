"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.session import ensure_checkpoint_dir


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the least of a and its neighbours b."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low.select("a", F.least("a", "low").alias("low")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it.

    ``edges`` has bigint columns ``a`` and ``b``; nulls are ignored.  Nodes are
    hung on ever lower neighbours, first by their higher and then by their lower
    ones, until nothing moves; long chains shrink by half or more each time.
    Every round is checkpointed, and only a count and a hash reach the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # a node that is itself the least keeps its edge to every higher neighbour
        small = _lowest(large.distinct())
        hung = small.select("a", F.col("low").alias("b")).unionByName(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        pairs = hung.distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
