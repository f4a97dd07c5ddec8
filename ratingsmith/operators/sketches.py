"""Approximate distinct counts with mergeable HyperLogLog sketches.

Sketches are built per title or per user with ``hll_sketch_agg``, which
aggregates partially on the map side, so a title holding a large share of
all rows only merges a few sketches.  Per-genre counts union the per-title
sketches instead of joining raw ratings to the exploded genre lists, so the
large table is never multiplied by the number of genres.

With ``lg_k = 14`` the relative standard error is about 0.8%; small sets are
kept exactly in the sketch's list and set modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.tags import explode_tags

DEFAULT_LG_K = 14


def distinct_sketch(df: DataFrame, key: str, value: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per non-null ``key``: an HLL sketch of the non-null ``value``s."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def estimate(sketches: DataFrame, key: str, out_col: str) -> DataFrame:
    return sketches.select(key, F.hll_sketch_estimate("sketch").cast("double").alias(out_col))


def approx_distinct_per(df: DataFrame, key: str, value: str, out_col: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of distinct non-null ``value``s per non-null ``key``."""
    return estimate(distinct_sketch(df, key, value, lg_k), key, out_col)


def approx_distinct_per_tag(
    ratings: DataFrame, catalog: DataFrame, list_col: str, tag_col: str, out_col: str, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated distinct raters per tag, from per-title sketches."""
    per_item = distinct_sketch(ratings, "item_id", "user_id", lg_k)
    tags = explode_tags(catalog.select("item_id", list_col).where(F.col("item_id").isNotNull()), list_col, tag_col)
    joined = per_item.join(tags.select("item_id", tag_col), "item_id")
    merged = joined.groupBy(tag_col).agg(F.hll_union_agg("sketch").alias("sketch"))
    return estimate(merged, tag_col, out_col)
