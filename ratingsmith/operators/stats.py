"""Rating statistics per title and per tag.

Title statistics are a hash aggregate keyed by item: Spark computes partial
counts and sums on the map side, so a title holding a large share of all
rows costs one partial row per input partition, not a hot reducer.  Tag
statistics work on the per-title result, which is catalog-sized, never on the
raw ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.tags import explode_tags


def item_stats(ratings: DataFrame) -> DataFrame:
    """Per non-null item: count of non-null scores and their mean.

    Repeated rows count again; the user id plays no part.
    """
    return (
        ratings.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count("rating").alias("num_ratings"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def join_stats_catalog(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog attributes; ids missing on either side drop out."""
    cat = catalog.select("item_id", "name", "english_name", "type", "genres", "studios")
    return stats.join(cat, "item_id", "inner").select(
        "item_id", "num_ratings", "avg_rating", "name", "english_name", "type", "genres", "studios"
    )


def tag_stats(items: DataFrame, list_col: str, tag_col: str) -> DataFrame:
    """Unweighted mean of title means, and title-tag row count, per tag.

    Every title weighs the same whatever its number of ratings; null means
    are skipped by the mean but counted in ``num_items``.
    """
    exploded = explode_tags(items.select("avg_rating", list_col), list_col, tag_col)
    return exploded.groupBy(tag_col).agg(
        F.avg("avg_rating").alias("mean_rating"),
        F.count(F.lit(1)).alias("num_items"),
    )


def filter_min(df: DataFrame, col: str, n: int) -> DataFrame:
    """Inclusive support threshold."""
    return df.where(F.col(col) >= n)
