"""From scored candidates to each user's final series and film lists.

The order of steps matters and is fixed: each user's pool (the ``pool``
best-scoring titles, rated ones included) is cut first; only then are the
catalog attributes joined, titles the user has rated removed and types
filtered, so a list can come out shorter than ``k``.

All steps are keyed by user, so any number of users is scored in one job.
Per-user top-k uses ``row_number`` with a ``<= k`` filter, which Spark plans
with a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions.text import round_score
from ratingsmith.operators.topk import top_k_per_group

DEFAULT_POOL = 50
DEFAULT_K = 5
SERIES = "TV"
FILMS = "Movie"
# List order of the two exported types: series first, then films.
LIST_ORDER = {SERIES: 1, FILMS: 2}


def candidate_pool(scores: DataFrame, pool: int = DEFAULT_POOL, users: DataFrame | None = None) -> DataFrame:
    """Each user's ``pool`` best-scoring titles, ties by lower item id, ranked 1..pool.

    ``scores`` has ``user_id, item_id, predicted_rating``; ``users`` (optional)
    restricts the users kept.
    """
    if users is not None:
        scores = scores.join(users.select("user_id").distinct(), "user_id", "left_semi")
    order = [F.col("predicted_rating").desc(), F.col("item_id").asc()]
    return top_k_per_group(scores, ["user_id"], order, pool).select("user_id", "rank", "item_id", "predicted_rating")


def _rated_side(rated: DataFrame, rated_is_large: bool) -> DataFrame:
    side = rated.select("user_id", "item_id")
    # A rating-sized side is never broadcast on a size estimate: compressed
    # Parquet makes millions of pairs look like a few megabytes.  Sort-merge
    # keyed by the pair spreads a heavy user's rows; AQE may still switch to
    # a broadcast when the measured shuffle output is small.
    return side.hint("merge") if rated_is_large else side


def exclude_rated(pool: DataFrame, rated: DataFrame, rated_is_large: bool = False) -> DataFrame:
    """Pool rows whose (user, item) the user has not rated; ranks are kept.

    Pass ``rated_is_large=True`` when ``rated`` holds the ratings of all users.
    """
    return pool.join(_rated_side(rated, rated_is_large), ["user_id", "item_id"], "left_anti").select(*pool.columns)


def rated_candidates(pool: DataFrame, rated: DataFrame) -> DataFrame:
    """Pool rows the user has rated, each at most once."""
    return pool.join(rated.select("user_id", "item_id"), ["user_id", "item_id"], "left_semi").select(*pool.columns)


def rank_unseen_by_type(
    pool: DataFrame,
    catalog: DataFrame,
    rated: DataFrame,
    k: int = DEFAULT_K,
    types: Sequence[str] = (SERIES, FILMS),
    rated_is_large: bool = False,
) -> DataFrame:
    """The k best unseen titles per (user, type) from an already-cut pool.

    ``type`` must match exactly (case and spaces matter).  ``rating`` is the
    score rounded to two decimals, halves away from zero, never clipped.
    """
    cat = catalog.select("item_id", "name", "english_name", "type").where(F.col("type").isin(list(types)))
    unseen = exclude_rated(pool.select("user_id", "item_id", "predicted_rating"), rated, rated_is_large)
    joined = unseen.join(cat, "item_id")
    order = [F.col("predicted_rating").desc(), F.col("item_id").asc()]
    ranked = top_k_per_group(joined, ["user_id", "type"], order, k)
    return ranked.select(
        "user_id",
        "type",
        "rank",
        "item_id",
        "name",
        "english_name",
        "predicted_rating",
        round_score("predicted_rating").alias("rating"),
    )


def list_order(type_col: str = "type"):
    expr = F.lit(None).cast("int")
    for name, order in sorted(LIST_ORDER.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(type_col) == name, F.lit(order)).otherwise(expr)
    return expr


def concat_lists(lists: DataFrame) -> DataFrame:
    """Each user's series list followed by their film list, numbered 1..n."""
    ordered = lists.withColumn("list_order", list_order())
    w = Window.partitionBy("user_id").orderBy("list_order", "rank")
    return ordered.select(
        "user_id",
        F.row_number().over(w).cast("int").alias("position"),
        "list_order",
        "type",
        "item_id",
        "name",
        "english_name",
        "rating",
    )
