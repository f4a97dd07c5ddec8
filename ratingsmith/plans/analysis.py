"""Rating leaderboards: statistics per title, genre and studio, and the
best and worst titles among those rated often enough.

Each public function takes ``(spark, data_dir)`` plus parameters and returns
a DataFrame; nothing runs until an action.  The constants ending in ``_SQL``
state the same results in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith import session
from ratingsmith.operators import stats, topk
from ratingsmith.plans import inputs
from ratingsmith.plans import sql as q

DEFAULT_K_ITEMS = 10
DEFAULT_MIN_RATINGS = 1000
DEFAULT_K_TAGS = 15
DEFAULT_MIN_ITEMS = 50

ITEM_COLUMNS = ["rank", "item_id", "name", "english_name", "type", "avg_rating", "num_ratings"]


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of valid scores per rated title of the shared ratings."""
    return stats.item_stats(inputs.ratings(spark, data_dir))


ITEM_STATS_SQL = q.ITEM_STATS


def item_stats_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title statistics with catalog attributes, for titles in both."""
    return stats.join_stats_catalog(item_stats(spark, data_dir), inputs.catalog(spark, data_dir))


ITEM_STATS_WITH_CATALOG_SQL = q.ITEM_STATS_WITH_CATALOG


def rating_histogram_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid scores of each value every rated title received.

    Explains a title's mean (a 9.0 from a few tens or from thousands) and
    shows out-of-range scores per title.  Grouping by (title, score) keeps a
    very popular title spread over as many groups as it has score values,
    and the count is partial before the shuffle.
    """
    ratings = inputs.ratings(spark, data_dir).where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    return ratings.groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("num_ratings"))


RATING_HISTOGRAM_PER_ITEM_SQL = f"""
SELECT item_id, rating, COUNT(*) AS num_ratings FROM ({q.CAST_RATINGS})
WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id, rating
"""


def ranked_items(items: DataFrame, k: int, min_ratings: int, best: bool) -> DataFrame:
    """Top (or bottom) k titles by rounded mean among those with enough scores."""
    mean = topk.rounded_mean("avg_rating")
    order = [mean.desc() if best else mean.asc(), F.col("item_id").asc()]
    picked = stats.filter_min(items, "num_ratings", min_ratings)
    return topk.top_k(picked, order, k).select(*ITEM_COLUMNS)


def best_items(spark: SparkSession, data_dir: str, k: int = DEFAULT_K_ITEMS, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """The k titles with the highest mean among those with >= min_ratings scores."""
    return ranked_items(item_stats_with_catalog(spark, data_dir), k, min_ratings, best=True)


def worst_items(spark: SparkSession, data_dir: str, k: int = DEFAULT_K_ITEMS, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """The k titles with the lowest mean among those with >= min_ratings scores."""
    return ranked_items(item_stats_with_catalog(spark, data_dir), k, min_ratings, best=False)


def ranked_items_sql(k: int, min_ratings: int, direction: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(avg_rating, 6) {direction}, item_id) AS INTEGER) AS rank,
       item_id, name, english_name, type, avg_rating, num_ratings
FROM ({q.ITEM_STATS_WITH_CATALOG}) WHERE num_ratings >= {min_ratings}
ORDER BY rank LIMIT {k}
"""


BEST_ITEMS_SQL = ranked_items_sql(DEFAULT_K_ITEMS, DEFAULT_MIN_RATINGS, "DESC")
WORST_ITEMS_SQL = ranked_items_sql(DEFAULT_K_ITEMS, DEFAULT_MIN_RATINGS, "ASC")


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of title means and number of titles per genre tag."""
    return stats.tag_stats(item_stats_with_catalog(spark, data_dir), "genres", "genre")


GENRE_STATS_SQL = q.tag_stats("genres", "genre")


def studio_stats(spark: SparkSession, data_dir: str, min_items: int = DEFAULT_MIN_ITEMS) -> DataFrame:
    """Mean of title means and number of titles per studio with >= min_items titles."""
    per_studio = stats.tag_stats(item_stats_with_catalog(spark, data_dir), "studios", "studio")
    return stats.filter_min(per_studio, "num_items", min_items)


STUDIO_STATS_SQL = f"SELECT * FROM ({q.tag_stats('studios', 'studio')}) WHERE num_items >= {DEFAULT_MIN_ITEMS}"


def _top_tags(tag_rows: DataFrame, tag_col: str, k: int) -> DataFrame:
    order = [topk.rounded_mean("mean_rating").desc_nulls_last(), F.col(tag_col).asc()]
    return topk.top_k(tag_rows, order, k).select("rank", tag_col, "mean_rating", "num_items")


def top_genres(spark: SparkSession, data_dir: str, k: int = DEFAULT_K_TAGS) -> DataFrame:
    """The k genres with the highest mean of title means."""
    return _top_tags(genre_stats(spark, data_dir), "genre", k)


def top_studios(spark: SparkSession, data_dir: str, k: int = DEFAULT_K_TAGS, min_items: int = DEFAULT_MIN_ITEMS) -> DataFrame:
    """The k best studios among those with >= min_items titles."""
    return _top_tags(studio_stats(spark, data_dir, min_items), "studio", k)


def _top_tags_sql(stats_sql: str, tag_col: str, k: int) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(mean_rating, 6) DESC NULLS LAST, {tag_col}) AS INTEGER) AS rank,
       {tag_col}, mean_rating, num_items
FROM ({stats_sql}) ORDER BY rank LIMIT {k}
"""


TOP_GENRES_SQL = _top_tags_sql(GENRE_STATS_SQL, "genre", DEFAULT_K_TAGS)
TOP_STUDIOS_SQL = _top_tags_sql(STUDIO_STATS_SQL, "studio", DEFAULT_K_TAGS)


def ratings_leaderboards(
    spark: SparkSession,
    data_dir: str,
    k_items: int = DEFAULT_K_ITEMS,
    min_ratings: int = DEFAULT_MIN_RATINGS,
    k_tags: int = DEFAULT_K_TAGS,
    min_items: int = DEFAULT_MIN_ITEMS,
) -> DataFrame:
    """The four leaderboards as one table: board, rank, key, label, mean, count.

    The per-title statistics are computed once and checkpointed (they are
    title-sized, not rating-sized); all four boards are derived from that
    copy instead of scanning and aggregating the ratings four times.
    """
    session.ensure_checkpoint_dir(spark)
    items = item_stats_with_catalog(spark, data_dir).checkpoint(eager=True)

    def item_board(name: str, best: bool) -> DataFrame:
        return ranked_items(items, k_items, min_ratings, best).select(
            F.lit(name).alias("board"),
            "rank",
            F.col("item_id").cast("string").alias("key"),
            F.col("name").alias("label"),
            F.col("avg_rating").alias("mean_rating"),
            F.col("num_ratings").alias("count"),
        )

    def tag_board(name: str, rows: DataFrame, tag_col: str) -> DataFrame:
        return _top_tags(rows, tag_col, k_tags).select(
            F.lit(name).alias("board"),
            "rank",
            F.col(tag_col).alias("key"),
            F.lit(None).cast("string").alias("label"),
            "mean_rating",
            F.col("num_items").alias("count"),
        )

    genres = stats.tag_stats(items, "genres", "genre")
    studios = stats.filter_min(stats.tag_stats(items, "studios", "studio"), "num_items", min_items)
    return (
        item_board("best_items", True)
        .unionByName(item_board("worst_items", False))
        .unionByName(tag_board("genres", genres, "genre"))
        .unionByName(tag_board("studios", studios, "studio"))
    )


RATINGS_LEADERBOARDS_SQL = f"""
SELECT 'best_items' AS board, rank, CAST(item_id AS VARCHAR) AS key, name AS label, avg_rating AS mean_rating, num_ratings AS count FROM ({BEST_ITEMS_SQL})
UNION ALL
SELECT 'worst_items', rank, CAST(item_id AS VARCHAR), name, avg_rating, num_ratings FROM ({WORST_ITEMS_SQL})
UNION ALL
SELECT 'genres', rank, genre, CAST(NULL AS VARCHAR), mean_rating, num_items FROM ({TOP_GENRES_SQL})
UNION ALL
SELECT 'studios', rank, studio, CAST(NULL AS VARCHAR), mean_rating, num_items FROM ({TOP_STUDIOS_SQL})
"""
