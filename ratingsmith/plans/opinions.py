"""Reports on opinions: titles liked together, fair ranks, personal taste, spread of scores.

Each public function takes ``(spark, data_dir)`` plus parameters.  The ``_SQL``
constants state the same results in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith import session
from ratingsmith.functions.tags import explode_tags
from ratingsmith.operators import opinions, prepare
from ratingsmith.plans import analysis, inputs
from ratingsmith.plans import prepare as prepare_plans
from ratingsmith.plans import sql as q


def titles_liked_together(
    spark: SparkSession, data_dir: str, k: int = 10, min_both: int = opinions.MIN_BOTH
) -> DataFrame:
    """For each title, the k titles whose fans overlap most with its own."""
    rows = prepare_plans.read_training(spark, prepare_plans.validated_table(spark, data_dir))
    names = inputs.catalog(spark, data_dir).select(F.col("item_id").alias("other_item_id"), F.col("name").alias("other_name"))
    together = opinions.liked_together(rows, k, min_both=min_both)
    return together.join(names, "other_item_id", "left").select(
        "item_id", "rank", "other_item_id", "other_name", "num_both", "similarity"
    )


TITLES_LIKED_TOGETHER_SQL = f"""
WITH fan AS (SELECT DISTINCT user_id, item_id FROM ({q.MERGED}) WHERE rating >= 8 AND user_id IS NOT NULL AND item_id IS NOT NULL),
     n AS (SELECT item_id, COUNT(*) AS fans FROM fan GROUP BY item_id),
     p AS (SELECT x.item_id, y.item_id AS other_item_id, COUNT(*) AS num_both
           FROM fan x JOIN fan y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL HAVING COUNT(*) >= 10),
     s AS (SELECT p.*, num_both / CAST(a.fans + b.fans - num_both AS DOUBLE) AS similarity
           FROM p JOIN n a ON a.item_id = p.item_id JOIN n b ON b.item_id = p.other_item_id),
     r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS INTEGER) AS rank FROM s)
SELECT r.item_id, rank, other_item_id, c.name AS other_name, num_both, similarity
FROM r LEFT JOIN ({q.CATALOG}) c ON c.item_id = other_item_id WHERE rank <= 10
"""


def rank_items_fairly(
    spark: SparkSession, data_dir: str, min_ratings: int = analysis.DEFAULT_MIN_RATINGS, damping: float = opinions.DAMPING
) -> DataFrame:
    """Titles with a score freed of their raters' habits, the often rated ones ranked by it."""
    rows = prepare.training_rows(inputs.ratings(spark, data_dir))
    catalog = inputs.catalog(spark, data_dir).select("item_id", "name", F.lit(True).alias("listed"))
    titles = opinions.fair_ratings(rows, damping).join(catalog, "item_id", "left")
    ranked = F.col("listed") & (F.col("num_ratings") >= min_ratings)
    # one row for each title, whatever the number of ratings
    place = F.row_number().over(Window.partitionBy(ranked).orderBy(F.col("fair_rating").desc(), "item_id"))
    return titles.select(
        "item_id", "name", "num_ratings", "avg_rating", "fair_rating", F.when(ranked, place).cast("int").alias("rank")
    )


def compare_personal_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each personal-list user's mean score by genre, next to the shared mean of the same titles."""
    own = prepare.training_rows(inputs.personal(spark, data_dir))
    stats = analysis.item_stats(spark, data_dir).where(F.col("avg_rating").isNotNull()).select("item_id", "avg_rating")
    tags = explode_tags(inputs.catalog(spark, data_dir).select("item_id", "genres"), "genres", "genre").drop("genres")
    return opinions.taste_by_genre(own, tags.join(stats, "item_id"))


COMPARE_PERSONAL_TASTE_SQL = f"""
SELECT user_id, genre, COUNT(*) AS num_ratings, AVG(rating) AS own_mean, AVG(avg_rating) AS shared_mean
FROM (SELECT p.*, s.avg_rating, unnest({q.split_tags('c.genres')}) AS genre
      FROM ({q.CAST_PERSONAL}) p JOIN ({q.CATALOG}) c USING (item_id) JOIN ({q.ITEM_STATS}) s USING (item_id)
      WHERE user_id IS NOT NULL AND rating IS NOT NULL AND avg_rating IS NOT NULL AND c.genres IS NOT NULL)
GROUP BY user_id, genre
"""


def score_spread_per_item(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """How far scores of each title lie apart: a low, the middle and a high one.

    The ratings are added to the stored summary at ``summary_dir``; pass the same
    folder again to add the ratings of another data folder.
    """
    path = summary_dir or session.work_dir(spark, "score_counts")
    return opinions.score_quantiles(opinions.add_score_counts(path, inputs.ratings(spark, data_dir)))


SCORE_SPREAD_PER_ITEM_SQL = f"""
SELECT item_id, COUNT(*) AS num_ratings, quantile_disc(rating, 0.1) AS low, quantile_disc(rating, 0.5) AS median,
       quantile_disc(rating, 0.9) AS high
FROM ({q.CAST_RATINGS}) WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY item_id
"""
