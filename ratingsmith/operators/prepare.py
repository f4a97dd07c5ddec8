"""Preparing inputs: casting, merging, renaming and validating ratings.

All operators here are narrow (no shuffle) except the per-user counts,
which aggregate map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions.casting import parse_score, strip_space, to_int32

# Outcomes of the pre-training check, in the order rows are judged.
OUTCOME_USER = "user_id"
OUTCOME_ITEM = "anime_id"
OUTCOME_RATING = "rating"
OUTCOME_KEPT = "kept"
OUTCOMES = [OUTCOME_USER, OUTCOME_ITEM, OUTCOME_RATING, OUTCOME_KEPT]


def cast_ratings(raw: DataFrame, user_col: str = "user_id", item_col: str = "anime_id", rating_col: str = "rating") -> DataFrame:
    """Raw ratings to ``user_id int, item_id int, rating int``, keeping every row.

    Ids become 32-bit ints (null when null or out of range); the score text
    becomes its decimal value truncated toward zero, null when not a number.
    """
    return raw.select(
        to_int32(F.col(user_col).cast("bigint")).alias("user_id"),
        to_int32(F.col(item_col).cast("bigint")).alias("item_id"),
        parse_score(F.col(rating_col).cast("string")).alias("rating"),
    )


def cast_text_ratings(raw: DataFrame) -> DataFrame:
    """Ratings whose three columns are all text (as read from CSV), cast.

    Id text is read as a whole number; anything else becomes null.
    """
    def id_of(c: str):
        text = strip_space(c)
        return F.when(F.translate(text, "0123456789+-", "") == "", text.try_cast("bigint"))

    return raw.select(
        to_int32(id_of("user_id")).alias("user_id"),
        to_int32(id_of("anime_id")).alias("item_id"),
        parse_score(F.col("rating")).alias("rating"),
    )


def merge_ratings(base: DataFrame, personal: DataFrame) -> DataFrame:
    """UNION ALL by column name: repeated rows, nulls and overlaps all stay."""
    return base.unionByName(personal)


CATALOG_COLUMNS = ["item_id", "name", "english_name", "genres", "studios", "type", "episodes", "aired", "source", "members"]


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Working column names and an int title id; no value changes."""
    return catalog.select(
        to_int32("anime_id").alias("item_id"),
        "name",
        "english_name",
        "genres",
        "studios",
        "type",
        "episodes",
        "aired",
        "source",
        "members",
    )


def with_outcome(ratings: DataFrame) -> DataFrame:
    """Judge each cast rating row: the first null among user, item and score.

    ``outcome`` is 'user_id', 'anime_id' or 'rating' for a dropped row and
    'kept' otherwise.  Out-of-range scores and repeated rows are kept.
    """
    return ratings.withColumn(
        "outcome",
        F.when(F.col("user_id").isNull(), F.lit(OUTCOME_USER))
        .when(F.col("item_id").isNull(), F.lit(OUTCOME_ITEM))
        .when(F.col("rating").isNull(), F.lit(OUTCOME_RATING))
        .otherwise(F.lit(OUTCOME_KEPT)),
    )


def training_rows(ratings: DataFrame) -> DataFrame:
    """The rows a model may train on: user, item and score all present."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())


def outcome_counts(judged: DataFrame) -> DataFrame:
    """Rows per outcome, every outcome present (0 allowed).

    The grouped counts are joined to the fixed four-row outcome list, which
    Spark broadcasts; the aggregate itself is partial before its shuffle.
    """
    spark = judged.sparkSession
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("num_rows"))
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows")
    )


def personal_users(personal: DataFrame) -> DataFrame:
    """Distinct non-null cast user ids of the personal lists."""
    return personal.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def personal_overlap_counts(base: DataFrame, personal: DataFrame) -> DataFrame:
    """Per personal-list user: rating rows before and after the merge.

    rows_after - rows_before is the user's own list length by construction,
    so only the shared file has to be counted: it is filtered to the
    personal users with a semi join before its aggregate.
    """
    users = personal_users(personal)
    before = (
        base.select("user_id")
        .join(users, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows_before"))
    )
    own = personal.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("own_rows"))
    return own.join(before, "user_id", "left").select(
        "user_id",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        (F.coalesce("rows_before", F.lit(0)) + F.col("own_rows")).cast("bigint").alias("rows_after"),
    )


def rated_items(merged: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs of the given users, whatever the score."""
    return (
        merged.select("user_id", "item_id")
        .where(F.col("item_id").isNotNull())
        .join(users.select("user_id"), "user_id", "left_semi")
        .distinct()
    )
