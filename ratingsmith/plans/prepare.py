"""Loading, casting, merging and checking the inputs before any ranking.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The ``_SQL`` constants state the same results in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith import session
from ratingsmith.functions.tags import explode_tags
from ratingsmith.operators import integrity, prepare, sketches
from ratingsmith.operators.topk import top_k
from ratingsmith.plans import inputs
from ratingsmith.plans import sql as q
from ratingsmith.sources import tables, versioned


def cast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared ratings as int user, title and score; every row kept."""
    return inputs.ratings(spark, data_dir)


CAST_RATINGS_SQL = q.CAST_RATINGS


def cast_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal rating lists cast the same way; every row kept."""
    return inputs.personal(spark, data_dir)


CAST_PERSONAL_RATINGS_SQL = q.CAST_PERSONAL


def merge_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared ratings and personal lists appended by column name."""
    return inputs.merged(spark, data_dir)


MERGE_PERSONAL_RATINGS_SQL = q.MERGED


def personal_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per personal-list user, rating rows before and after the merge."""
    return prepare.personal_overlap_counts(inputs.ratings(spark, data_dir), inputs.personal(spark, data_dir))


PERSONAL_OVERLAP_COUNTS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM ({q.CAST_PERSONAL}) WHERE user_id IS NOT NULL)
SELECT u.user_id,
       (SELECT COUNT(*) FROM ({q.CAST_RATINGS}) r WHERE r.user_id = u.user_id) AS rows_before,
       (SELECT COUNT(*) FROM ({q.MERGED}) m WHERE m.user_id = u.user_id) AS rows_after
FROM u
"""


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with working column names and an int title id."""
    return inputs.catalog(spark, data_dir)


NORMALIZE_CATALOG_SQL = q.CATALOG


def explode_catalog_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre and per studio tag of each title, with its position."""
    cat = inputs.catalog(spark, data_dir)

    def kind(list_col: str, name: str) -> DataFrame:
        rows = explode_tags(cat.select("item_id", list_col), list_col, "tag", position_col="position")
        return rows.select("item_id", F.lit(name).alias("kind"), "position", "tag")

    return kind("genres", "genre").unionByName(kind("studios", "studio"))


EXPLODE_CATALOG_TAGS_SQL = f"""
SELECT item_id, 'genre' AS kind, CAST(p.pos AS INTEGER) AS position, p.tag
FROM ({q.CATALOG}) c, LATERAL (SELECT unnest(string_split(c.genres, ', ')) AS tag, generate_subscripts(string_split(c.genres, ', '), 1) AS pos) p
WHERE c.genres IS NOT NULL
UNION ALL
SELECT item_id, 'studio', CAST(p.pos AS INTEGER), p.tag
FROM ({q.CATALOG}) c, LATERAL (SELECT unnest(string_split(c.studios, ', ')) AS tag, generate_subscripts(string_split(c.studios, ', '), 1) AS pos) p
WHERE c.studios IS NOT NULL
"""


def orphan_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title ids that ratings or personal lists name but the catalog lacks."""
    return integrity.orphan_titles(
        tables.read_catalog(spark, data_dir), tables.read_ratings(spark, data_dir), tables.read_personal(spark, data_dir)
    )


ORPHAN_RATED_TITLES_SQL = """
WITH r AS (SELECT anime_id, COUNT(*) AS n FROM anime_ratings WHERE anime_id IS NOT NULL GROUP BY anime_id),
     p AS (SELECT anime_id, COUNT(*) AS n FROM own_ratings WHERE anime_id IS NOT NULL GROUP BY anime_id),
     ids AS (SELECT anime_id FROM r UNION SELECT anime_id FROM p)
SELECT ids.anime_id, COALESCE(r.n, 0) AS rating_rows, COALESCE(p.n, 0) AS personal_rows
FROM ids LEFT JOIN r USING (anime_id) LEFT JOIN p USING (anime_id)
WHERE ids.anime_id NOT IN (SELECT anime_id FROM anime)
"""


def unrated_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles that no row of the shared ratings names."""
    return integrity.unrated_titles(tables.read_catalog(spark, data_dir), tables.read_ratings(spark, data_dir))


UNRATED_CATALOG_TITLES_SQL = """
SELECT anime_id, name, type FROM anime a
WHERE NOT EXISTS (SELECT 1 FROM anime_ratings r WHERE r.anime_id = a.anime_id)
"""

INPUT_TABLES = [tables.CATALOG, tables.RATINGS, tables.PERSONAL, tables.LOOKUPS]


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, data_dir, name) for name in INPUT_TABLES}


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the four input tables."""
    return integrity.row_counts(_inputs(spark, data_dir))


INPUT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS num_rows FROM {t}" for t in INPUT_TABLES
)


def preview_inputs(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of the catalog, the shared ratings and the personal lists, as stored."""
    shown = None
    for name, order in (
        (tables.CATALOG, ["anime_id"]),
        (tables.RATINGS, ["user_id", "anime_id", "rating"]),
        (tables.PERSONAL, ["user_id", "anime_id", "rating"]),
    ):
        table = tables.read_table(spark, data_dir, name)
        known = [c for c in PREVIEW_COLUMNS if c in table.columns]
        first = top_k(table.select(*known), [F.col(c).asc_nulls_first() for c in order], rows, "row_no")
        part = first.select(F.lit(name).alias("table_name"), "row_no", *known)
        shown = part if shown is None else shown.unionByName(part, allowMissingColumns=True)
    return shown.select("table_name", "row_no", *PREVIEW_COLUMNS)


PREVIEW_COLUMNS = ["user_id", "anime_id", "rating", "name", "english_name", "type"]

PREVIEW_INPUTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CAST(row_no AS INTEGER) AS row_no, {columns} FROM (
    SELECT *, ROW_NUMBER() OVER (ORDER BY {order}) AS row_no FROM {table}) WHERE row_no <= 5"""
    for table, columns, order in (
        ("anime", "NULL AS user_id, anime_id, NULL AS rating, name, english_name, type", "anime_id NULLS FIRST"),
        *(
            (
                table,
                "user_id, anime_id, rating, NULL AS name, NULL AS english_name, NULL AS type",
                "user_id NULLS FIRST, anime_id NULLS FIRST, rating NULLS FIRST",
            )
            for table in ("anime_ratings", "own_ratings")
        ),
    )
)


def load_and_profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: row count, position, stored name and type."""
    return integrity.profile_columns(spark, _inputs(spark, data_dir))


def _profile_sql() -> str:
    from ratingsmith.sources.tables import INPUT_SCHEMAS

    parts = []
    for t in INPUT_TABLES:
        for i, f in enumerate(INPUT_SCHEMAS[t].fields):
            parts.append(
                f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS num_rows, "
                f"CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type"
            )
    return " UNION ALL ".join(parts)


LOAD_AND_PROFILE_INPUTS_SQL = _profile_sql()


def validate_training_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge every merged rating row, write kept and dropped rows, count outcomes.

    Rows are written once, partitioned by outcome: the ``outcome=kept``
    partition is the training table and the other partitions, each named by
    its reason, are the quarantine.  The counts are read from what was
    written.
    """
    if out_dir is None:
        path = validated_table(spark, data_dir)
    else:
        path = write_validated(inputs.merged(spark, data_dir), out_dir)
    return prepare.outcome_counts(spark.read.parquet(path))


_VALIDATED: dict[tuple, str] = {}


def ratings_state(spark: SparkSession, data_dir: str) -> tuple:
    """What the rating files look like now; differs once any of them changes."""
    return tuple(tables.table_state(spark, data_dir, name) for name in (tables.RATINGS, tables.PERSONAL))


def validated_table(spark: SparkSession, data_dir: str) -> str:
    """Folder of the judged merged ratings of ``data_dir``, written once for each state of its files.

    The training job and the validation report share it, so the rating text
    is parsed and written once.
    """
    key = (spark.sparkContext.applicationId, data_dir, ratings_state(spark, data_dir))
    path = _VALIDATED.get(key)
    if path is None or not session.path_exists(spark, f"{path}/_SUCCESS"):
        path = write_validated(inputs.merged(spark, data_dir), session.work_dir(spark, "validated_ratings"))
        _VALIDATED[key] = path
    return path


def write_validated(merged: DataFrame, path: str) -> str:
    """Write judged rows partitioned by outcome as the next version; return its folder.

    A task keeps one file open for each outcome.  Otherwise Spark would sort all its
    rows by outcome first, and a file of ratings holds many millions of short rows.
    """
    spark, judged = merged.sparkSession, prepare.with_outcome(merged)
    with session.setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(len(prepare.OUTCOMES))):
        return versioned.write_next_with(
            spark, path, lambda target: judged.write.mode("errorifexists").partitionBy("outcome").parquet(target)
        )


def read_training(spark: SparkSession, path: str) -> DataFrame:
    """The training table: the kept partition of a validated folder."""
    return spark.read.parquet(path).where(F.col("outcome") == prepare.OUTCOME_KEPT).drop("outcome")


VALIDATE_TRAINING_RATINGS_SQL = f"""
WITH o(outcome) AS (VALUES ('user_id'), ('anime_id'), ('rating'), ('kept')),
     j AS (SELECT CASE WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'anime_id'
                       WHEN rating IS NULL THEN 'rating' ELSE 'kept' END AS outcome FROM ({q.MERGED}))
SELECT o.outcome, (SELECT COUNT(*) FROM j WHERE j.outcome = o.outcome) AS num_rows FROM o
"""


def rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles each personal-list user has in the merged ratings."""
    personal = inputs.personal(spark, data_dir)
    return prepare.rated_items(inputs.merged(spark, data_dir), prepare.personal_users(personal))


RATED_ITEMS_SQL = f"""
SELECT DISTINCT user_id, item_id FROM ({q.MERGED})
WHERE item_id IS NOT NULL AND user_id IN (SELECT user_id FROM ({q.CAST_PERSONAL}) WHERE user_id IS NOT NULL)
"""


def unscored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-list users none of whose merged rows survives validation."""
    personal = inputs.personal(spark, data_dir)
    users = prepare.personal_users(personal)
    merged = inputs.merged(spark, data_dir).join(users, "user_id", "left_semi")
    kept = F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    per_user = merged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("kept_rows")
    )
    return per_user.where(F.col("kept_rows") == 0).select("user_id", F.col("rows").cast("bigint").alias("rows"))


UNSCORED_USERS_SQL = f"""
SELECT user_id, COUNT(*) AS rows FROM ({q.MERGED})
WHERE user_id IN (SELECT user_id FROM ({q.CAST_PERSONAL}) WHERE user_id IS NOT NULL)
GROUP BY user_id HAVING COUNT(*) FILTER (WHERE item_id IS NOT NULL AND rating IS NOT NULL) = 0
"""


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters of each title in the shared ratings."""
    return sketches.approx_distinct_per(inputs.ratings(spark, data_dir), "item_id", "user_id", "raters_estimate")


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters of any title of each genre."""
    return sketches.approx_distinct_per_tag(
        inputs.ratings(spark, data_dir), inputs.catalog(spark, data_dir), "genres", "genre", "raters_estimate"
    )


def approx_rated_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles each user has in the merged ratings."""
    return sketches.approx_distinct_per(inputs.merged(spark, data_dir), "user_id", "item_id", "items_estimate")


# Exact counts the estimates are checked against.
EXACT_DISTINCT_RATERS_PER_ITEM_SQL = f"""
SELECT item_id, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS raters_estimate
FROM ({q.CAST_RATINGS}) WHERE item_id IS NOT NULL GROUP BY item_id
"""

EXACT_DISTINCT_RATERS_PER_GENRE_SQL = f"""
SELECT t.genre, CAST(COUNT(DISTINCT r.user_id) AS DOUBLE) AS raters_estimate
FROM ({q.CAST_RATINGS}) r
JOIN (SELECT item_id, unnest(string_split(genres, ', ')) AS genre FROM ({q.CATALOG}) WHERE genres IS NOT NULL) t
  ON r.item_id = t.item_id
GROUP BY t.genre
"""

EXACT_RATED_ITEMS_PER_USER_SQL = f"""
SELECT user_id, CAST(COUNT(DISTINCT item_id) AS DOUBLE) AS items_estimate
FROM ({q.MERGED}) WHERE user_id IS NOT NULL GROUP BY user_id
"""
