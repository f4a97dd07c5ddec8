"""Reports over the metadata lookup log.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The ``_SQL`` constants state the same results in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith import session
from ratingsmith.functions.metadata import EDGE_SPACE, MALFORMED, NOT_AVAILABLE, SYNOPSIS_MARKER
from ratingsmith.operators import history
from ratingsmith.operators import lookups as lk
from ratingsmith.plans import inputs
from ratingsmith.sources import tables, versioned


def latest_lookup_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's most recent lookup, whatever its outcome."""
    return lk.latest_per_title(inputs.lookups(spark, data_dir))


LATEST_LOOKUP_PER_ITEM_SQL = """
SELECT fetch_id, anime_id, requested_at, http_status, latency_ms, payload, error FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY anime_id ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM api_payloads) WHERE rn = 1
"""


def item_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned metadata of each title's latest lookup, or that lookup's error."""
    return lk.item_metadata(latest_lookup_per_item(spark, data_dir))


# Valid JSON whose top level is an object.
_VALID_OBJECT_SQL = "json_valid(payload) AND regexp_matches(payload, '^\\s*[{]')"


def _metadata_sql(source: str) -> str:
    """Cleaned fields over rows of ``source`` (which has payload and error)."""
    na = NOT_AVAILABLE
    return f"""
SELECT *, CASE WHEN err IS NULL THEN d END AS dd FROM (
  SELECT *, COALESCE(error, CASE WHEN NOT COALESCE({_VALID_OBJECT_SQL}, FALSE)
                                 THEN '{MALFORMED}' END) AS err,
         (CASE WHEN COALESCE(json_valid(payload), FALSE) THEN payload END)::JSON -> 'data' AS d
  FROM ({source}))
""", f"""
  NULLIF(dd->>'title_english', '') AS title_english,
  CASE WHEN err IS NULL THEN COALESCE(regexp_replace(replace(dd->>'synopsis', '{SYNOPSIS_MARKER}', ''), '^\\s+|\\s+$', '', 'g'), '{na}') END AS synopsis,
  CASE WHEN err IS NULL THEN COALESCE(dd->>'episodes', '{na}') END AS episodes,
  CASE WHEN err IS NULL THEN COALESCE(dd->>'status', '{na}') END AS status,
  CASE WHEN err IS NULL THEN COALESCE(dd->>'score', '{na}') END AS score,
  CASE WHEN err IS NULL THEN COALESCE(dd->>'duration', '{na}') END AS duration,
  CASE WHEN err IS NULL THEN COALESCE(list_transform(CAST(dd->'genres' AS JSON[]), lambda x: x->>'name'), []::VARCHAR[]) END AS genres,
  CASE WHEN err IS NULL THEN COALESCE(list_transform(CAST(dd->'studios' AS JSON[]), lambda x: x->>'name'), []::VARCHAR[]) END AS studios,
  CASE WHEN err IS NULL THEN COALESCE(NULLIF(dd->'images'->'jpg'->>'large_image_url', ''), '{na}') END AS image_url,
  CASE WHEN err IS NULL THEN COALESCE(NULLIF(dd->'trailer'->>'url', ''), NULLIF(dd->'trailer'->>'embed_url', ''), '{na}') END AS trailer_url,
  err AS error
"""


def _item_metadata_sql() -> str:
    rows, fields = _metadata_sql(LATEST_LOOKUP_PER_ITEM_SQL)
    return f"SELECT anime_id, fetch_id, {fields} FROM ({rows})"


ITEM_METADATA_SQL = _item_metadata_sql()


def failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose latest lookup failed or came back malformed."""
    return lk.failed_lookups(latest_lookup_per_item(spark, data_dir))


def _failed_sql() -> str:
    rows, fields = _metadata_sql(LATEST_LOOKUP_PER_ITEM_SQL)
    return f"""
SELECT anime_id, fetch_id, requested_at, http_status, error FROM (
  SELECT anime_id, fetch_id, requested_at, http_status, {fields} FROM ({rows})) WHERE error IS NOT NULL
"""


FAILED_LOOKUPS_SQL = _failed_sql()


def display_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title shown for each catalog entry."""
    return lk.display_titles(tables.read_catalog(spark, data_dir), item_metadata(spark, data_dir))


DISPLAY_TITLES_SQL = f"""
SELECT a.anime_id, COALESCE(CASE WHEN m.error IS NULL THEN NULLIF(m.title_english, '') END, a.name) AS title
FROM anime a LEFT JOIN ({ITEM_METADATA_SQL}) m ON a.anime_id = m.anime_id
"""


def lookup_outcomes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How lookups ended, per status and error: counts, titles, mean latency."""
    return lk.outcomes_by_status(inputs.lookups(spark, data_dir))


LOOKUP_OUTCOMES_BY_STATUS_SQL = """
SELECT http_status, error, COUNT(*) AS lookups, COUNT(DISTINCT anime_id) AS titles, AVG(latency_ms) AS avg_latency_ms
FROM api_payloads GROUP BY http_status, error
"""


def items_pending_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles that still need a lookup: never tried or every try failed."""
    return lk.pending_titles(tables.read_catalog(spark, data_dir), inputs.lookups(spark, data_dir))


SUCCESS_SQL = f"(http_status = 200 AND error IS NULL AND COALESCE({_VALID_OBJECT_SQL}, FALSE))"

ITEMS_PENDING_LOOKUP_SQL = f"""
WITH l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY anime_id ORDER BY requested_at DESC, fetch_id DESC) AS rn,
                  {SUCCESS_SQL} AS ok FROM api_payloads),
     per AS (SELECT anime_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE ok) AS successes FROM l GROUP BY anime_id),
     last AS (SELECT anime_id, requested_at,
                     COALESCE(error, CASE WHEN http_status = 200 AND NOT COALESCE({_VALID_OBJECT_SQL}, FALSE)
                                          THEN '{MALFORMED}' END) AS last_error
              FROM l WHERE rn = 1)
SELECT a.anime_id, COALESCE(per.attempts, 0) AS attempts, last.last_error, last.requested_at AS last_requested_at
FROM anime a LEFT JOIN per USING (anime_id) LEFT JOIN last USING (anime_id)
WHERE COALESCE(per.successes, 0) = 0
"""


def upsert_item_metadata(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the successful lookups of the log into the keyed metadata table.

    The table keeps one row per title, from its latest successful lookup.
    Each merge reads the current version, keeps the latest row per title
    across old and new rows, and writes the next version; merging the same
    rows again leaves the content unchanged.
    """
    path = table_path or session.work_dir(spark, "item_metadata")
    return merge_into_metadata_table(spark, path, inputs.lookups(spark, data_dir))


def merge_into_metadata_table(spark: SparkSession, path: str, lookups_batch: DataFrame) -> DataFrame:
    """One merge of a batch of lookup rows into the table at ``path``."""
    current = versioned.read_current(spark, path)
    merged = lk.merge_latest(current, lk.successful_metadata(lookups_batch))
    return versioned.write_next(spark, merged, path)


def _upsert_sql() -> str:
    ok = f"SELECT * FROM api_payloads WHERE {SUCCESS_SQL}"
    latest = f"""SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY anime_id ORDER BY requested_at DESC, fetch_id DESC) AS rn
                 FROM ({ok})) WHERE rn = 1"""
    rows, fields = _metadata_sql(latest)
    return f"""
SELECT anime_id, fetch_id, requested_at, title_english, synopsis, episodes, status, score, duration, genres, studios, image_url, trailer_url
FROM (SELECT anime_id, fetch_id, requested_at, {fields} FROM ({rows}))
"""


UPSERT_ITEM_METADATA_SQL = _upsert_sql()


def metadata_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Which value every metadata field of a title had from when to when.

    The log's lookups are merged into the stored history at ``table_path``; pass the
    same folder again to merge later lookups, whatever their order.
    """
    path = table_path or session.work_dir(spark, "metadata_history")
    runs = history.merge_history(versioned.read_current(spark, path), inputs.lookups(spark, data_dir))
    return history.intervals(versioned.write_next(spark, runs, path))


def _history_sql() -> str:
    joined = "array_to_string(list_filter({}, lambda x: x IS NOT NULL), ', ')"
    values = {name: joined.format(name) if name in history.LISTS else name for name in lk.METADATA_COLUMNS}
    fields = " UNION ALL ".join(
        f"SELECT anime_id, requested_at AS asked, '{name}' AS field, {value} AS value FROM m" for name, value in values.items()
    )
    ok = f"""SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY anime_id, requested_at ORDER BY fetch_id DESC) AS rn
             FROM api_payloads WHERE {SUCCESS_SQL}) WHERE rn = 1"""
    rows, cleaned = _metadata_sql(ok)
    return f"""
WITH m AS MATERIALIZED (SELECT anime_id, requested_at, {cleaned} FROM ({rows})), o AS ({fields}),
     c AS (SELECT *, CASE WHEN ROW_NUMBER() OVER w = 1 OR value IS DISTINCT FROM LAG(value) OVER w THEN 1 ELSE 0 END AS new
           FROM o WINDOW w AS (PARTITION BY anime_id, field ORDER BY asked)),
     r AS (SELECT *, SUM(new) OVER (PARTITION BY anime_id, field ORDER BY asked) AS run FROM c),
     i AS (SELECT anime_id, field, run, ANY_VALUE(value) AS value, MIN(asked) AS valid_from, COUNT(*) AS num_lookups
           FROM r GROUP BY anime_id, field, run)
SELECT anime_id, field, value, valid_from, LEAD(valid_from) OVER (PARTITION BY anime_id, field ORDER BY valid_from) AS valid_to,
       num_lookups FROM i
"""


METADATA_HISTORY_SQL = _history_sql()


UNKNOWN = "Unknown"


def _missing(value: Column) -> Column:
    """Null, or nothing but white space around at most the word 'Unknown'."""
    bare = F.regexp_replace(value, EDGE_SPACE, "")
    return value.isNull() | bare.isin("", UNKNOWN)


def complete_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with missing English titles, genres and studios filled from metadata.

    Metadata is each title's latest successful lookup.  A value is replaced
    only where the catalog misses it and the metadata has it; ``filled`` names
    the columns replaced.
    """
    known = lk.latest_per_title(lk.successful_metadata(inputs.lookups(spark, data_dir))).select(
        F.col("anime_id").cast("int").alias("item_id"),
        F.col("title_english").alias("new_english_name"),
        F.array_join("genres", ", ").alias("new_genres"),
        F.array_join("studios", ", ").alias("new_studios"),
    )
    columns = ["english_name", "genres", "studios"]
    takes = {c: _missing(F.col(c)) & ~_missing(F.col(f"new_{c}")) for c in columns}
    names = F.array(*[F.when(take, F.lit(c)) for c, take in takes.items()])
    return inputs.catalog(spark, data_dir).join(known, "item_id", "left").select(
        "item_id",
        "name",
        *[F.when(take, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c, take in takes.items()],
        "type",
        F.array_compact(names).alias("filled"),
    )
