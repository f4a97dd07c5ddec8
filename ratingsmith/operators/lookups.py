"""Metadata lookups: the latest answer per title, cleaned fields, failures,
titles still to fetch, and a keyed metadata table merged batch by batch.

"Latest" means the largest ``requested_at``, then the largest ``fetch_id``,
whatever order rows were written in.  Latest-per-title is a per-group top-1:
``row_number`` with a ``<= 1`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a title looked up many times
sends one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions import metadata as md
from ratingsmith.functions.text import lookup_url
from ratingsmith.operators.topk import top_k_per_group


def latest_order() -> list[Column]:
    """Newest first: largest requested_at, then largest fetch_id."""
    return [F.col("requested_at").desc(), F.col("fetch_id").desc()]


METADATA_COLUMNS = [
    "title_english",
    "synopsis",
    "episodes",
    "status",
    "score",
    "duration",
    "genres",
    "studios",
    "image_url",
    "trailer_url",
]


def latest_per_title(lookups: DataFrame, key: str = "anime_id") -> DataFrame:
    """Each title's most recent lookup row, all columns unchanged."""
    return top_k_per_group(lookups, [key], latest_order(), 1, rank_col="_latest").drop("_latest")


# Column holding the parsed answer body while the fields are derived from it.
DOC = "_doc"


def with_document(lookups: DataFrame) -> DataFrame:
    """Lookup rows with their body parsed once into a struct column.

    Exploding a one-element array keeps the parse in a step of its own, so the
    optimiser does not repeat it for every field or filter that reads it.
    """
    return lookups.withColumn(DOC, F.explode(F.array(md.parse_document("payload"))))


def _fields_from_document(parsed: DataFrame) -> DataFrame:
    cols = [c for c in parsed.columns if c not in ("error", DOC)]
    return parsed.select(*cols, *md.metadata_fields(F.col(DOC), "payload", "error"))


def with_metadata(lookups: DataFrame) -> DataFrame:
    """Lookup rows with cleaned metadata fields and the resolved error."""
    return _fields_from_document(with_document(lookups))


def item_metadata(latest: DataFrame) -> DataFrame:
    """Typed, cleaned fields of each latest lookup, or its error."""
    return with_metadata(latest).select("anime_id", "fetch_id", *METADATA_COLUMNS, "error")


def failed_lookups(latest: DataFrame) -> DataFrame:
    """Latest lookups that failed or came back malformed, with their message."""
    return (
        with_metadata(latest)
        .where(F.col("error").isNotNull())
        .select("anime_id", "fetch_id", "requested_at", "http_status", "error")
    )


def display_titles(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per catalog row: the looked-up English title when usable, else the name."""
    usable = metadata.where(F.col("error").isNull()).select("anime_id", "title_english")
    return catalog.select("anime_id", "name").join(usable, "anime_id", "left").select(
        "anime_id", md.display_title("title_english", "name").alias("title")
    )


def outcomes_by_status(lookups: DataFrame) -> DataFrame:
    """Per (status, error): lookups, distinct titles and mean latency."""
    return lookups.groupBy("http_status", "error").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.countDistinct("anime_id").alias("titles"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )


def is_success() -> Column:
    """A lookup succeeded: status 200, no error and a valid JSON object body.

    Reads the parsed body column added by ``with_document``.
    """
    return md.is_successful_lookup(F.col(DOC), "http_status", "error", "payload")


def last_error() -> Column:
    """A failed lookup's message; 'malformed payload' for a 200 with a bad body."""
    valid = F.coalesce(md.is_valid_document(F.col(DOC)), F.lit(False))
    bad_body = (F.col("http_status") == 200) & ~valid
    return F.coalesce(F.col("error"), F.when(bad_body, F.lit(md.MALFORMED)))


def pending_titles(catalog: DataFrame, lookups: DataFrame) -> DataFrame:
    """Catalog titles with no successful lookup: never tried or always failed.

    The lookup log is reduced to one row per title (attempt count, success
    count, latest attempt) before it meets the catalog.
    """
    per_title = with_document(lookups).groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_success()).alias("successes"),
        F.max_by(
            F.struct(F.col("requested_at").alias("at"), last_error().alias("err")),
            F.struct("requested_at", "fetch_id"),
        ).alias("last"),
    )
    joined = catalog.select("anime_id").join(per_title, "anime_id", "left")
    return joined.where(F.coalesce(F.col("successes"), F.lit(0)) == 0).select(
        "anime_id",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.err").alias("last_error"),
        F.col("last.at").alias("last_requested_at"),
    )


UPSERT_COLUMNS = ["anime_id", "fetch_id", "requested_at", *METADATA_COLUMNS]


def successful_metadata(lookups: DataFrame) -> DataFrame:
    """Cleaned metadata rows of successful lookups only."""
    return _fields_from_document(with_document(lookups).where(is_success())).select(*UPSERT_COLUMNS)


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str = "anime_id") -> DataFrame:
    """Keyed merge: per key keep the row with the latest (requested_at, fetch_id).

    An older row arriving late never replaces a newer one, and merging the
    same rows again changes nothing.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_per_title(rows, key)


def lookup_requests(recommended_items: DataFrame, lookups: DataFrame, base_url: str) -> DataFrame:
    """One request per recommended title without a stored successful answer.

    Only the lookups of recommended titles are parsed to judge success.
    """
    items = recommended_items.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    relevant = lookups.join(items.select(F.col("item_id").cast("bigint").alias("anime_id")), "anime_id", "left_semi")
    done = with_document(relevant).where(is_success()).select(F.col("anime_id").cast("int").alias("item_id")).distinct()
    return items.join(done, "item_id", "left_anti").select("item_id", lookup_url(base_url, "item_id").alias("url"))


OPEN_COLUMNS = ["anime_id", "requested_at", "fetch_id", "ok", "error"]
FIRST_DELAY_HOURS = 1
LONGEST_DELAY_HOURS = 7 * 24


def open_attempts(current: DataFrame | None, lookups: DataFrame) -> DataFrame:
    """Each title's last successful lookup and all later failed ones, after new lookups.

    What lies before a success is settled and dropped.  All else stays, since a success
    that arrives late may settle some of it.  Repeated rows count once.
    """
    judged = with_document(lookups).withColumn("ok", F.coalesce(is_success(), F.lit(False)))
    rows = judged.withColumn("error", F.coalesce("error", F.lit(md.MALFORMED))).select(*OPEN_COLUMNS)
    if current is not None:
        rows = current.unionByName(rows)
    place = F.struct("requested_at", "fetch_id")
    settled = rows.where("ok").groupBy("anime_id").agg(F.max(place).alias("settled"))
    kept = rows.join(settled, "anime_id", "left").where(F.col("settled").isNull() | (place >= F.col("settled")))
    return kept.select(*OPEN_COLUMNS).distinct()


def retry_schedule(
    attempts: DataFrame, first_hours: float = FIRST_DELAY_HOURS, longest_hours: float = LONGEST_DELAY_HOURS
) -> DataFrame:
    """When each title whose last lookup failed is due again.

    The delay doubles with every failure since the last success, up to a bound.
    """
    failed = attempts.where("not ok").groupBy("anime_id").agg(
        F.count("*").alias("failures"), F.max(F.struct("requested_at", "fetch_id", "error")).alias("last")
    )
    doubled = first_hours * F.pow(F.lit(2.0), F.least(F.col("failures") - 1, F.lit(60)))
    seconds = (F.least(doubled, F.lit(float(longest_hours))) * 3600).cast("decimal(18,6)")
    return failed.select(
        "anime_id",
        "failures",
        F.col("last.requested_at").alias("last_requested_at"),
        F.col("last.error").alias("last_error"),
        (F.col("last.requested_at") + F.make_dt_interval(secs=seconds)).alias("due_at"),
    )
