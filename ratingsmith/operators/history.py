"""The history of each title's metadata, folded from repeated lookups.

A stored table holds runs: neighbouring lookups of one title and day that gave a
field the same value, with the times of those lookups.  A lookup that arrives late is
put among the others of its day, so only days that a batch names are folded anew,
and no task ever holds more than a day of one title.  Intervals are runs that
continue over several days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingsmith.operators.lookups import METADATA_COLUMNS, successful_metadata

LISTS = ("genres", "studios")
_DAY = ["anime_id", "day"]


def observations(lookups: DataFrame) -> DataFrame:
    """``anime_id, day, at, fetch_id, field, value`` of each successful lookup and field."""
    def value(name: str) -> Column:
        # names that are null are left out of a joined list
        return F.array_join(name, ", ") if name in LISTS else F.col(name)

    fields = F.array(*[F.struct(F.lit(name).alias("field"), value(name).alias("value")) for name in METADATA_COLUMNS])
    found = successful_metadata(lookups).select("anime_id", F.col("requested_at").alias("at"), "fetch_id", F.explode(fields).alias("f"))
    return found.select("anime_id", F.to_date("at").alias("day"), "at", "fetch_id", "f.field", "f.value")


def _numbered(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """Number the runs of equal values, nulls being equal, within each key."""
    along = Window.partitionBy(*key).orderBy(order)
    new = F.lag(F.lit(True)).over(along).isNull() | ~F.lag("value").over(along).eqNullSafe(F.col("value"))
    return rows.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(along))


def fold_days(seen: DataFrame) -> DataFrame:
    """Runs within each day: ``anime_id, day, field, value, first, seen``.

    Of lookups of a title at the same time only the one with the largest id counts.
    """
    last = seen.groupBy("anime_id", "day", "field", "at").agg(F.max_by(F.struct("value", "fetch_id"), "fetch_id").alias("last"))
    rows = last.select("anime_id", "day", "field", "at", "last.value", "last.fetch_id")
    return (
        _numbered(rows, ["anime_id", "day", "field"], "at")
        .groupBy("anime_id", "day", "field", "run")
        .agg(F.first("value").alias("value"), F.sort_array(F.collect_list(F.struct("at", "fetch_id"))).alias("seen"))
        .select("anime_id", "day", "field", "value", F.col("seen")[0]["at"].alias("first"), "seen")
    )


def merge_history(current: DataFrame | None, lookups: DataFrame) -> DataFrame:
    """The stored runs after a batch of lookups, late or repeated ones included."""
    new = observations(lookups)
    if current is None:
        return fold_days(new)
    touched = new.select(*_DAY).distinct()
    again = current.join(touched, _DAY, "left_semi").select(*_DAY, "field", "value", F.explode("seen").alias("s"))
    earlier = again.select("anime_id", "day", "s.at", "s.fetch_id", "field", "value")
    return current.join(touched, _DAY, "left_anti").unionByName(fold_days(earlier.unionByName(new)))


def intervals(runs: DataFrame) -> DataFrame:
    """One row per title, field and interval of an unchanged value."""
    key = ["anime_id", "field"]
    folded = (
        _numbered(runs, key, "first")
        .groupBy(*key, "run")
        .agg(F.first("value").alias("value"), F.min("first").alias("valid_from"), F.sum(F.size("seen")).alias("num_lookups"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    return folded.select(*key, "value", "valid_from", following.alias("valid_to"), "num_lookups")
