"""Input integrity: row counts, column profiles and ids that do not match up.

Each check aggregates the large ratings tables down to one row per title
before any join with the catalog, so the joins are catalog-sized.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its total row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("table_name"), "num_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: row count, 1-based position, name and SQL type."""
    columns = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    meta = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string")
    counts = row_counts(tables)
    return meta.join(F.broadcast(counts), "table_name").select(
        "table_name", "num_rows", "position", "column_name", "data_type"
    )


def rows_per_title(df: DataFrame, out_col: str, id_col: str = "anime_id") -> DataFrame:
    """Rows per non-null title id; aggregated map-side before the shuffle."""
    return df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias(out_col))


def orphan_titles(catalog: DataFrame, ratings: DataFrame, personal: DataFrame) -> DataFrame:
    """Title ids named by ratings or personal lists but missing from the catalog."""
    ids = catalog.select("anime_id")
    r = rows_per_title(ratings, "rating_rows").join(ids, "anime_id", "left_anti")
    p = rows_per_title(personal, "personal_rows").join(ids, "anime_id", "left_anti")
    return r.join(p, "anime_id", "full_outer").select(
        "anime_id",
        F.coalesce("rating_rows", F.lit(0)).cast("bigint").alias("rating_rows"),
        F.coalesce("personal_rows", F.lit(0)).cast("bigint").alias("personal_rows"),
    )


def unrated_titles(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog rows whose id no ratings row names, whatever its score."""
    named = ratings.select("anime_id").where(F.col("anime_id").isNotNull()).distinct()
    return catalog.join(named, "anime_id", "left_anti").select("anime_id", "name", "type")
