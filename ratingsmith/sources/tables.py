"""Readers for the four input tables, stored as Parquet in one folder.

Every reader declares its schema, so Parquet column pruning and filter
pushdown reach the scan and no inference job runs.  ``data_dir`` is any path
Spark can read (local, HDFS, object store); a table is either a single
``<name>.parquet`` file or a folder of part files with that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith import schemas

CATALOG = "anime"
RATINGS = "anime_ratings"
PERSONAL = "own_ratings"
LOOKUPS = "api_payloads"

INPUT_SCHEMAS = {
    CATALOG: schemas.CATALOG,
    RATINGS: schemas.RAW_RATINGS,
    PERSONAL: schemas.RAW_RATINGS,
    LOOKUPS: schemas.LOOKUPS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS)


def read_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PERSONAL)


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUPS)


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple[int, int | None]:
    """Number of a table's files and a hash of their paths, sizes and change times.

    Lists the files without reading them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    mark = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.bit_xor(mark)).first())
