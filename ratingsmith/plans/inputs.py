"""Typed views of the inputs in one data folder, shared by every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import prepare
from ratingsmith.sources import tables


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """normalize_catalog over the stored catalog."""
    return prepare.normalize_catalog(tables.read_catalog(spark, data_dir))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared ratings file, cast to int user, item and score."""
    return prepare.cast_ratings(tables.read_ratings(spark, data_dir))


def personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal rating lists, cast the same way."""
    return prepare.cast_ratings(tables.read_personal(spark, data_dir))


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared ratings followed by the personal lists, every row kept."""
    return prepare.merge_ratings(ratings(spark, data_dir), personal(spark, data_dir))


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_lookups(spark, data_dir)
