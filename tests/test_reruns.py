"""Jobs run again: changed inputs, other cluster sizes, repeated exports."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest

from ratingsmith import schemas
from ratingsmith.plans import prepare
from ratingsmith.sources import reports

FIT = """
import sys
from pyspark.sql import SparkSession
from ratingsmith.plans import recommend
spark = (SparkSession.builder.master(sys.argv[1]).config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
rows = recommend.fit_rating_factors(spark, sys.argv[2]).orderBy("side", "id").collect()
print("VECTORS", [(r.side, r.id, list(r.features)) for r in rows])
"""


def write_ratings(spark, folder, count):
    rows = [(1 + i % 17, 1 + i * 7 % 23, str(1 + i * 5 % 10)) for i in range(count)]
    spark.createDataFrame(rows, schemas.RAW_RATINGS).write.mode("overwrite").parquet(f"{folder}/anime_ratings.parquet")
    own = spark.createDataFrame([(99, 1, "9"), (99, 2, "x")], schemas.RAW_RATINGS)
    own.write.mode("overwrite").parquet(f"{folder}/own_ratings.parquet")


def test_dropped_rows_are_kept_apart_with_their_reason(spark, tmp_path):
    rows = [(1, 2, "5"), (None, 2, "5"), (1, None, "5"), (1, 2, "?"), (1, 3, None)]
    merged = spark.createDataFrame(rows, "user_id int, item_id int, rating string")
    path = prepare.write_validated(merged.selectExpr("user_id", "item_id", "try_cast(rating as int) as rating"), str(tmp_path / "v"))
    got = sorted((r.outcome, r.user_id, r.item_id) for r in spark.read.parquet(path).where("outcome = 'rating'").collect())
    assert got == [("rating", 1, 2), ("rating", 1, 3)]
    assert {r.outcome for r in spark.read.parquet(path).collect()} == {"kept", "user_id", "anime_id", "rating"}


def test_a_second_export_replaces_the_first_for_plain_readers(spark, tmp_path):
    lists = spark.createDataFrame(
        [(1, "TV", 1, 10, 'A "b", c', None, 8.25), (1, "TV", 2, 11, "D", "E", 7.0)],
        "user_id int, type string, rank int, item_id int, name string, english_name string, rating double",
    )
    for _ in range(2):
        reports.write_lists_csv(lists, str(tmp_path / "csv"))
        folder = reports.write_text_reports(reports.report_lines(lists), str(tmp_path / "text"))
    plain = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "csv"))
    assert sorted(r.anime_id for r in plain.collect()) == ["10", "11"]
    assert spark.read.text(str(tmp_path / "text")).count() == 3
    target = f"{folder}/user_id=1/type=TV"
    (name,) = [x for x in os.listdir(target) if x.startswith("part-")]
    with open(os.path.join(target, name), "rb") as file:
        lines = file.read()
    assert lines.startswith(b"anime_id | name | english_name | rating\n10 | ") and lines.endswith(b"\n") and b"\r" not in lines
