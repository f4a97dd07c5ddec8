"""Exported recommendation lists: CSV and pipe-separated text reports.

Both sinks partition the output by ``user_id`` and ``type`` and shuffle each
(user, type) list to one task, sorted by rank, so every list is one file
whose rows are in rank order.  Each export is written as the next numbered
version under the target folder; earlier ones are hidden from readers, not
deleted, and a rerun writes identical files.

CSV fields holding commas, quotes or line breaks are quoted and quotes are
doubled, so any CSV reader that follows RFC 4180 reads names back intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.functions.text import REPORT_SEPARATOR, decimal_text, report_line
from ratingsmith.sources import versioned

EXPORT_COLUMNS = ["anime_id", "name", "english_name", "rating"]
PARTITIONS = ["user_id", "type"]


def _one_file_per_list(df: DataFrame, order_col: str) -> DataFrame:
    # A fixed number of tasks: lists are short but many, and Spark would leave them
    # all to one task by their size, which then writes file after file.
    tasks = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *PARTITIONS).sortWithinPartitions(*PARTITIONS, order_col)


def _writer(df: DataFrame):
    return df.write.mode("errorifexists").partitionBy(*PARTITIONS)


def write_lists_csv(lists: DataFrame, path: str) -> str:
    """One CSV with header per (user, type): anime_id,name,english_name,rating.

    Returns the folder of the version written.
    """
    rows = lists.select(
        *PARTITIONS,
        "rank",
        F.col("item_id").alias("anime_id"),
        "name",
        "english_name",
        decimal_text("rating").alias("rating"),
    )
    out = _one_file_per_list(rows, "rank").drop("rank")

    def write(target: str) -> None:
        (
            _writer(out)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("lineSep", "\n")
            .csv(target)
        )

    return versioned.replace_with(lists.sparkSession, path, write)


def report_lines(lists: DataFrame) -> DataFrame:
    """Text report lines per (user, type): header (line 0) then one per rank."""
    keys = lists.select(*PARTITIONS).distinct()
    header = keys.select(
        *PARTITIONS,
        F.lit(0).alias("line_no"),
        F.lit(REPORT_SEPARATOR.join(EXPORT_COLUMNS)).alias("line"),
    )
    body = lists.select(
        *PARTITIONS,
        F.col("rank").cast("int").alias("line_no"),
        report_line(["item_id", "name", "english_name", decimal_text("rating")]).alias("line"),
    )
    return header.unionByName(body)


def write_text_reports(lines: DataFrame, path: str) -> str:
    """UTF-8 text files, one per (user, type), LF line ends, final newline."""
    out = _one_file_per_list(lines, "line_no").select(*PARTITIONS, "line")
    return versioned.replace_with(
        lines.sparkSession, path, lambda target: _writer(out).option("lineSep", "\n").text(target)
    )


def read_lists_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every exported CSV of the newest export under ``path``, headers skipped.

    Rows with fewer than four fields or an empty fourth field are dropped;
    user_id and type come from the folders the files were written to.
    """
    path = versioned.current_path(spark, path) or path
    schema = "anime_id int, name string, english_name string, rating string, user_id int, type string"
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return raw.where(F.col("rating").isNotNull() & (F.col("rating") != "")).select(
        "user_id",
        "type",
        "anime_id",
        "name",
        "english_name",
        F.col("rating").try_cast("double").alias("predicted_rating"),
    )
