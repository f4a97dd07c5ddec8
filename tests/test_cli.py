"""Command-line runner: lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from ratingsmith import __main__ as cli
from ratingsmith.plans import analysis


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "best_items" in names and "stream_item_stats" in names and len(names) == len(cli.JOBS)


def test_run_writes_the_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "best")
    cli.run(spark, "best_items", sf001, out)
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in analysis.best_items(spark, sf001).collect())
