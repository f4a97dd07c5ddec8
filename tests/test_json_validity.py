"""Strict JSON judgement of lookup bodies against Python's json module."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from ratingsmith.operators import lookups as lk
from ratingsmith.plans import inputs


def _reject_constant(name):
    raise ValueError(f"{name} is not standard JSON")


def python_valid(text):
    """Exactly one standard JSON object (json.loads alone would accept NaN)."""
    if text is None:
        return False
    try:
        return isinstance(json.loads(text, parse_constant=_reject_constant), dict)
    except ValueError:
        return False


def test_validity_matches_json_module(spark, sf01):
    bodies = [r[0] for r in inputs.lookups(spark, sf01).where(F.col("payload").isNotNull()).select("payload").collect()]
    rng = random.Random(7)
    # variants made up for the test: cut at random places, trailing text, single quotes, NaN
    cases = list(bodies)
    for body in bodies[:120]:
        cases.append(body[: rng.randrange(1, len(body))])
        cases.append(body + rng.choice([" x", "}", " {}", "\n", "  "]))
        cases.append(body.replace('"', "'", 2))
        cases.append(body.replace("null", "NaN", 1))
    rows = [(i, i, 200, text, None) for i, text in enumerate(cases)]
    df = spark.createDataFrame(rows, "fetch_id long, anime_id long, http_status int, payload string, error string")
    judged = lk.with_metadata(df).select("anime_id", (F.col("error").isNull()).alias("ok")).collect()
    got = {r["anime_id"]: r["ok"] for r in judged}
    mismatches = [(i, cases[i][-40:]) for i in range(len(cases)) if got[i] != python_valid(cases[i])]
    assert not mismatches, mismatches[:5]
