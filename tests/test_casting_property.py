"""Score casting against an independent reference of the rule, on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratingsmith.functions.casting import parse_score

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def reference(text):
    """Trim white space, accept a plain decimal number, truncate toward zero."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not DECIMAL.fullmatch(t):
        return None
    value = float(t)
    if math.isinf(value) or not (-(2**31) - 1 < value < 2**31):
        return None
    return int(value)


# score-like text made up for the test: digits, signs, points, exponents,
# commas, letters and white space in any arrangement
pieces = st.sampled_from(list("0123456789") + ["+", "-", ".", "e", "E", ",", " ", "\t", "\n", "n/a", "ten", "?", "1e1", "8.5", "99999999999"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=400, max_size=400))
def test_cast_matches_reference(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "rating string")
    got = [r[0] for r in df.select(parse_score("rating")).collect()]
    assert got == [reference(t) for t in batch]
