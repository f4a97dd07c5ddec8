"""Text rendering of values for reports and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the text reports: space, pipe, space.
REPORT_SEPARATOR = " | "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c) -> Column:
    """A double in shortest decimal form: 9.3, not 9.30; 10.0 stays '10.0'."""
    return _col(c).cast("double").cast("string")


def report_line(cols, sep: str = REPORT_SEPARATOR) -> Column:
    """Fields joined by ``sep`` with no quoting; a null field is empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def score_label(c) -> Column:
    """First four characters of a score's shortest decimal text (10.03 -> '10.0')."""
    return F.substring(decimal_text(c), 1, 4)


def round_score(c, digits: int = 2) -> Column:
    """Export rounding of a model score: halves away from zero, never clipped.

    The score is widened to double first, so a float 9.38 does not print as
    9.380000114440918.
    """
    return F.round(_col(c).cast("double"), digits)


def lookup_url(base: str, item_id) -> Column:
    """The service's title endpoint followed by the id in decimal, no padding."""
    return F.concat(F.lit(base), _col(item_id).cast("bigint").cast("string"))
