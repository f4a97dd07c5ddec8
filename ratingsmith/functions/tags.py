"""Multi-valued tag lists (genres, studios) stored as one text column.

Lists are split only at an exact comma followed by one space.  Pieces are
kept as written: no trimming, no de-duplication, case-sensitive.  So
'Action,Comedy' is one tag, a trailing ', ' yields a final empty tag, an
empty text yields one empty tag, and a null list yields no row at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG_SEPARATOR = ", "


def split_tags(c, sep: str = TAG_SEPARATOR) -> Column:
    """Text list to array of tags; trailing empty pieces are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, _literal_regex(sep), -1)


def explode_tags(df: DataFrame, list_col: str, tag_col: str, position_col: str | None = None) -> DataFrame:
    """One row per tag of ``list_col``; null lists give no row.

    With ``position_col`` the 1-based place of the tag in its list is kept.
    """
    if position_col is None:
        return df.withColumn(tag_col, F.explode(split_tags(list_col)))
    others = [c for c in df.columns]
    return df.select(*others, F.posexplode(split_tags(list_col)).alias("_pos", tag_col)).withColumn(
        position_col, (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def _literal_regex(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
