"""Reusable SQL fragments for the reference SQL of each report.

The reference SQL states what a report returns in plain SQL over the input
tables (anime, anime_ratings, own_ratings, api_payloads) and is used by the
tests to check the Spark jobs.  It is written for DuckDB.
"""

from __future__ import annotations


def int32(expr: str) -> str:
    """A 64-bit id as a 32-bit int, null when out of range."""
    return f"CASE WHEN {expr} BETWEEN -2147483648 AND 2147483647 THEN CAST({expr} AS INTEGER) END"


def score_int(expr: str) -> str:
    """Score text: trimmed decimal number truncated toward zero, else null."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"AND {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END"
    )


CAST_RATINGS = f"""
SELECT {int32('user_id')} AS user_id, {int32('anime_id')} AS item_id, {score_int('rating')} AS rating
FROM anime_ratings
"""

CAST_PERSONAL = f"""
SELECT {int32('user_id')} AS user_id, {int32('anime_id')} AS item_id, {score_int('rating')} AS rating
FROM own_ratings
"""

MERGED = f"""
SELECT * FROM ({CAST_RATINGS}) UNION ALL SELECT * FROM ({CAST_PERSONAL})
"""

CATALOG = f"""
SELECT {int32('anime_id')} AS item_id, name, english_name, genres, studios, type,
       episodes, aired, source, members
FROM anime
"""

ITEM_STATS = f"""
SELECT item_id, COUNT(rating) AS num_ratings, AVG(rating) AS avg_rating
FROM ({CAST_RATINGS}) r WHERE item_id IS NOT NULL GROUP BY item_id
"""

ITEM_STATS_WITH_CATALOG = f"""
SELECT s.item_id, s.num_ratings, s.avg_rating, c.name, c.english_name, c.type, c.genres, c.studios
FROM ({ITEM_STATS}) s JOIN ({CATALOG}) c ON s.item_id = c.item_id
"""


def split_tags(expr: str) -> str:
    """Split at exact ', ' keeping empty pieces; DuckDB string_split does that."""
    return f"string_split({expr}, ', ')"


def tag_stats(list_col: str, tag_col: str) -> str:
    return f"""
SELECT {tag_col}, AVG(avg_rating) AS mean_rating, COUNT(*) AS num_items
FROM (SELECT avg_rating, unnest({split_tags(list_col)}) AS {tag_col}
      FROM ({ITEM_STATS_WITH_CATALOG}) WHERE {list_col} IS NOT NULL)
GROUP BY {tag_col}
"""
