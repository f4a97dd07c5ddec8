"""Casting raw ids and score text to the integer types the jobs use.

Scores arrive as text written by people: '8', ' 8', '8.0', '8.5', '1e1',
'8,5', 'n/a', '' and nulls all occur.  The rule is: strip surrounding white
space, accept a plain decimal number (optional sign, decimals, exponent),
truncate toward zero, and give null for anything else or for values outside
the 32-bit range.  No range rule applies, so 0, 11 and -1 stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# White space stripped from both ends of score text, line breaks included.
WHITE_SPACE = " \t\n\r\x0b\x0c"

# The only characters a plain decimal number (sign, digits, point, exponent)
# can hold.  Text made of these alone is then parsed as a double; the parser
# rejects malformed arrangements such as '1e' or '+-1'.  This keeps the hot
# path free of regular expressions.
NUMBER_CHARS = "0123456789+-.eE"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int32(c) -> Column:
    """A 64-bit id as a 32-bit int; null when null or beyond that range."""
    c = _col(c)
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))


def strip_space(c) -> Column:
    """Remove leading and trailing white space, line breaks included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def score_value(c) -> Column:
    """The numeric value of score text as a double, or null when not a number."""
    text = strip_space(c)
    plain = F.translate(text, NUMBER_CHARS, "") == ""
    return F.when(plain, text.try_cast("double"))


def parse_score(c) -> Column:
    """Score text to int: decimal value truncated toward zero, else null.

    Values beyond the int range become null through ``try_cast``.
    """
    return score_value(c).try_cast("int")
