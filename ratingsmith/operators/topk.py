"""Top-k selections with explicit, deterministic tie-breaks.

A global top-k (``orderBy(...).limit(k)``) plans as ``TakeOrderedAndProject``:
each partition keeps its own k best rows and only those reach the final
merge.  The rank column is then numbered over at most k rows.

A per-group top-k uses ``row_number`` over a window with a ``<= k`` filter,
which Spark plans with a ``WindowGroupLimit`` before the shuffle, so at most
k rows per group and partition travel.

Means are ranked on their value rounded to six decimals so that the order of
floating-point summation cannot flip a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEAN_DIGITS = 6


def rounded_mean(col: str) -> Column:
    return F.round(F.col(col), MEAN_DIGITS)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under ``order`` (which must be total), ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group under ``order``, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def sample_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of an input under a stated order, for inspection.

    The order makes the sample repeatable; the limit is the point of it.
    """
    return df.orderBy(*order_by).limit(n)
