"""Sorts, limits and ranked top-k.

Global top-k is ``orderBy().limit()``, which Spark plans as a per-partition top-k
followed by one small merge. Per-group top-k filters a ``row_number`` window; Spark
inserts a group limit before the shuffle, so each task forwards at most ``n`` rows
per group and a group holding a large share of the rows costs no single task more
than its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in the total order ``order_by``."""
    return df.orderBy(*order_by).limit(n)


def ranked_top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` with a gapless 1-based ``rank_col`` following ``order_by``."""
    top = top_n(df, order_by, n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(df: DataFrame, group_cols: list[str], order_by: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..``n`` within each group by ``order_by`` (ties must be broken by it)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_rows(df: DataFrame, column: str, n: int = 10, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` rows with the latest ``column``, ties broken by ``tiebreak`` ascending, NULLs first."""
    order = [F.col(column).desc()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return top_n(df, order, n)


def first_rows(df: DataFrame, order_by: tuple[str, ...], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order_by`` ascending."""
    return top_n(df, [F.col(c).asc() for c in order_by], n)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of ``df`` (fewer when it has fewer)."""
    return df.limit(n)
