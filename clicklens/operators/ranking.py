"""Top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order``; ties are cut, not extended.

    ``row_number() <= n`` lets Spark plan a partial ``WindowGroupLimit`` before
    the shuffle, so a hot group ships at most ``n`` rows per map task instead
    of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of a global order, numbered 1..n.

    ``orderBy().limit()`` plans as a ``TakeOrderedAndProject``: every task
    keeps its own best ``n`` rows and only those reach the final merge. The
    numbering then runs over those ``n`` rows alone.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
