"""Top-k helpers with 1-based ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` by ``order`` with a 1-based rank.

    ``orderBy().limit()`` is a distributed top-k (each task keeps its best
    ``n``); the rank window then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_per_group(df: DataFrame, group: list[str], n: int, order: list[Column],
                     rank_col: str = "rank") -> DataFrame:
    """Top ``n`` per group.

    ``row_number`` filtered by ``<= n`` lets Spark insert a partial
    per-partition group limit before the shuffle, so a hot group ships at
    most ``n`` rows per map task instead of all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
