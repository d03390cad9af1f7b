"""Sorted results and top/bottom lists.

``orderBy(...).limit(k)`` plans as a take-ordered operator: each partition keeps its own k best
rows and only those meet in the final task, so a top-k never sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, value: str, k: int, tie: str | None = None, descending: bool = True) -> DataFrame:
    """The first k rows by ``value`` (nulls last), ties broken by ``tie`` ascending."""
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()]
    if tie:
        order.append(F.col(tie).asc_nulls_last())
    return df.orderBy(*order).limit(k)


def extremes(df: DataFrame, value: str, key: str, k: int = 10) -> DataFrame:
    """The k highest rows (side 'top') and the k lowest (side 'bottom'), ties to the smaller key.

    With fewer than k rows each side holds all of them, so a row can be on both sides.
    """
    top = top_k(df, value, k, key, descending=True).select(F.lit("top").alias("side"), key, value)
    bottom = top_k(df, value, k, key, descending=False).select(F.lit("bottom").alias("side"), key, value)
    return top.unionByName(bottom)
