"""Sums, means and counts over sales rows, or over a rollup of them.

A rollup holds, for each group of rows, the exact sum and the number of known values of every
measure and the number of rows.  An analysis that takes its figures from here gives the same result
over the wide table and over any rollup that keeps the columns it groups by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.expressions import SUM_TYPE

MEASURES = ("sales", "dcoilwtico", "transactions")
ROWS = "rolled_rows"


def rollup(wide: DataFrame, keys: list[str | Column], measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per combination of ``keys`` with the sums and counts that the functions below read."""
    sums = [total(wide, m).alias(f"{m}_sum") for m in measures]
    counts = [known(wide, m).alias(f"{m}_known") for m in measures]
    return wide.groupBy(*keys).agg(*sums, *counts, n_rows(wide).alias(ROWS))


def total(df: DataFrame, measure: str, where: Column | None = None) -> Column:
    """Exact decimal sum of a measure; null if no value is known."""
    value = F.col(f"{measure}_sum") if ROWS in df.columns else F.col(measure).cast(SUM_TYPE)
    return F.sum(_only(value, where))


def known(df: DataFrame, measure: str, where: Column | None = None) -> Column:
    """Number of rows in which a measure is not null."""
    if ROWS in df.columns:
        return F.coalesce(F.sum(_only(F.col(f"{measure}_known"), where)), F.lit(0))
    return F.count(_only(F.col(measure), where))


def n_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Number of sales rows."""
    if ROWS in df.columns:
        return F.coalesce(F.sum(_only(F.col(ROWS), where)), F.lit(0))
    return F.count(_only(F.lit(1), where))


def mean(df: DataFrame, measure: str, where: Column | None = None) -> Column:
    """Exact sum over the number of known values; null if there is none."""
    return F.try_divide(total(df, measure, where).cast("double"), known(df, measure, where).cast("double"))


def _only(value: Column, where: Column | None) -> Column:
    return value if where is None else F.when(where, value)
