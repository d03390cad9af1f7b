"""Daily series repair and month-over-month measures.

A series is ordered by its date column and optionally split by ``keys`` (one series per key);
windows are partitioned by those keys, so many series run in parallel.  A single series is one
row per calendar day or month, bounded by its time span rather than by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _window(keys: list[str], *order):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order)


def densify_calendar(df: DataFrame, date_col: str = "date", keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per calendar day from each series' first to last date; new days hold nulls.

    Rows whose date is null are left out; a day with several rows keeps them all.
    """
    keys = list(keys)
    dated = df.where(F.col(date_col).isNotNull())
    bounds = dated.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date_col))
    return days.join(dated, on=[*keys, date_col], how="left").select(*df.columns)


def interpolate_linear(
    df: DataFrame, value: str, date_col: str = "date", keys: tuple[str, ...] = ()
) -> DataFrame:
    """Fill each null that has known values on both sides on the straight line between them.

    The position is the day number, so gaps of any length interpolate by elapsed days.  Nulls
    before the first or after the last known value stay null; known values are unchanged.
    The next known value comes from a running window over the reversed order, which stays linear
    in the series length (a frame reaching to the end would be quadratic).
    """
    keys = list(keys)
    x = F.unix_date(F.col(date_col)).cast("double")
    known = F.when(F.col(value).isNotNull(), F.struct(x.alias("x"), F.col(value).alias("y")))
    asc = _window(keys, F.col(date_col).asc(), F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc = _window(keys, F.col(date_col).desc(), F.col(value).desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev = F.last(known, ignorenulls=True).over(asc)
    nxt = F.last(known, ignorenulls=True).over(desc)
    tmp = df.withColumn("_prev", prev).withColumn("_next", nxt)
    y0, x0 = F.col("_prev.y"), F.col("_prev.x")
    y1, x1 = F.col("_next.y"), F.col("_next.x")
    line = y0 + (y1 - y0) * (x - x0) / (x1 - x0)
    filled = F.when(
        F.col(value).isNull() & F.col("_prev").isNotNull() & F.col("_next").isNotNull(), line
    ).otherwise(F.col(value))
    return tmp.withColumn(value, filled).select(*df.columns)


def forward_fill(df: DataFrame, value: str, date_col: str = "date", keys: tuple[str, ...] = ()) -> DataFrame:
    """Carry the last known value forward over later nulls."""
    w = _window(list(keys), F.col(date_col).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.coalesce(F.col(value), F.last(value, ignorenulls=True).over(w)))


def backward_fill(df: DataFrame, value: str, date_col: str = "date", keys: tuple[str, ...] = ()) -> DataFrame:
    """Carry the next known value backward over earlier nulls."""
    w = _window(list(keys), F.col(date_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(value, F.coalesce(F.col(value), F.last(value, ignorenulls=True).over(w)))


def repair_daily_series(
    df: DataFrame, value: str, date_col: str = "date", keys: tuple[str, ...] = ()
) -> DataFrame:
    """Calendar filled, interior gaps interpolated, leading and trailing gaps from the ends.

    Exact repeat rows count once.  No null remains unless a series has no known value at all.
    """
    series = df.select(*keys, date_col, value).dropDuplicates()
    series = densify_calendar(series, date_col, keys)
    series = interpolate_linear(series, value, date_col, keys)
    series = backward_fill(series, value, date_col, keys)
    return forward_fill(series, value, date_col, keys)
