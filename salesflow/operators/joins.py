"""Joins of the sales fact to its lookups, holiday flags and holiday windows.

A lookup that can grow with the business (the store list) is broadcast only after its row count
is checked against a limit; a larger one is joined with a shuffle instead, so a dimension that
grows with the data never overwhelms the executors' memory.  Lookups keyed by calendar day (a
daily price series, an event calendar, holiday dates and their +/- k day windows) hold at most
a few rows per day of a fixed span; that bound is their size check, and they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, sent whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, else leave it to a shuffle join.

    Counting a written lookup reads only file footers, so the check is cheap.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_lookup(fact: DataFrame, lookup: DataFrame, on: list[str], how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left (or other) equi-join of a fact to a lookup whose broadcast is size-checked."""
    return fact.join(checked_broadcast(lookup, max_rows), on=on, how=how)


def join_daily_lookup(fact: DataFrame, lookup: DataFrame, key: str, date_col: str = "date", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join of a fact to a lookup with figures per day and ``key``, such as each store's traffic.

    Past the broadcast limit both sides are shuffled by month and key, and the day is compared within the month.
    So the facts that later totals add up stay together, and those totals shuffle few partial sums.  Only the
    lookup is held in memory, a part at a time; the facts are not sorted.
    """
    if lookup.count() <= max_rows:
        return fact.join(F.broadcast(lookup), [date_col, key], "left")
    day, place = f"_lookup_{date_col}", f"_lookup_{key}"
    figures = lookup.withColumnsRenamed({date_col: day, key: place}).hint("shuffle_hash")
    same_month = F.trunc(date_col, "month") == F.trunc(day, "month")
    return fact.join(figures, same_month & (F.col(key) == F.col(place)) & (F.datediff(date_col, day) == 0), "left").drop(day, place)


def join_calendar_lookup(fact: DataFrame, lookup: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a lookup keyed by calendar day and bounded by its calendar (at most one row per day of
    a fixed span per key value, such as a daily price series or an event calendar).

    Its size does not grow with the fact, so it is broadcast without a counting job.
    """
    return fact.join(F.broadcast(lookup), on=on, how=how)


def event_dates(events: DataFrame, predicate, date_col: str = "date") -> DataFrame:
    """Distinct non-null dates of the events that satisfy ``predicate``."""
    return events.where(predicate & F.col(date_col).isNotNull()).select(date_col).distinct()


def flag_event_dates(df: DataFrame, dates: DataFrame, flag: str = "is_holiday", date_col: str = "date") -> DataFrame:
    """Add a boolean column: does the row's date appear in ``dates``.  Never null."""
    marks = dates.select(F.col(date_col), F.lit(True).alias(flag))
    joined = join_calendar_lookup(df, marks, [date_col], "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(*df.columns, flag)


def event_window_join(
    df: DataFrame,
    dates: DataFrame,
    days: int = 3,
    date_col: str = "date",
    event_col: str = "holiday_date",
    offset_col: str = "day_offset",
) -> DataFrame:
    """Pair each row with every event date within ``days`` days, with the signed offset.

    A band join written as an equi-join: each event date is expanded to its 2 * days + 1
    neighbouring days (a table bounded by the calendar), and the fact joins on the day.  A row
    near two events appears once per event; rows far from every event drop out.
    """
    window = dates.select(
        F.col(date_col).alias(event_col),
        F.explode(F.sequence(F.lit(-days), F.lit(days))).alias(offset_col),
    ).select(
        F.date_add(F.col(event_col), F.col(offset_col)).alias(date_col),
        F.col(event_col),
        F.col(offset_col).cast("int").alias(offset_col),
    )
    return join_calendar_lookup(df, window, [date_col], "inner")
