"""Sales as they were known on any day: every delivered version with the time from and until which it held.

A sale has two times, the day it was made and the moment its record arrived.  Later files restate sales,
so a report made today differs from the same report made a month ago.  The history keeps both: a
version holds from its arrival until one with a higher id arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.plans.upsert import KEY, complete_sales
from salesflow.schemas import DAILY_SALES
from salesflow.sources.exports import export_table
from salesflow.streaming.ingest import SALES_COLUMNS


def sales_history(lines: DataFrame) -> DataFrame:
    """Every version of a sale that was known at some moment, with ``known_from`` and ``known_until``.

    ``lines`` are CSV exports (see :mod:`salesflow.sources.exports`).  Records of one date, store and family are
    versions of one sale; of those that have arrived, the one with the highest id is known (equal ids: the
    latest to arrive, then the later line).  ``known_until`` is null for the version known now.
    A record delivered again changes nothing.
    """
    delivered = complete_sales(export_table(lines, DAILY_SALES, ["arrived_at", "line_id"]), ["arrived_at", "line_id"])
    versions = delivered.groupBy(*SALES_COLUMNS).agg(F.min(F.struct("arrived_at", "line_id")).alias("arrival"))
    ranked = versions.select(
        *SALES_COLUMNS, F.col("arrival.arrived_at").alias("known_from"), F.struct("id", "arrival.arrived_at", "arrival.line_id").alias("rank")
    )
    # All versions that arrived at a moment count from that moment on, hence a range and not rows.
    so_far = Window.partitionBy(*KEY).orderBy("known_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = ranked.withColumn("best", F.max("rank").over(so_far)).where(F.col("rank") == F.col("best"))
    following = F.lead("known_from").over(Window.partitionBy(*KEY).orderBy("known_from"))
    return known.withColumn("known_until", following).select(*SALES_COLUMNS, "known_from", "known_until")


def sales_known_at(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The sales as a report at ``moment`` saw them, one row per date, store and family."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))).select(*SALES_COLUMNS)
