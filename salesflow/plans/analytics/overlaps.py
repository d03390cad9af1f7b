"""Promotions that ran into a national holiday period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import SUM_TYPE
from salesflow.plans.analytics.holidays import NATIONAL_HOLIDAY_DATES_SQL
from salesflow.plans.reference import dsum
from salesflow.reference_sql import SALES_UPSERT_BY_KEY_SQL

#: Days around a holiday that belong to its period.
AROUND = 3
#: Both kinds of periods are cut into bins of so many days to find those that meet.
BIN_DAYS = 64


def holiday_periods(holiday_dates: DataFrame) -> DataFrame:
    """Runs of consecutive days within AROUND days of a holiday: (period_start, period_end), a calendar-bounded table."""
    near = F.sequence(F.date_sub("date", AROUND), F.date_add("date", AROUND))
    days = holiday_dates.select(F.explode(near).alias("day")).distinct()
    # Within a run, the day minus its number in the calendar stays the same.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return days.withColumn("run", run).groupBy("run").agg(F.min("day").alias("period_start"), F.max("day").alias("period_end")).drop("run")


def promotion_days(sales: DataFrame) -> DataFrame:
    """Rows of ``sales`` with items on promotion, each with the first and last day of its promotion.

    Among a store's and family's rows in date order, a promotion is a run of rows with items on promotion;
    days without a row don't end it.  ``sales`` has one row per date, store and family.
    """
    series = Window.partitionBy("store_nbr", "family")
    promoted = F.coalesce(F.col("onpromotion") > 0, F.lit(False))
    ended = F.sum(F.when(promoted, 0).otherwise(1)).over(series.orderBy("date"))
    rows = sales.select("store_nbr", "family", "date", "sales", promoted.alias("promoted"), ended.alias("run")).where("promoted")
    run = Window.partitionBy("store_nbr", "family", "run")
    return rows.select("store_nbr", "family", "date", "sales", F.min("date").over(run).alias("promo_start"), F.max("date").over(run).alias("promo_end"))


def _bins(first: Column, last: Column) -> Column:
    number = lambda day: F.floor(F.unix_date(day) / BIN_DAYS)
    return F.explode(F.sequence(number(first), number(last)))


def promo_holiday_overlap(sales: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """One row per promotion and holiday period that share a day, with the days shared and the sales on them.

    Promotions and periods meet in bins of days, so only neighbours in time are compared; a pair that
    shares several bins counts in the first.
    """
    days, periods = promotion_days(sales), holiday_periods(holiday_dates)
    pair = ["store_nbr", "family", "promo_start", "period_start"]
    promos = days.select("store_nbr", "family", "promo_start", "promo_end").distinct()
    begin, end = F.greatest("promo_start", "period_start"), F.least("promo_end", "period_end")
    met = (
        promos.withColumn("bin", _bins(F.col("promo_start"), F.col("promo_end")))
        .join(F.broadcast(periods.withColumn("bin", _bins(F.col("period_start"), F.col("period_end")))), "bin")
        .where((begin <= end) & (F.col("bin") == F.floor(F.unix_date(begin) / BIN_DAYS)))
        .select(*pair, "promo_end", "period_end", (F.datediff(end, begin) + 1).cast("long").alias("overlap_days"))
    )
    period_days = periods.select("period_start", F.explode(F.sequence("period_start", "period_end")).alias("date"))
    sold = days.join(F.broadcast(period_days), "date").groupBy(*pair).agg(F.sum(F.col("sales").cast(SUM_TYPE)).cast("double").alias("sold"))
    return met.join(sold, pair, "left").select(
        "store_nbr", "family", "promo_start", "promo_end", "period_start", "period_end", "overlap_days",
        F.coalesce("sold", F.lit(0.0)).alias("overlap_sales"),
    )


PROMO_HOLIDAY_OVERLAP_SQL = f"""
WITH s AS ({SALES_UPSERT_BY_KEY_SQL}),
r AS (SELECT *, sum(CASE WHEN onpromotion > 0 THEN 0 ELSE 1 END) OVER (PARTITION BY store_nbr, family ORDER BY date) AS run FROM s),
p AS (SELECT store_nbr, family, run, min(date) AS promo_start, max(date) AS promo_end FROM r WHERE onpromotion > 0 GROUP BY ALL),
d AS (SELECT DISTINCT CAST(h.date + k.k AS DATE) AS day
      FROM ({NATIONAL_HOLIDAY_DATES_SQL}) h, (SELECT unnest(range(-{AROUND}, {AROUND} + 1))::INTEGER AS k) k),
h AS (SELECT min(day) AS period_start, max(day) AS period_end FROM
      (SELECT day, day - (row_number() OVER (ORDER BY day))::INTEGER AS g FROM d) GROUP BY g)
SELECT p.store_nbr, p.family, promo_start, promo_end, period_start, period_end,
       date_diff('day', greatest(promo_start, period_start), least(promo_end, period_end)) + 1 AS overlap_days,
       coalesce((SELECT {dsum("r.sales")} FROM r WHERE r.store_nbr = p.store_nbr AND r.family = p.family AND r.run = p.run
                 AND r.onpromotion > 0 AND r.date BETWEEN period_start AND period_end), 0) AS overlap_sales
FROM p JOIN h ON promo_start <= period_end AND period_start <= promo_end
"""
