"""Sales against an external daily indicator: the oil price.

Monthly results are one row per month, so the month-over-month windows below run over a series
bounded by the calendar (a few dozen rows), not over the sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import pct_change_expr, pearson
from salesflow.functions.measures import mean, total
from salesflow.plans.reference import dmean, dsum, over_wide

ANALYSIS_YEARS = (2015, 2016)


def _years(wide: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Rows dated in the given years, as a date range so the filter reaches the Parquet scan."""
    lo, hi = years
    return wide.where((F.col("date") >= F.lit(dt.date(lo, 1, 1))) & (F.col("date") < F.lit(dt.date(hi + 1, 1, 1))))


def monthly_sales_oil(wide: DataFrame) -> DataFrame:
    """year, month, total_sales and avg_oil_price over the month's fact rows, unrounded."""
    return (
        wide.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(total(wide, "sales").cast("double").alias("total_sales"), mean(wide, "dcoilwtico").alias("avg_oil_price"))
        .orderBy("year", "month")
    )


MONTHLY_SALES_OIL_SQL = over_wide(f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {dsum("sales")} AS total_sales, {dmean("dcoilwtico")} AS avg_oil_price
FROM wide GROUP BY 1, 2 ORDER BY 1, 2
""")


def oil_sales_correlation(monthly: DataFrame) -> DataFrame:
    """One row: Pearson correlation of monthly total_sales and avg_oil_price."""
    return monthly.agg(pearson("total_sales", "avg_oil_price").alias("correlation"))


_MONTHLY = f"""
m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             {dsum("sales")} AS total_sales, {dmean("dcoilwtico")} AS avg_oil_price
      FROM wide GROUP BY 1, 2)
"""

OIL_SALES_CORRELATION_SQL = over_wide(
    "SELECT CASE WHEN var_pop(total_sales) > 0 AND var_pop(avg_oil_price) > 0 "
    "THEN corr(total_sales, avg_oil_price) END AS correlation FROM m",
    ctes=_MONTHLY,
)


def monthly_changes(wide: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS) -> DataFrame:
    """Monthly totals for the given years with oil_change and sales_change as fractions.

    The year filter comes first, so the first month's changes are null.
    """
    w = Window.orderBy("year", "month")
    monthly = monthly_sales_oil(_years(wide, years))
    return monthly.select(
        "year", "month", "total_sales", "avg_oil_price",
        pct_change_expr(F.col("avg_oil_price"), F.lag("avg_oil_price").over(w)).alias("oil_change"),
        pct_change_expr(F.col("total_sales"), F.lag("total_sales").over(w)).alias("sales_change"),
    ).orderBy("year", "month")


_CHANGES = _MONTHLY + """,
c AS (SELECT year, month, total_sales, avg_oil_price,
             (avg_oil_price - lag(avg_oil_price) OVER w) / NULLIF(lag(avg_oil_price) OVER w, 0) AS oil_change,
             (total_sales - lag(total_sales) OVER w) / NULLIF(lag(total_sales) OVER w, 0) AS sales_change
      FROM m WHERE year BETWEEN 2015 AND 2016 WINDOW w AS (ORDER BY year, month))
"""

MONTHLY_CHANGES_SQL = over_wide("SELECT * FROM c ORDER BY year, month", ctes=_CHANGES)


def lagged_correlation(changes: DataFrame, lags: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """lag and the correlation of oil_change k rows earlier with sales_change, for each lag k."""
    w = Window.orderBy("year", "month")
    shifted = changes.select(
        "sales_change",
        F.array(*[F.struct(F.lit(k).alias("lag"), F.lag("oil_change", k).over(w).alias("oil")) for k in lags]).alias("_l"),
    )
    return (
        shifted.select("sales_change", F.explode("_l").alias("_p"))
        .groupBy(F.col("_p.lag").cast("int").alias("lag"))
        .agg(pearson("_p.oil", "sales_change").alias("correlation"))
        .orderBy("lag")
    )


LAGGED_CORRELATION_SQL = over_wide("""
SELECT k AS lag,
       CASE WHEN var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
             AND var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            THEN corr(y, x) END AS correlation
FROM (SELECT k, lag(oil_change, k) OVER (PARTITION BY k ORDER BY year, month) AS x, sales_change AS y
      FROM c, (SELECT unnest([1, 2, 3]) AS k))
GROUP BY k ORDER BY k
""", ctes=_CHANGES)


def city_monthly_oil(wide: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS) -> DataFrame:
    """city, year, month, total_sales and avg_oil_price for the given years."""
    return (
        _years(wide, years)
        .groupBy("city", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(total(wide, "sales").cast("double").alias("total_sales"), mean(wide, "dcoilwtico").alias("avg_oil_price"))
    )


_CITY_MONTHLY = f"""
cm AS (SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
              {dsum("sales")} AS total_sales, {dmean("dcoilwtico")} AS avg_oil_price
       FROM wide WHERE date >= DATE '2015-01-01' AND date < DATE '2017-01-01' GROUP BY 1, 2, 3)
"""

CITY_MONTHLY_OIL_SQL = over_wide("SELECT * FROM cm", ctes=_CITY_MONTHLY)


def city_oil_sensitivity(city_monthly: DataFrame) -> DataFrame:
    """city and the correlation of its monthly sales with the oil price, most negative first."""
    return (
        city_monthly.groupBy("city")
        .agg(pearson("total_sales", "avg_oil_price").alias("correlation"))
        .orderBy(F.col("correlation").asc_nulls_last(), F.col("city").asc_nulls_last())
    )


CITY_OIL_SENSITIVITY_SQL = over_wide("""
SELECT city, CASE WHEN var_pop(total_sales) > 0 AND var_pop(avg_oil_price) > 0
                  THEN corr(total_sales, avg_oil_price) END AS correlation
FROM cm GROUP BY city ORDER BY correlation NULLS LAST, city
""", ctes=_CITY_MONTHLY)
