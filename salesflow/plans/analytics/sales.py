"""Sales mix, store rankings, regional averages and the calendar trend.

All take the finished wide table (one row per sale) and group it; means are per fact row.  The
published ones also take a rollup of it (:mod:`salesflow.functions.measures`).
Totals are exact decimal sums, so they do not change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import exact_mean, exact_sum, round_half_away, safe_div
from salesflow.functions.measures import mean, total
from salesflow.operators.ranking import extremes
from salesflow.plans.reference import dmean, dsum, over_wide, round2


def family_sales_share(wide: DataFrame) -> DataFrame:
    """family, total_sales and share_pct of all sales (2 dp), largest first.

    The grand total is a window over the per-family result, one row per family, so the single
    partition it uses holds the family list, not the sales.
    """
    per_family = wide.groupBy("family").agg(total(wide, "sales").alias("_total"))
    grand = F.sum("_total").over(Window.partitionBy())
    return per_family.select(
        "family",
        F.col("_total").cast("double").alias("total_sales"),
        round_half_away(safe_div(F.col("_total").cast("double"), grand.cast("double")) * F.lit(100.0)).alias("share_pct"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("family").asc_nulls_last())


FAMILY_SALES_SHARE_SQL = over_wide(f"""
SELECT family, total_sales,
       {round2("total_sales / NULLIF(CAST(SUM(t) OVER () AS DOUBLE), 0) * 100")} AS share_pct
FROM (SELECT family, SUM(CAST(sales AS DECIMAL(38,12))) AS t, CAST(SUM(CAST(sales AS DECIMAL(38,12))) AS DOUBLE) AS total_sales
      FROM wide GROUP BY family)
ORDER BY total_sales DESC, family
""")


def store_sales_ranking(wide: DataFrame) -> DataFrame:
    """Every store_nbr with its total_sales, highest first, ties by store number."""
    return (
        wide.groupBy("store_nbr")
        .agg(total(wide, "sales").cast("double").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("store_nbr").asc_nulls_last())
    )


STORE_SALES_RANKING_SQL = over_wide(f"""
SELECT store_nbr, {dsum("sales")} AS total_sales FROM wide GROUP BY store_nbr
ORDER BY total_sales DESC NULLS LAST, store_nbr
""")


def store_sales_extremes(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest and the k with the lowest total sales, with a side label."""
    return extremes(ranking, "total_sales", "store_nbr", k)


STORE_SALES_EXTREMES_SQL = over_wide("""
SELECT * FROM (SELECT 'top' AS side, store_nbr, total_sales FROM r ORDER BY total_sales DESC NULLS LAST, store_nbr NULLS LAST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'bottom' AS side, store_nbr, total_sales FROM r ORDER BY total_sales ASC NULLS LAST, store_nbr NULLS LAST LIMIT 10)
""", ctes=f"r AS (SELECT store_nbr, {dsum('sales')} AS total_sales FROM wide GROUP BY store_nbr)")


def city_state_avg_sales(wide: DataFrame) -> DataFrame:
    """state, city and avg_sales per fact row (2 dp), highest first; unknown stores form one group."""
    return (
        wide.groupBy("state", "city")
        .agg(round_half_away(mean(wide, "sales")).alias("avg_sales"))
        .orderBy(F.col("avg_sales").desc_nulls_last(), F.col("state").asc_nulls_last(), F.col("city").asc_nulls_last())
    )


CITY_STATE_AVG_SALES_SQL = over_wide(f"""
SELECT state, city, {round2(dmean("sales"))} AS avg_sales FROM wide GROUP BY state, city
ORDER BY avg_sales DESC NULLS LAST, state, city
""")


def monthly_sales(wide: DataFrame) -> DataFrame:
    """year, month and total_sales per calendar month that has sales, in time order."""
    return (
        wide.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(total(wide, "sales").cast("double").alias("total_sales"))
        .orderBy("year", "month")
    )


MONTHLY_SALES_SQL = over_wide(f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, {dsum("sales")} AS total_sales
FROM wide GROUP BY 1, 2 ORDER BY 1, 2
""")


def annual_sales(wide: DataFrame) -> DataFrame:
    """year and total_sales, in time order."""
    return wide.groupBy(F.year("date").alias("year")).agg(total(wide, "sales").cast("double").alias("total_sales")).orderBy("year")


ANNUAL_SALES_SQL = over_wide(f"""
SELECT CAST(year(date) AS INTEGER) AS year, {dsum("sales")} AS total_sales FROM wide GROUP BY 1 ORDER BY 1
""")


def daily_family_totals(wide: DataFrame) -> DataFrame:
    """date, family, total_sales and n_rows per day and product family."""
    return wide.groupBy("date", "family").agg(
        exact_sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("n_rows")
    )


DAILY_FAMILY_TOTALS_SQL = over_wide(f"""
SELECT date, family, {dsum("sales")} AS total_sales, COUNT(*) AS n_rows FROM wide GROUP BY date, family
""")


def weekday_family_profile(wide: DataFrame) -> DataFrame:
    """family, weekday (1 = Monday to 7 = Sunday), avg_sales per fact row (2 dp) and n_rows.

    Weekly seasonality per product family, to read beside the holiday effects: a holiday that
    falls on a weekend is otherwise hard to tell from an ordinary weekend.
    """
    weekday = ((F.dayofweek("date") + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    return (
        wide.groupBy("family", weekday.alias("weekday"))
        .agg(round_half_away(exact_mean("sales")).alias("avg_sales"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("family").asc_nulls_last(), "weekday")
    )


WEEKDAY_FAMILY_PROFILE_SQL = over_wide(f"""
SELECT family, CAST(isodow(date) AS INTEGER) AS weekday, {round2(dmean("sales"))} AS avg_sales, COUNT(*) AS n_rows
FROM wide GROUP BY 1, 2 ORDER BY 1, 2
""")
