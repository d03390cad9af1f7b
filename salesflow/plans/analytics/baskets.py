"""Store traffic: sales against ticket counts, and the average ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.expressions import decimal_sum, pearson, round_half_away, safe_div
from salesflow.functions.measures import total
from salesflow.operators.ranking import extremes
from salesflow.plans.reference import dsum, over_wide, round2


def store_sales_transactions(wide: DataFrame) -> DataFrame:
    """store_nbr, total_sales and total_transactions summed over the wide rows.

    A store-day's ticket count is added once per family row of that day, as the wide table
    repeats it; :func:`store_avg_ticket_once` counts each store-day once instead.
    """
    return wide.groupBy("store_nbr").agg(
        total(wide, "sales").cast("double").alias("total_sales"),
        total(wide, "transactions").cast("double").alias("total_transactions"),
    )


_TOTALS = f"""
t AS (SELECT store_nbr, {dsum("sales")} AS total_sales, {dsum("transactions")} AS total_transactions
      FROM wide GROUP BY store_nbr)
"""

STORE_SALES_TRANSACTIONS_SQL = over_wide("SELECT * FROM t", ctes=_TOTALS)


def sales_transactions_correlation(totals: DataFrame) -> DataFrame:
    """One row: correlation across stores of total_sales and total_transactions."""
    return totals.agg(pearson("total_sales", "total_transactions").alias("correlation"))


SALES_TRANSACTIONS_CORRELATION_SQL = over_wide(
    "SELECT CASE WHEN var_pop(total_sales) > 0 AND var_pop(total_transactions) > 0 "
    "THEN corr(total_sales, total_transactions) END AS correlation FROM t",
    ctes=_TOTALS,
)


def store_avg_ticket(totals: DataFrame) -> DataFrame:
    """Stores with transactions: their totals and avg_ticket (2 dp), highest first."""
    return (
        totals.where(F.col("total_transactions") > 0)
        .withColumn("avg_ticket", round_half_away(safe_div("total_sales", "total_transactions")))
        .orderBy(F.col("avg_ticket").desc_nulls_last(), F.col("store_nbr").asc_nulls_last())
    )


_TICKET = _TOTALS + f""",
a AS (SELECT *, {round2("total_sales / total_transactions")} AS avg_ticket FROM t WHERE total_transactions > 0)
"""

STORE_AVG_TICKET_SQL = over_wide("SELECT * FROM a ORDER BY avg_ticket DESC, store_nbr", ctes=_TICKET)


def store_ticket_extremes(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest and the k with the lowest average ticket."""
    return extremes(tickets, "avg_ticket", "store_nbr", k)


STORE_TICKET_EXTREMES_SQL = over_wide("""
SELECT * FROM (SELECT 'top' AS side, store_nbr, avg_ticket FROM a ORDER BY avg_ticket DESC NULLS LAST, store_nbr NULLS LAST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'bottom' AS side, store_nbr, avg_ticket FROM a ORDER BY avg_ticket ASC NULLS LAST, store_nbr NULLS LAST LIMIT 10)
""", ctes=_TICKET)


def store_avg_ticket_once(wide: DataFrame) -> DataFrame:
    """Average ticket with each store-day's count taken once.

    Rows are first reduced to one per (store, date, count), summing their sales, so the second
    aggregate adds each distinct store-day count once; both steps combine map-side.
    """
    per_day = wide.groupBy("store_nbr", "date", "transactions").agg(decimal_sum("sales").alias("_s"))
    totals = per_day.groupBy("store_nbr").agg(
        F.sum("_s").cast("double").alias("total_sales"),
        decimal_sum("transactions").cast("double").alias("total_transactions"),
    )
    return store_avg_ticket(totals)


STORE_AVG_TICKET_ONCE_SQL = over_wide(f"""
SELECT store_nbr, total_sales, total_transactions, {round2("total_sales / total_transactions")} AS avg_ticket
FROM (SELECT store_nbr, CAST(SUM(s) AS DOUBLE) AS total_sales, {dsum("transactions")} AS total_transactions
      FROM (SELECT store_nbr, date, transactions, SUM(CAST(sales AS DECIMAL(38,12))) AS s
            FROM wide GROUP BY store_nbr, date, transactions)
      GROUP BY store_nbr)
WHERE total_transactions > 0 ORDER BY avg_ticket DESC, store_nbr
""")
