"""The join of the sales with their stores' daily traffic, below and past the broadcast limit."""

import datetime as dt

from salesflow.operators.joins import join_daily_lookup
from tests.helpers import assert_rows_match

MARCH, APRIL = dt.date(2015, 3, 1), dt.date(2015, 4, 1)
SALES = [(1, MARCH, 1.0), (2, dt.date(2015, 3, 2), 1.0), (3, APRIL, 2.0), (4, None, 1.0), (5, MARCH, None)]
TRAFFIC = [(MARCH, 1.0, 10.0), (MARCH, 1.0, 11.0), (dt.date(2015, 3, 2), 1.0, 12.0), (dt.date(2015, 4, 2), 2.0, 3.0), (None, 1.0, 4.0)]


def _joined(spark, **limit):
    sales = spark.createDataFrame(SALES, "id long, date date, store_nbr double")
    traffic = spark.createDataFrame(TRAFFIC, "date date, store_nbr double, transactions double")
    return join_daily_lookup(sales, traffic, "store_nbr", **limit).select("id", "date", "store_nbr", "transactions")


def test_large_traffic_meets_the_same_sales(spark):
    days = {i: (day, store) for i, day, store in SALES}
    expected = [(i, *days[i], n) for i, n in [(1, 10.0), (1, 11.0), (2, 12.0), (3, None), (4, None), (5, None)]]
    assert_rows_match(_joined(spark).collect(), expected)
    assert_rows_match(_joined(spark, max_rows=0).collect(), expected)


def test_sales_of_a_month_stay_together_and_are_not_sorted(spark):
    plan = _joined(spark, max_rows=0)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(trunc(date" in plan and "Sort" not in plan
