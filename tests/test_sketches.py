"""Profiles from merged sketches against the sales themselves."""

import datetime as dt
import random

from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.plans.sketches import QUANTILES, daily_sketches, sales_profile
from tests.helpers import data_dir

SALES = "date date, store_nbr int, family string, sales double"


def test_any_period_is_answered_from_the_sketches(spark):
    draw, start = random.Random(3), dt.date(2017, 1, 1)
    rows = [
        (start + dt.timedelta(draw.randrange(60)), draw.randrange(1, 4), f"F{draw.randrange(25)}", round(draw.lognormvariate(3, 2), 2))
        for _ in range(20_000)
    ]
    odd = [(start, 9, None, 5.0), (start, 9, "A", None), (start, 9, "A", float("nan")), (None, 1, "A", 1.0)]
    stored = daily_sketches(spark.createDataFrame(rows + odd, SALES).repartition(5)).cache()
    for first, days in ((0, 60), (7, 1), (20, 25)):
        begin, end = start + dt.timedelta(first), start + dt.timedelta(first + days)
        for row in sales_profile(stored.where((F.col("date") >= begin) & (F.col("date") < end)), "store_nbr").collect():
            own = [r for r in rows + odd[:1] if r[0] and begin <= r[0] < end and r[1] == row.store_nbr]
            assert row.n_sales == len(own) and row.n_families == len({r[2] for r in own if r[2]})
            for name, share in QUANTILES.items():
                below, upto = (sum(test(r[3]) for r in own) / len(own) for test in (lambda v: v < row[name], lambda v: v <= row[name]))
                assert below - 0.015 <= share <= upto + 0.015
    assert sales_profile(stored.limit(0), "store_nbr").count() == 0


def test_profiles_of_all_stores_and_quarters(spark):
    for name in ("sf0.001", "odd"):
        found = jobs.quarterly_sales_profile(spark, data_dir(name)).collect()
        assert found and len({(r.store_nbr, r.quarter) for r in found}) == len(found)
        assert all(r.rank_error < 0.015 and r.p10 <= r.p50 <= r.p90 <= r.p99 for r in found)
