"""Forecasts add up at every level and are the closest ones that do."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.plans.coherent import coherent_forecast

SCHEMA = "id long, date date, store_nbr long, family string, sales double, onpromotion long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Five stores, two of them in no city, that sell some of four families more and more."""
    draw, first = random.Random(6), dt.date(2020, 1, 1)
    pairs = [(s, f) for s in range(1, 6) for f in "ABCD" if draw.random() < 0.7]
    rows = [
        (1, first + dt.timedelta(d), s, f, round(s * (20 + d / 3) * (1.5 + math.sin(d * 2 * math.pi / 7)) + draw.gauss(0, 9), 1), 0)
        for s, f in pairs for d in range(150) if draw.random() < 0.9
    ]
    rows += [(1, first + dt.timedelta(149), 9, "A", 5.0, 0), (1, first, 1, pairs[0][1] + "x", None, 0)]
    stores = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y"), (3, "Y")], "store_nbr long, city string")
    path = str(tmp_path_factory.mktemp("coherent"))
    coherent_forecast(spark.createDataFrame(rows, SCHEMA), stores, path)
    return path


def _members(rows):
    pairs = [r for r in rows if r.level == "pair"]
    city = {1: "X", 2: "X", 3: "Y"}
    inside = {
        "pair": lambda g, p: (g.store_nbr, g.family) == (p.store_nbr, p.family), "store": lambda g, p: g.store_nbr == p.store_nbr,
        "family": lambda g, p: g.family == p.family, "city": lambda g, p: g.city == city.get(p.store_nbr), "all": lambda g, p: True,
    }
    return pairs, np.array([[float(inside[g.level](g, p)) for p in pairs] for g in rows])


@pytest.mark.parametrize("table", ["backtest", "forecast"])
def test_closest_figures_that_add_up(spark, folder, table):
    found = spark.read.parquet(f"{folder}/{table}").collect()
    days = sorted({r.date for r in found})
    assert len(days) == 16
    for day in (days[0], days[9]):
        rows = [r for r in found if r.date == day]
        pairs, members = _members(rows)
        assert [r.n_pairs for r in rows] == members.sum(axis=1).tolist()
        weight = 1 / np.sqrt(members.sum(axis=1))
        best = np.linalg.lstsq(members * weight[:, None], np.array([r.base_sales for r in rows]) * weight, rcond=None)[0]
        assert [r.coherent_sales for r in rows] == pytest.approx((members @ best).tolist(), abs=1e-6)
        if table == "backtest":
            actual = np.array([p.actual_sales for p in pairs])
            assert [r.actual_sales for r in rows] == pytest.approx((members @ actual).tolist())


def test_better_than_the_mean(spark, folder):
    errors = spark.read.parquet(f"{folder}/errors").first()
    assert errors.base_sales_error < errors.mean_error and errors.coherent_sales_error < errors.mean_error
    moved = spark.read.parquet(f"{folder}/backtest").agg(F.max(F.abs(F.col("base_sales") - F.col("coherent_sales")))).first()[0]
    assert moved > 0.01
