"""What promotions, national holidays and the oil price each do to a family's sales, all else held equal."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.joins import flag_event_dates

DRIVERS = ("promotion", "holiday", "oil")
#: Stores whose sums one task adds up at a time, on average.
STORES = 1000
#: Share of a column's size below which what is left of it counts as rounding.
ROUNDING = 1e-10
_SUMS = ("one", *DRIVERS, "y")


def sales_driver_effects(wide: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Per family and driver its effect on ln(1 + sales), with the standard error: an ordinary least-squares fit.

    The fit has a constant per store, weekday and year beside the three drivers.  Stores can be many, so
    their constants are eliminated: a store adds the squares and products of its columns, less those of their means.
    These sums have one row and column per weekday, year and driver, whatever the number of stores, and
    rows are first reduced to one per family, store, weekday and year.  An effect that the data don't determine is null.
    """
    known = wide.agg(F.avg("dcoilwtico").alias("oil"), F.approx_count_distinct("store_nbr").alias("stores")).first()
    mean_oil = known["oil"] or 0.0  # any shift of the price gives the same fit; this one rounds least
    rows = flag_event_dates(wide, holiday_dates, "is_holiday").select(
        "family", "store_nbr", F.coalesce(F.weekday("date"), F.lit(7)).alias("weekday"), F.coalesce(F.year("date"), F.lit(0)).alias("year"),
        F.lit(1.0).alias("one"), F.coalesce(F.col("onpromotion") > 0, F.lit(False)).cast("double").alias("promotion"),
        F.col("is_holiday").cast("double").alias("holiday"), F.coalesce(F.col("dcoilwtico") - mean_oil, F.lit(0.0)).alias("oil"),
        F.log1p(F.greatest(F.coalesce("sales", F.lit(0.0)), F.lit(0.0))).alias("y"),
    )
    products = [(a, b) for i, a in enumerate(_SUMS) for b in _SUMS[i:]]
    # Dealt out by store first: a task then adds up all rows of few stores, not few rows of each of them.
    cells = rows.repartition("family", "store_nbr").groupBy("family", "store_nbr", "weekday", "year").agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products))
    years = [r.year for r in wide.select(F.coalesce(F.year("date"), F.lit(0)).alias("year")).distinct().orderBy("year").collect()]
    width = 8 + len(years) + len(DRIVERS) + 1

    def add_stores(part: pd.DataFrame) -> pd.DataFrame:
        left, whole, count, stores = np.zeros((width, width)), np.zeros(width), 0.0, 0
        for _, own in part.groupby("store_nbr", dropna=False):
            squares = _squares(own, years, width)
            means = squares[:8].sum(axis=0)  # every row has one weekday, so these are the sums of all columns
            n = own["one_one"].sum()
            left += squares - np.outer(means, means) / n
            whole, count, stores = whole + np.diag(squares), count + n, stores + 1
        return pd.DataFrame({"family": [part["family"].iloc[0]], "squares": [left.ravel()], "whole": [whole], "n": [count], "stores": [stores]})

    def fit(parts: pd.DataFrame) -> pd.DataFrame:
        squares, whole = sum(parts["squares"]).reshape(width, width), sum(parts["whole"])
        effects, errors = _fitted(squares, whole, int(parts["n"].sum()), int(parts["stores"].sum()))
        return pd.DataFrame({
            "family": parts["family"].iloc[0], "driver": DRIVERS, "effect": pd.Series(effects, dtype="object"),
            "std_error": pd.Series(errors, dtype="object"), "n_rows": int(parts["n"].sum()),
        })

    part = F.pmod(F.xxhash64("store_nbr"), F.lit(1 + known["stores"] // STORES)).alias("part")
    summed = cells.groupBy("family", part).applyInPandas(add_stores, "family string, squares array<double>, whole array<double>, n double, stores long")
    return summed.groupBy("family").applyInPandas(fit, "family string, driver string, effect double, std_error double, n_rows long")


def _squares(cells: pd.DataFrame, years: list[int], width: int) -> np.ndarray:
    """Sums of products of all columns: weekdays, years, drivers and the target."""
    squares, rest = np.zeros((width, width)), 8 + len(years)
    weekday, year = cells["weekday"].to_numpy(), 8 + np.searchsorted(years, cells["year"])
    np.add.at(squares, (weekday, weekday), cells["one_one"])
    np.add.at(squares, (year, year), cells["one_one"])
    np.add.at(squares, (weekday, year), cells["one_one"])
    for i, a in enumerate(_SUMS[1:]):
        np.add.at(squares, (weekday, rest + i), cells[f"one_{a}"])
        np.add.at(squares, (year, rest + i), cells[f"one_{a}"])
        for j, b in enumerate(_SUMS[1 + i :], i):
            squares[rest + i, rest + j] = cells[f"{a}_{b}"].sum()
    return np.triu(squares) + np.triu(squares, 1).T


def _fitted(squares: np.ndarray, whole: np.ndarray, n: int, stores: int) -> tuple[list, list]:
    """Effects of the drivers and their standard errors from the sums that are left without the stores' means."""
    size = np.sqrt(np.where(whole > 0, whole, 1.0))
    scaled = squares / np.outer(size, size)
    x, xy, yy = scaled[:-1, :-1], scaled[:-1, -1], scaled[-1, -1]
    values, vectors = np.linalg.eigh(x)
    kept = values > ROUNDING
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    free = n - stores - int(kept.sum())
    residual = max(0.0, yy - xy @ inverse @ xy) * size[-1] ** 2
    effects, errors = [], []
    for k in range(len(x) - len(DRIVERS), len(x)):
        # What other columns can stand in for has a part in the directions that the data say nothing about.
        known = whole[k] > 0 and np.abs(vectors[k, ~kept]).max(initial=0.0) < 1e-5
        effects.append(float(inverse[k] @ xy * size[-1] / size[k]) if known else None)
        errors.append(float(np.sqrt(residual / free * inverse[k, k]) / size[k]) if known and free > 0 else None)
    return effects, errors
