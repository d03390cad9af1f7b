"""Forecasts that add up: for pairs of store and family, stores, families, cities and the whole chain.

Each level has a forecast of its own, which suits it better than a sum of the forecasts below but
doesn't add up.  The figures are then moved as little as possible, by least squares, until those of every
group are the sum of its pairs'.  A group's squared move counts less the more pairs it has.

In the equations for the moves each store only meets the families, cities and the total.  Stores can be
many, so they are eliminated first; what is left has one row per family and city and is solved at once.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.expressions import SUM_TYPE
from salesflow.plans.forecast import HORIZON
from salesflow.sinks.files import replace_table

#: A forecast is the mean of the same weekday in so many weeks, without the highest and the lowest; single days vary widely.
WEEKS = 104
#: Stores whose equations one task sets up at a time, on average.
STORES = 1000
GROUP = ["level", "city", "store_nbr", "family"]
_RESULT = (
    "date date, level string, city string, store_nbr long, family string, n_pairs long, actual_sales double, base_sales double, coherent_sales double"
)


def _levels() -> Column:
    """The five groups that a pair belongs to, each with a key that is never null."""
    def group(level: str, *columns: str) -> Column:
        own = {name: F.col(name) if name in columns else F.lit(None) for name in GROUP[1:]}
        parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
        return F.struct(
            F.concat_ws("|", F.lit(level), *parts).alias("key"), F.lit(level).alias("level"), own["city"].cast("string").alias("city"),
            own["store_nbr"].cast("long").alias("store_nbr"), own["family"].cast("string").alias("family"),
        )

    return F.array(group("pair", "store_nbr", "family"), group("store", "store_nbr"), group("family", "family"), group("city", "city"), group("all"))


def forecast_levels(sales: DataFrame, stores: DataFrame, last_day: dt.date, folder: str) -> DataFrame:
    """Forecasts for the HORIZON days after ``last_day`` from the sales up to then, at every level.

    ``sales`` has one row per date, store and family; null amounts and missing rows count as 0.  ``stores`` gives
    their cities; unknown stores share a null city.  Returns date, a key and the columns GROUP, n_pairs, base_sales
    and coherent_sales; ``folder`` takes the tables in between.
    """
    learned = sales.where(F.col("date") <= F.lit(last_day))
    cities = stores.groupBy("store_nbr").agg(F.min("city").alias("city"))
    pairs = replace_table(learned.select("store_nbr", "family").distinct().join(cities, "store_nbr", "left"), f"{folder}/pairs")
    first = learned.agg(F.min("date")).first()[0]
    weeks = min(WEEKS, max(1, ((last_day - first).days + 1) // 7)) if first else 1
    recent = learned.where(F.datediff(F.lit(last_day), "date") < 7 * weeks).join(pairs, ["store_nbr", "family"])
    totals = recent.select("date", "sales", F.explode(_levels()).alias("g")).groupBy("g.key", "date").agg(F.sum(F.coalesce("sales", F.lit(0.0))).alias("total"))
    # Days 0 to 6 after the last one; a day without rows counts as 0.
    day = F.pmod(F.datediff("date", F.lit(last_day)) - 1, F.lit(7))
    missing = F.when(F.count(F.lit(1)) < weeks, 0.0)
    high, low = F.greatest(F.max("total"), missing), F.least(F.min("total"), missing)
    usual = (F.sum("total") - high - low) / (weeks - 2) if weeks > 2 else F.sum("total") / weeks
    by_day = totals.groupBy("key", day.alias("day")).agg(F.greatest(usual, F.lit(0.0)).alias("usual"))
    week = by_day.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("day", "usual"))).alias("week"))
    sizes = pairs.select(F.explode(_levels()).alias("g")).groupBy("g").agg(F.count(F.lit(1)).alias("n_pairs")).select("g.*", "n_pairs")
    days = F.sequence(F.lit(0), F.lit(HORIZON - 1))
    base = F.transform(days, lambda d: F.coalesce(F.try_element_at("week", F.pmod(d, F.lit(7))), F.lit(0.0)))
    groups = replace_table(sizes.join(week, "key", "left").select("key", *GROUP, "n_pairs", base.alias("base")), f"{folder}/groups")
    added = _added_up(groups, pairs).join(pairs, ["store_nbr", "family"])
    sums = added.select("day", "coherent", F.explode(_levels()).alias("g")).groupBy("g.key", "day").agg(F.sum("coherent").alias("coherent_sales"))
    return groups.select("key", *GROUP, "n_pairs", F.posexplode("base").alias("day", "base_sales")).join(sums, ["key", "day"]).select(
        F.date_add(F.lit(last_day), F.col("day") + 1).alias("date"), "key", *GROUP, "n_pairs", "base_sales", "coherent_sales"
    )


def _added_up(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair and day the coherent forecast (store_nbr, family, day, coherent)."""
    upper = groups.where("level IN ('family', 'city', 'all')").orderBy("key").collect()  # the catalogue and the cities
    place = {(r.level, r.family if r.level == "family" else r.city): i for i, r in enumerate(upper)}
    base = lambda level, name: groups.where(F.col("level") == level).select(*(["store_nbr", "family"] if level == "pair" else ["store_nbr"]), F.col("base").alias(name))
    rows = pairs.join(base("pair", "base"), ["store_nbr", "family"]).join(base("store", "store_base"), "store_nbr")
    parts = 1 + groups.where("level = 'store'").count() // STORES
    rows = rows.withColumn("part", F.pmod(F.xxhash64("store_nbr"), F.lit(parts)))
    width = len(upper)

    def per_store(part: pd.DataFrame):
        """Each store's rows, its pairs in every upper group, and what its own forecast lacks to the sum of its pairs'."""
        for _, own in part.groupby("store_nbr"):
            at = np.array([[place["family", f], place["city", c], place["all", None]] for f, c in zip(own["family"], own["city"].astype(object).where(own["city"].notna(), None))])
            shared, base_ = np.bincount(at.ravel(), minlength=width).astype(float), np.stack(own["base"])
            yield own, at, shared, base_, base_.sum(axis=0) - own["store_base"].iloc[0]

    def equations(part: pd.DataFrame) -> pd.DataFrame:
        left, right = np.zeros((width, width)), np.zeros((width, HORIZON))
        for own, at, shared, base_, gap in per_store(part):
            for a in at.T:
                np.add.at(right, a, base_)
                for b in at.T:
                    np.add.at(left, (a, b), 1.0)
            left -= np.outer(shared, shared) / (2 * len(own))
            right -= np.outer(shared, gap) / (2 * len(own))
        return pd.DataFrame({"place": np.arange(width), "numbers": list(np.hstack([left, right]))})

    numbers = rows.groupBy("part").applyInPandas(equations, "place int, numbers array<double>")
    summed = numbers.select("place", F.posexplode("numbers")).groupBy("place", "pos").agg(F.sum("col").alias("sum")).collect()
    both = np.zeros((width, width + HORIZON))
    for r in summed:
        both[r["place"], r["pos"]] = r["sum"]
    right = both[:, width:] - np.array([r.base for r in upper]).reshape(width, HORIZON)
    moves = np.linalg.solve(both[:, :width] + np.diag([float(r.n_pairs) for r in upper]), right)

    def move(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own, at, shared, base_, gap in per_store(part):
            coherent = base_ - moves[at].sum(axis=1) - (gap - shared @ moves) / (2 * len(own))
            found.append(pd.DataFrame({
                "store_nbr": np.repeat(own["store_nbr"].to_numpy(), HORIZON), "family": np.repeat(own["family"].to_numpy(), HORIZON),
                "day": np.tile(np.arange(HORIZON), len(own)), "coherent": coherent.ravel(),
            }))
        return pd.concat(found)

    return rows.groupBy("part").applyInPandas(move, "store_nbr long, family string, day int, coherent double")


def coherent_forecast(sales: DataFrame, stores: DataFrame, folder: str) -> DataFrame:
    """Test the forecasts on the last HORIZON days of ``sales``, then forecast as many days ahead.

    Returns, as written to ``folder``/backtest, the forecasts for the tested days with ``actual_sales``.  ``errors`` has
    the squared error per pair before and after the figures were made to add up, and that of each group's mean
    daily sales; ``forecast`` has the days ahead.
    """
    first_day, last_day = sales.agg(F.min("date"), F.max("date")).first()
    if last_day is None:
        return sales.sparkSession.createDataFrame([], _RESULT)
    split = last_day - dt.timedelta(HORIZON)
    tested = forecast_levels(sales, stores, split, f"{folder}/tested")
    pairs = sales.sparkSession.read.parquet(f"{folder}/tested/pairs")
    known = sales.join(pairs, ["store_nbr", "family"]).select("date", F.coalesce("sales", F.lit(0.0)).alias("sales"), F.explode(_levels()).alias("g"))
    is_tested, sold = F.col("date") > F.lit(split), F.sum(F.col("sales").cast(SUM_TYPE)).cast("double")
    actual = known.where(is_tested).groupBy("date", "g.key").agg(sold.alias("actual"))
    means = known.where(~is_tested).groupBy("g.key").agg((sold / max(1, (split - first_day).days + 1)).alias("mean"))
    backtest = replace_table(
        tested.join(actual, ["date", "key"], "left").join(means, "key", "left").withColumn("actual_sales", F.coalesce("actual", F.lit(0.0))).drop("actual"),
        f"{folder}/backtest",
    )
    error = lambda name: F.sum((F.col(name) - F.col("actual_sales")) ** 2 / F.col("n_pairs"))
    replace_table(backtest.agg(*(error(n).alias(f"{n}_error") for n in ("base_sales", "coherent_sales", "mean"))), f"{folder}/errors")
    replace_table(forecast_levels(sales, stores, last_day, f"{folder}/ahead").drop("key"), f"{folder}/forecast")
    return backtest.select("date", *GROUP, "n_pairs", "actual_sales", "base_sales", "coherent_sales")
