"""Level shifts in a store's sales, and stores whose sales rise and fall alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import SUM_TYPE
from salesflow.session import ensure_checkpoint_dir

#: Shortest stretch of days that counts as a level, and how many times v ln(n) each stretch costs.
SHORTEST, PENALTY = 28, 3.0
#: Weeks by which two curves may be apart where they are matched, and neighbours per store.
BAND, NEIGHBOURS = 4, 5
#: Stores compared in one group, and pairs whose paths are followed together.
BLOCK, TOGETHER = 500, 2048


def store_days(sales: DataFrame) -> DataFrame:
    """Total sales per store and day that has rows; null amounts count as 0."""
    amount = F.coalesce(F.sum(F.col("sales").cast(SUM_TYPE)).cast("double"), F.lit(0.0))
    return sales.groupBy("store_nbr", "date").agg(amount.alias("total"))


def level_starts(y: np.ndarray) -> list[int]:
    """First days of the stretches that cut a series at the lowest cost.

    A stretch costs its squared differences from its mean, and PENALTY v ln(n), where v is half the mean
    squared difference between successive days.  Equal costs: fewer stretches, then earlier shifts.
    The best cut of every ending of the series is found once, from the last day back.
    """
    n = len(y)
    price = PENALTY * float(np.mean(np.diff(y) ** 2)) / 2 * np.log(n) if n > 1 else 0.0
    y = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y * y))
    slack = 1e-9 * (squares[-1] + price)
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + SHORTEST, n + 1) if n - i >= SHORTEST else np.array([n] if i == 0 else [], int)
        if not len(ends):
            continue
        own = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(own, 0.0) + price + cost[ends]
        equal = np.flatnonzero(total <= total.min() + slack)
        best = equal[np.argmin(count[ends[equal]])]
        cost[i], count[i], following[i] = total[best], count[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def sales_level_shifts(sales: DataFrame) -> DataFrame:
    """Stretches of days on which a store's daily sales kept one level, with the change from the one before.

    Days without rows between a store's first and last date count as 0.  A store's series is bounded by
    the calendar, so each is cut by one task.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(rows["date"])
        daily = pd.Series(rows["total"].to_numpy(), index=days).reindex(pd.date_range(days.min(), days.max()), fill_value=0.0)
        starts = level_starts(daily.to_numpy())
        ends = [*(s - 1 for s in starts[1:]), len(daily) - 1]
        means = [float(daily.iloc[a : b + 1].mean()) for a, b in zip(starts, ends)]
        change = [None, *((b - a) / a * 100 if a else None for a, b in zip(means, means[1:]))]
        return pd.DataFrame({
            "store_nbr": rows["store_nbr"].iloc[0], "start_date": daily.index[starts].date, "end_date": daily.index[ends].date,
            "avg_sales": means, "change_pct": pd.Series(change, dtype="object"),
        })

    return store_days(sales).groupBy("store_nbr").applyInPandas(
        cut, "store_nbr long, start_date date, end_date date, avg_sales double, change_pct double"
    )


def store_curves(sales: DataFrame) -> DataFrame:
    """Per store its weekly sales as (store_nbr, curve): mean 0 and deviation 1, for each whole week of the table.

    Stores with the same sales every week have no curve.
    """
    days = store_days(sales)
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        F.next_day(F.date_sub("first", 1), "Mon").alias("first"), F.date_sub(F.next_day(F.date_sub("last", 7), "Sun"), 6).alias("last")
    ).first()
    if span is None or span["first"] is None or span["first"] > span["last"]:
        return days.select("store_nbr", F.array().cast("array<double>").alias("curve")).limit(0)
    weeks = (span["last"] - span["first"]).days // 7 + 1
    week = F.floor(F.datediff("date", F.lit(span["first"])) / 7).cast("int")
    weekly = days.withColumn("week", week).where(F.col("week").between(0, weeks - 1)).groupBy("store_nbr", "week").agg(
        F.sum(F.col("total").cast(SUM_TYPE)).cast("double").alias("total")
    )
    # Stores that have days, but none in a whole week, sold the same in every week.
    known = weekly.groupBy("store_nbr").agg(F.map_from_entries(F.collect_list(F.struct("week", "total"))).alias("totals"))
    every = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("totals", w), F.lit(0.0)))
    curves = known.select("store_nbr", every.alias("curve")).where(F.array_max("curve") > F.array_min("curve"))
    mean = F.aggregate("curve", F.lit(0.0), lambda a, x: a + x) / weeks
    curves = curves.withColumn("mean", mean).withColumn("curve", F.transform("curve", lambda x: x - F.col("mean")))
    spread = F.sqrt(F.aggregate("curve", F.lit(0.0), lambda a, x: a + x * x) / weeks)
    return curves.withColumn("spread", spread).select("store_nbr", F.transform("curve", lambda x: x / F.col("spread")).alias("curve"))


def warped_distances(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each curve to the other one in its place, along the best path that keeps weeks at most BAND apart.

    Many pairs advance together, a week at a time; of the paths' costs only the last two weeks are kept.
    """
    found = []
    for k in range(0, len(ones), TOGETHER):
        a, b = (np.ascontiguousarray(c[k : k + TOGETHER].T) for c in (ones, others))
        weeks = len(a)
        before, row = (np.full((weeks + 1, a.shape[1]), np.inf) for _ in range(2))
        before[0] = 0.0
        for i in range(weeks):
            first = max(0, i - BAND)
            row[first] = np.inf
            for j in range(first, min(weeks, i + BAND + 1)):
                row[j + 1] = (a[i] - b[j]) ** 2 + np.minimum(np.minimum(before[j], before[j + 1]), row[j])
            before, row = row, before
        found.append(before[-1])
    return np.concatenate(found) if found else np.zeros(0)


def surroundings(curves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest value of each curve within BAND weeks of every week."""
    padded = np.pad(curves, ((0, 0), (BAND, BAND)), mode="edge")
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * BAND + 1, axis=1)
    return around.min(axis=2), around.max(axis=2)


def lower_bounds(one: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """A distance that the best path can't fall below: how far a curve leaves the surroundings of each of the others."""
    outside = one - np.clip(one, lowest, highest)
    return np.einsum("ij,ij->i", outside, outside)


def similar_stores(sales: DataFrame) -> DataFrame:
    """For each store the NEIGHBOURS others whose weekly sales are most alike: rank, similar_store_nbr and distance.

    Blocks of stores meet each other twice.  First each store's exact distance to the few that are nearest week by
    week gives a limit that its neighbours can't exceed; then only stores whose lower bound is within the
    limit are compared exactly.  Ties go to the lower number.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    curves = store_curves(sales).checkpoint()
    blocks = max(1, -(-curves.count() // BLOCK))
    own, every = F.pmod(F.xxhash64("store_nbr"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    right = curves.select(F.col("store_nbr").alias("other"), F.col("curve").alias("other_curve"), own.alias("b"), every.alias("a")).groupBy("a", "b")

    def compared(stores: pd.DataFrame, others: pd.DataFrame, chosen) -> pd.DataFrame:
        """Exact distances of the pairs that ``chosen`` picks from two blocks, the nearest of each store."""
        if not len(stores) or not len(others):
            return pd.DataFrame({"store_nbr": [], "similar_store_nbr": [], "distance": []})
        ones, all_curves = np.stack(stores["curve"]), np.stack(others["other_curve"])
        same = stores["store_nbr"].to_numpy()[:, None] == others["other"].to_numpy()
        left, right = chosen(ones, all_curves, same)
        distance = [warped_distances(ones[left[k : k + TOGETHER]], all_curves[right[k : k + TOGETHER]]) for k in range(0, len(left), TOGETHER)]
        pairs = pd.DataFrame({
            "store_nbr": stores["store_nbr"].to_numpy()[left], "similar_store_nbr": others["other"].to_numpy()[right],
            "distance": np.concatenate([np.zeros(0), *distance]),
        })
        return pairs.sort_values(["distance", "similar_store_nbr"]).groupby("store_nbr").head(NEIGHBOURS)

    def near_by_week(stores: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        def chosen(ones, all_curves, same):
            likeness = np.where(same, -np.inf, ones @ all_curves.T)  # curves are equally long, so the likest are the nearest
            likest = np.argsort(-likeness, axis=1, kind="stable")[:, :NEIGHBOURS]
            left, place = np.nonzero(np.take_along_axis(~same, likest, axis=1))
            return left, likest[left, place]

        return compared(stores, others, chosen)

    def within_limit(stores: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        def chosen(ones, all_curves, same):
            around, limits = surroundings(all_curves), stores["most"].to_numpy() * (1 + 1e-9) + 1e-9
            return np.nonzero(~same & (np.stack([lower_bounds(one, *around) for one in ones]) <= limits[:, None]))

        return compared(stores, others, chosen)

    def met(stores: DataFrame, compare) -> DataFrame:
        left = stores.select("*", own.alias("a"), every.alias("b")).groupBy("a", "b")
        return left.cogroup(right).applyInPandas(compare, "store_nbr long, similar_store_nbr long, distance double")

    rank = F.row_number().over(Window.partitionBy("store_nbr").orderBy("distance", "similar_store_nbr")).alias("rank")
    nearest = lambda pairs: pairs.select("store_nbr", rank, "similar_store_nbr", "distance").where(F.col("rank") <= NEIGHBOURS)
    limits = nearest(met(curves, near_by_week)).where(F.col("rank") == NEIGHBOURS).select("store_nbr", F.col("distance").alias("most"))
    most = F.coalesce("most", F.lit(float("inf"))).alias("most")  # fewer than NEIGHBOURS others: all are wanted
    limited = curves.join(limits, "store_nbr", "left").select(F.col("store_nbr").alias("store_nbr"), F.col("curve").alias("curve"), most)
    return nearest(met(limited, within_limit))
