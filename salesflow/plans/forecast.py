"""Daily sales forecasts per store and product family.

The model is additive in ln(1 + sales): a level per store and family, in which recent days weigh
more, plus the family's weekday effect and its effect of promotions.  Every part is a weighted mean
that is drawn towards the next wider group where a group has few rows, so a family that a store never
sold gets a forecast too.  Each part is one grouped aggregate over the sales.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.joins import checked_broadcast
from salesflow.sinks.files import replace_table

HORIZON = 16
#: Days after which a day's weight in a level has fallen to 1/e.
MEMORY_DAYS = 60.0
#: How many rows of its own outweigh the wider group's mean.
PRIOR_ROWS = 4.0

SERIES = ["store_nbr", "family"]


@dataclass
class ForecastModel:
    """Written tables: ``levels`` per store and family, ``family_levels``, ``weekdays`` and ``promotions`` per family, and the overall level."""

    levels: DataFrame
    family_levels: DataFrame
    weekdays: DataFrame
    promotions: DataFrame
    overall: float

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForecastModel:
        tables = [spark.read.parquet(f"{path}/{n}") for n in ("levels", "family_levels", "weekdays", "promotions")]
        return ForecastModel(*tables, spark.read.parquet(f"{path}/overall").first()[0])


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("weekday", F.dayofweek("date")).withColumn("promoted", F.coalesce(F.col("onpromotion") > 0, F.lit(False)))


def _drawn_mean(value, weight, towards):
    """Weighted mean of a group, drawn towards another value by PRIOR_ROWS."""
    return (F.sum(value * weight) + PRIOR_ROWS * towards) / (F.sum(weight) + PRIOR_ROWS)


def fit(sales: DataFrame, last_day: dt.date, path: str) -> ForecastModel:
    """Learn from ``sales`` (date, store_nbr, family, sales, onpromotion) up to ``last_day``.

    Each part of the model is written under ``path``, in place of an earlier one, before the next part is
    learned from it, so the sales are read once per part.
    """
    weight = F.exp(F.datediff("date", F.lit(last_day)) / MEMORY_DAYS)
    rows = _features(sales.where(F.col("date") <= F.lit(last_day))).select(
        "date", *SERIES, "weekday", "promoted", F.log1p(F.greatest("sales", F.lit(0.0))).alias("y"), weight.alias("w")
    )
    y, w, left = F.col("y"), F.col("w"), F.col("y") - F.col("level")
    overall = rows.agg(F.try_divide(F.sum(y * w), F.sum(w))).first()[0] or 0.0
    replace_table(sales.sparkSession.createDataFrame([(overall,)], "overall double"), f"{path}/overall")
    family_levels = replace_table(rows.groupBy("family").agg(_drawn_mean(y, w, F.lit(overall)).alias("family_level")), f"{path}/family_levels")
    levels = replace_table(
        rows.groupBy(*SERIES).agg(F.sum(y * w).alias("total"), F.sum(w).alias("weight")).join(checked_broadcast(family_levels), "family")
        .select(*SERIES, ((F.col("total") + PRIOR_ROWS * F.col("family_level")) / (F.col("weight") + PRIOR_ROWS)).alias("level")),
        f"{path}/levels",
    )
    # Promotions and weekdays are few per family, so both effects follow from one small table.
    cells = replace_table(
        rows.join(checked_broadcast(levels), SERIES).groupBy("family", "promoted", "weekday").agg(F.sum(left * w).alias("left"), F.sum(w).alias("w")),
        f"{path}/cells",
    )
    promotions = replace_table(
        cells.groupBy("family", "promoted").agg((F.sum("left") / (F.sum("w") + PRIOR_ROWS)).alias("promotion_effect")), f"{path}/promotions"
    )
    rest = F.col("left") - F.col("promotion_effect") * F.col("w")
    weekdays = replace_table(
        cells.join(checked_broadcast(promotions), ["family", "promoted"]).groupBy("family", "weekday")
        .agg((F.sum(rest) / (F.sum("w") + PRIOR_ROWS)).alias("weekday_effect")),
        f"{path}/weekdays",
    )
    return ForecastModel(levels, family_levels, weekdays, promotions, overall)


def predict(rows: DataFrame, model: ForecastModel) -> DataFrame:
    """``rows`` (date, store_nbr, family, onpromotion) with ``predicted_sales``, never null or negative."""
    found = _features(rows)
    for table, keys in (
        (model.levels, SERIES), (model.family_levels, ["family"]),
        (model.weekdays, ["family", "weekday"]), (model.promotions, ["family", "promoted"]),
    ):
        found = found.join(checked_broadcast(table), keys, "left")
    level = F.coalesce("level", "family_level", F.lit(model.overall))
    total = level + F.coalesce("weekday_effect", F.lit(0.0)) + F.coalesce("promotion_effect", F.lit(0.0))
    return found.select(*rows.columns, F.greatest(F.expm1(total), F.lit(0.0)).alias("predicted_sales"))


def next_days(model: ForecastModel, last_day: dt.date, days: int = HORIZON) -> DataFrame:
    """A forecast without promotions for each of the days after ``last_day``, for every store and family.

    A family that a store never sold gets the family's level.
    """
    dates = F.sequence(F.lit(last_day + dt.timedelta(1)), F.lit(last_day + dt.timedelta(days)))
    families = F.lit([r.family for r in model.family_levels.select("family").collect()])  # the product catalogue
    pairs = model.levels.select("store_nbr").distinct().select("store_nbr", F.explode(families).alias("family"))
    ahead = pairs.select(F.explode(dates).alias("date"), *SERIES, F.lit(0).cast("long").alias("onpromotion"))
    return predict(ahead, model).drop("onpromotion")


def forecast_errors(tested: DataFrame, learned: DataFrame) -> DataFrame:
    """One row: the model's error and that of the plain mean of each store and family, in ln(1 + sales)."""
    overall = learned.agg(F.mean("sales")).first()[0] or 0.0
    means = learned.groupBy(*SERIES).agg(F.mean("sales").alias("mean"))

    def error(predicted):
        gap = F.log1p(F.greatest(predicted, F.lit(0.0))) - F.log1p(F.greatest("actual_sales", F.lit(0.0)))
        return F.sqrt(F.mean(gap * gap))

    both = tested.join(means, SERIES, "left")
    return both.agg(error(F.col("predicted_sales")).alias("model_error"), error(F.coalesce("mean", F.lit(overall))).alias("mean_error"))


def backtest_and_forecast(sales: DataFrame, folder: str) -> DataFrame:
    """Test the method on the last HORIZON days of ``sales``, then forecast as many days ahead.

    ``sales`` has one row per date, store and family.  Rows without an amount are ignored.  Writes
    under ``folder`` the tables ``backtest`` (returned: date, store_nbr, family, actual_sales,
    predicted_sales), ``errors``, ``forecast`` and ``model``, the last two learned from all days.
    """
    spark, known = sales.sparkSession, sales.where("sales IS NOT NULL")
    last_day = known.agg(F.max("date")).first()[0]
    if last_day is None:
        return known.select("date", *SERIES, F.col("sales").alias("actual_sales"), F.col("sales").alias("predicted_sales"))
    split = last_day - dt.timedelta(HORIZON)
    learned = known.where(F.col("date") <= F.lit(split))
    tests = known.where(F.col("date") > F.lit(split)).select("date", *SERIES, "onpromotion", F.col("sales").alias("actual_sales"))
    predict(tests, fit(learned, split, f"{folder}/tested_model")).drop("onpromotion").write.mode("overwrite").parquet(f"{folder}/backtest")
    tested = spark.read.parquet(f"{folder}/backtest")
    forecast_errors(tested, learned).write.mode("overwrite").parquet(f"{folder}/errors")
    next_days(fit(known, last_day, f"{folder}/model"), last_day).write.mode("overwrite").parquet(f"{folder}/forecast")
    return tested
