"""Forecasts beat the plain mean and never see the days they are tested on."""

from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.plans.forecast import HORIZON, backtest_and_forecast

from .helpers import data_dir


def test_forecast_beats_the_mean(spark, tmp_path):
    tested = jobs.sales_forecast(spark, data_dir("sf0.01"), str(tmp_path))
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.model_error < errors.mean_error
    assert tested.where("predicted_sales IS NULL OR predicted_sales < 0").count() == 0
    ahead = spark.read.parquet(f"{tmp_path}/forecast")
    known = spark.read.parquet(f"{tmp_path}/sales").where("sales IS NOT NULL")
    stores, families = (known.select(c).distinct().count() for c in ("store_nbr", "family"))
    assert ahead.count() == ahead.select("date", "store_nbr", "family").distinct().count() == HORIZON * stores * families
    assert ahead.where("predicted_sales IS NULL").count() == 0
    assert ahead.agg(F.min("date")).first()[0] > tested.agg(F.max("date")).first()[0]


def test_tested_days_teach_nothing(spark, tmp_path):
    jobs.sales_forecast(spark, data_dir("sf0.001"), f"{tmp_path}/a")
    sales = spark.read.parquet(f"{tmp_path}/a/sales")
    first = spark.read.parquet(f"{tmp_path}/a/backtest").agg(F.min("date")).first()[0]
    changed = sales.withColumn("sales", F.when(F.col("date") >= first, F.col("sales") * 7 + 3).otherwise(F.col("sales")))
    backtest_and_forecast(changed, f"{tmp_path}/b")
    keys = ["date", "store_nbr", "family"]
    a, b = ({tuple(r[k] for k in keys): round(r.predicted_sales, 6) for r in spark.read.parquet(f"{tmp_path}/{x}/backtest").collect()} for x in "ab")
    assert a == b
