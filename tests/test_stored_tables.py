"""Tables stored as folders of part files, shared stream targets, and the finished wide table's path."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.functions.expressions import exact_mean, parse_date_text
from salesflow.plans.etl import run_etl
from salesflow.schemas import RAW_SCHEMAS
from salesflow.sinks.releases import read_published
from salesflow.streaming.ingest import ingest_sales, stored_sales
from salesflow.streaming.refresh import read_wide, refresh_wide
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    """The smallest tables with the sales split into part files, and oil prices that stop early."""
    folder = tempfile.mkdtemp(prefix="salesflow-test-")
    for name in RAW_SCHEMAS:
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        if name == "oil_prices":
            table = table.where("date < '2015-01-01'")
        table.repartition(5 if name == "daily_sales" else 1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_every_part_file(spark, tables):
    expected = spark.read.parquet(f"{tables}/daily_sales.parquet").distinct().count()
    assert jobs.sales_stream_ingest(spark, tables).count() == expected
    assert jobs.store_totals_stream(spark, tables).agg(F.sum("n_rows")).first()[0] == expected


def test_ingest_and_refresh_share_a_target(spark, tables):
    target = tempfile.mkdtemp(prefix="salesflow-test-")
    folder, files = stored_sales(spark, tables)
    for _ in range(2):
        ingest_sales(spark, folder, target, files, max_files_per_trigger=3)
    refresh_wide(spark, folder, tables, target, files)
    assert read_wide(spark, target).count() == jobs.etl_build_wide(spark, tables).count()


def test_published_table_is_finished(spark, tables):
    out = tempfile.mkdtemp(prefix="salesflow-test-")
    result = run_etl(spark, tables, out)
    stored = read_published(spark, out, "wide")
    assert stored.where("dcoilwtico is null").count() == 0 and stored.count() == result.prepared.wide.count()


def test_dates_end_with_the_text(spark):
    rows = spark.createDataFrame([("2015-03-07",), ("2015-03-07\n",), ("2015-03-07\r",)], "d string")
    assert [r[0] for r in rows.select(parse_date_text("d")).collect()] == [dt.date(2015, 3, 7), None, None]


def test_means_keep_the_digits_of_interpolated_prices(spark):
    rows = spark.createDataFrame([(50 + 1 / 3,), (50 + 2 / 3,), (51.0,)], "p double")
    assert abs(rows.select(exact_mean("p")).first()[0] - (152 / 3)) < 1e-11


def test_a_raw_report_outlives_the_next_one(spark, tables):
    first = jobs.quality_report_raw(spark, tables)
    jobs.quality_report_raw(spark, tables)
    assert first.count() == len(RAW_SCHEMAS)
