"""Physical plans: built-in expressions only, no pair explosions, filters and columns pushed down."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.plans.analytics import indicators, sales
from salesflow.sources.catalog import read_table

from .helpers import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_analyses_run_without_python_or_cartesian_products(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.family_sales_share, jobs.holiday_window_profile, jobs.holiday_sensitivity, jobs.promo_uplift,
                jobs.lagged_correlation, jobs.store_avg_ticket_once, jobs.unify_star, jobs.city_oil_sensitivity):
        plan = _plan(job(spark, folder))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_year_filter_reaches_the_scan_and_columns_are_pruned(spark):
    wide = jobs.etl_build_wide(spark, data_dir("sf0.001"))
    plan = _plan(indicators.city_monthly_oil(wide))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2015-01-01)" in plan
    share = _plan(sales.family_sales_share(wide))
    read_schema = [line for line in share.splitlines() if "ReadSchema" in line]
    assert read_schema and all("city" not in line and "dcoilwtico" not in line for line in read_schema)


def test_no_window_over_the_fact_table(spark):
    plan = _plan(jobs.family_sales_share(spark, data_dir("sf0.001")))
    # The only window is over the per-family aggregate, after the grouping exchange.
    assert plan.count("Window") <= 2
    assert "HashAggregate" in plan


def test_csv_input_reads_with_declared_types(spark):
    # Rows made up for the test, written as a CSV export with a header.
    folder = tempfile.mkdtemp(prefix="salesflow-csv-")
    path = os.path.join(folder, "oil_prices.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("date,dcoilwtico\n2013-01-01,\n2013-01-02,93.14\n2013-1-3,92.97\n")
    df = read_table(spark, path, "oil_prices", fmt="csv")
    assert df.dtypes == [("date", "string"), ("dcoilwtico", "double")]
    assert [tuple(r) for r in df.collect()] == [("2013-01-01", None), ("2013-01-02", 93.14), ("2013-1-3", 92.97)]
    events = os.path.join(folder, "holiday_events.csv")
    with open(events, "w", encoding="utf-8") as fh:
        fh.write("date,type,locale,locale_name,description,transferred\n"
                 "2014-06-25,Holiday,Local,Machala,Fundación de Machala,False\n"
                 "2014-06-25,Holiday,National,Ecuador,Día nacional,True\n")
    ev = read_table(spark, events, "holiday_events", fmt="csv")
    rows = ev.orderBy("_row_order").collect()
    assert [r.locale for r in rows] == ["Local", "National"] and rows[1].transferred is True
    assert ev.where(F.col("description").contains("Fundación")).count() == 1
