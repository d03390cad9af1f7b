"""Jobs without reference SQL: what the fill step reports and what the cleaned tables profile."""

from salesflow import jobs

from .helpers import data_dir


def test_impute_catalog_reports_each_filled_column(spark):
    rows = jobs.impute_catalog(spark, data_dir("odd")).collect()
    by_key = {(r.table_name, r.column_name): r for r in rows}
    assert by_key[("oil_prices", "dcoilwtico")].n_filled > 0
    sales_fills = {c for t, c in by_key if t == "daily_sales"}
    assert {"sales", "family", "date"} <= sales_fills
    assert by_key[("daily_sales", "sales")].policy == "median"
    assert by_key[("daily_sales", "family")].policy == "most frequent"
    assert all(r.n_filled > 0 for r in rows)


def test_clean_report_shows_no_gaps_left_in_filled_tables(spark):
    report = {r.table_name: r for r in jobs.quality_report_clean(spark, data_dir("odd")).collect()}
    assert set(report) == {"daily_sales", "stores", "holiday_events", "oil_prices", "daily_transactions"}
    assert report["daily_sales"].nulls == [] and report["oil_prices"].nulls == []
    assert report["daily_sales"].dtypes["store_nbr"] == "double"
    assert report["oil_prices"].n_rows == jobs.oil_repair(spark, data_dir("odd")).count()
    raw = {r.table_name: r for r in jobs.quality_report_raw(spark, data_dir("odd")).collect()}
    assert raw["daily_sales"].n_rows >= report["daily_sales"].n_rows
    assert raw["daily_sales"].n_duplicates > 0 and report["daily_sales"].n_duplicates == 0
