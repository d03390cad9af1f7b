"""Incremental loads on small tables built here; every row below is made up for the test."""

import os
import tempfile

import pandas as pd

from salesflow.plans.etl import run_etl
from salesflow.plans.upsert import latest_per_key, read_quarantine, upsert_sales
from salesflow.sources.catalog import read_table
from salesflow.streaming.ingest import StreamTarget, ingest_sales, read_ingested_sales, read_store_totals
from salesflow.streaming.refresh import read_wide, refresh_wide

from .helpers import assert_rows_match

SALES = ["id", "date", "store_nbr", "family", "sales", "onpromotion"]
R1 = (1, "2020-01-01", 1, "A", 10.0, 0)
R2 = (2, "2020-01-01", 1, "B", None, 1)
R3 = (3, "2020-1-2", 2, "A", 5.0, None)
R4 = (4, "n/a", 1, "A", 7.0, 0)
R5 = (5, "2020-01-03", None, None, 3.0, 2)
R6 = (6, "2020-01-05", 9, "C", 1.0, 0)
R7 = (7, "2020-01-01", 1, "A", 12.0, 0)
R8 = (8, "2020-01-02", 1, "b", 4.0, 3)
FILES = [[R1, R2, R3], [R3, R4, R5], [R1, R6, R7, R8]]


def _write(folder, name, rows, columns, dtypes):
    df = pd.DataFrame(rows, columns=columns).astype(dtypes)
    df.to_parquet(os.path.join(folder, name), index=False)


def _sales_file(folder, name, rows):
    _write(folder, name, rows, SALES, {"id": "int64", "date": "object", "store_nbr": "Int64", "family": "object",
                                       "sales": "float64", "onpromotion": "Int64"})


def _lookups(folder):
    _write(folder, "stores.parquet", [(1, "Tunas", "Norte", "A", 3), (2, "Ríoclaro", "Sur", "B", 5)],
           ["store_nbr", "city", "state", "type", "cluster"], {"store_nbr": "int64", "cluster": "int64"})
    _write(folder, "holiday_events.parquet",
           [("2020-01-02", "Event", "Local", "Tunas", "Feria", False),
            ("2020-01-01", "Holiday", "National", "Ecuador", "Año Nuevo", False)],
           ["date", "type", "locale", "locale_name", "description", "transferred"], {"transferred": "bool"})
    _write(folder, "oil_prices.parquet", [("2020-01-01", 50.0), ("2020-01-02", None), ("2020-01-03", 52.0)],
           ["date", "dcoilwtico"], {"dcoilwtico": "float64"})
    _write(folder, "daily_transactions.parquet", [("2020-01-01", 1, 100), ("2020-1-2", 2, None), ("2020-01-02", 2, None)],
           ["date", "store_nbr", "transactions"], {"store_nbr": "int64", "transactions": "Int64"})


def _setup():
    root = tempfile.mkdtemp(prefix="salesflow-stream-")
    source, lookups, batch_in = (os.path.join(root, d) for d in ("source", "lookups", "batch"))
    for d in (source, lookups, batch_in):
        os.makedirs(d)
    _lookups(lookups)
    _lookups(batch_in)
    _sales_file(batch_in, "daily_sales.parquet", [r for f in FILES for r in f])
    return root, source, lookups, batch_in


def test_ingest_and_totals_survive_a_stop_and_count_copies_once(spark):
    root, source, _, batch_in = _setup()
    target = os.path.join(root, "target")
    for i, rows in enumerate(FILES[:2]):
        _sales_file(source, f"sales-{i}.parquet", rows)
    ingest_sales(spark, source, target, max_files_per_trigger=1)
    _sales_file(source, "sales-2.parquet", FILES[2])
    ingest_sales(spark, source, target, max_files_per_trigger=1)
    got = read_ingested_sales(spark, target).collect()
    distinct = {r for f in FILES for r in f}
    assert len(got) == len(distinct) == 8
    totals = {r.store_nbr: (r.total_sales, r.n_rows) for r in read_store_totals(spark, StreamTarget(target)).collect()}
    assert totals == {1: (10.0 + 7.0 + 12.0 + 4.0, 5), 2: (5.0, 1), None: (3.0, 1), 9: (1.0, 1)}


def test_wide_refresh_equals_the_batch_job(spark):
    root, source, lookups, batch_in = _setup()
    target = os.path.join(root, "target")
    _sales_file(source, "sales-0.parquet", FILES[0])
    refresh_wide(spark, source, lookups, target)
    for i, rows in enumerate(FILES[1:], start=1):
        _sales_file(source, f"sales-{i}.parquet", rows)
    refresh_wide(spark, source, lookups, target, max_files_per_trigger=1)
    expected = run_etl(spark, batch_in, os.path.join(root, "etl")).prepared.wide.collect()
    assert_rows_match(read_wide(spark, target).collect(), expected)


def test_refresh_keeps_sales_that_a_longer_oil_series_reaches_later(spark):
    root, source, lookups, batch_in = _setup()
    target = os.path.join(root, "target")
    _sales_file(source, "sales-0.parquet", FILES[2])
    refresh_wide(spark, source, lookups, target)
    prices = [("2020-01-01", 50.0), ("2020-01-02", None), ("2020-01-03", 52.0), ("2020-01-05", 60.0)]
    for folder in (lookups, batch_in):
        _write(folder, "oil_prices.parquet", prices, ["date", "dcoilwtico"], {"dcoilwtico": "float64"})
    for i, rows in enumerate(FILES[:2], start=1):
        _sales_file(source, f"sales-{i}.parquet", rows)
    refresh_wide(spark, source, lookups, target)
    expected = run_etl(spark, batch_in, os.path.join(root, "etl")).prepared.wide.collect()
    assert_rows_match(read_wide(spark, target).collect(), expected)


def test_upsert_keeps_latest_restatement_and_is_repeatable(spark):
    root, source, _, batch_in = _setup()
    table, quarantine = os.path.join(root, "t"), os.path.join(root, "q")
    raw = read_table(spark, os.path.join(batch_in, "daily_sales.parquet"), "daily_sales")
    first = raw.where("id <= 3")
    upsert_sales(first, table, quarantine)
    upsert_sales(raw, table, quarantine)
    again = upsert_sales(raw, table, quarantine).collect()
    once = latest_per_key(
        read_table(spark, os.path.join(batch_in, "daily_sales.parquet"), "daily_sales")
        .selectExpr("id", "try_to_date(date, 'yyyy-M-d') as date", "store_nbr", "family", "sales", "onpromotion")
        .where("date is not null and store_nbr is not null and family is not null")
    ).collect()
    assert_rows_match(again, once)
    keys = {(r.date.isoformat(), r.store_nbr, r.family): r.id for r in again}
    assert keys[("2020-01-01", 1, "A")] == 7 and ("2020-01-02", 1, "b") in keys
    bad = sorted(r.id for r in read_quarantine(spark, quarantine).collect())
    assert bad == [4, 5]


def test_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    schema = "id long, date string, store_nbr long, family string, sales double, onpromotion long"
    table, aside = tmp_path / "table", str(tmp_path / "aside")
    first = [(1, "2017-01-05", 1, "A", 1.0, 0), (2, "2017-02-05", 1, "A", 2.0, 0), (3, "n/a", 1, "A", 3.0, 0)]
    upsert_sales(spark.createDataFrame(first, schema), str(table), aside)
    before = {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}
    restated = [(4, "2017-02-05", 1, "A", 5.0, 0), (3, "n/a", 1, "A", 3.0, 0)]
    merged = upsert_sales(spark.createDataFrame(restated, schema), str(table), aside)
    assert {(r.id, r.sales) for r in merged.collect()} == {(1, 1.0), (4, 5.0)}
    assert {p: p.stat().st_mtime_ns for p in before} == before
    assert {p.name for p in (table / "data" / "version=2").glob("month=*")} == {"month=2017-02"}
    assert read_quarantine(spark, aside).count() == 1
