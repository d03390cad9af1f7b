"""CSV exports: cells, malformed lines, the ledger of deliveries and the ETL on good rows alone."""

import datetime as dt

from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.plans.etl import run_etl
from salesflow.schemas import RAW_SCHEMAS
from salesflow.sinks.releases import read_published
from salesflow.sources import exports
from salesflow.streaming.deliveries import follow_deliveries, read_ledger

from .helpers import assert_rows_match, data_dir

LINES = "line_id long, table_name string, file_name string, arrived_at timestamp, line string"
SALES_HEADER = "id,date,store_nbr,family,sales,onpromotion"


def lines(spark, rows, start=0):
    """Lines (table, file, text) in the order given; the texts are made up for the tests."""
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(start + i, t, f, at, text) for i, (t, f, text) in enumerate(rows)], LINES)


def test_cells(spark):
    cases = {
        "a,b": ["a", "b"], ",a,": [None, "a", None], '"a,b",c': ["a,b", "c"], '"say ""x""",1': ['say "x"', "1"],
        '"a"b,c': ['"a"b', "c"], 'x"y,z': ['x"y', "z"], "": [None], '""""': ['"'], " a , b": [" a ", " b"],
    }
    got = spark.createDataFrame([(k,) for k in cases], "line string").select("line", exports.split_cells(F.col("line"))).collect()
    assert {r[0]: r[1] for r in got} == cases


def test_malformed_lines_are_set_apart(spark):
    good = ["1,2017-01-01,3,A,5.5,0", "2,n/a,,,,", "-3,x,1,B,-7,1"]
    bad = ["1,2017-01-01,3,A,5.5", "1,2017-01-01,3,A,5.5,0,", "x,,,,,", "1,,3.0,A,1,0", "1,,3,A,1.,0", "1,,3,A,1e3,0", "1,, 3,A,1,0",
           "99999999999999999999,,3,A,1,0", ""]
    table = lines(spark, [("daily_sales", "f", t) for t in [SALES_HEADER, *good, *bad, SALES_HEADER]])
    assert [r.line for r in exports.bad_lines(table).orderBy("line_id").collect()] == bad
    assert [tuple(r) for r in exports.export_sizes(table).collect()] == [("daily_sales", 1, 6, len(good), len(bad))]
    rows = {r.id: r for r in exports.export_table(table, "daily_sales").collect()}
    assert tuple(rows[1]) == (1, "2017-01-01", 3, "A", 5.5, 0) and rows[2].sales is None and rows[-3].sales == -7


def test_ledger_is_the_same_in_any_batches(spark, tmp_path):
    a, b, c = "1,2017-01-01,3,A,5,0", '1,2017-01-01,3,"A",5,0', "2,,3,A,5,0"
    rows = [("daily_sales", "one", t) for t in (SALES_HEADER, a, a, "bad")] + [("daily_sales", "two", t) for t in (SALES_HEADER, b, c)]
    rows += [("daily_sales", "empty", SALES_HEADER), ("oil_prices", "oil", "2017-01-01,")]
    expected = {("one", 1, 1, 1), ("two", 1, 1, 0), ("empty", 0, 0, 0), ("oil", 1, 0, 0)}
    for cuts in ([0, len(rows)], [0, 2, 3, 5, len(rows)]):
        source, target = tmp_path / f"in{len(cuts)}", str(tmp_path / f"out{len(cuts)}")
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            lines(spark, rows[start:end], start).coalesce(1).write.mode("append").parquet(str(source))
            follow_deliveries(spark, str(source), target)
        assert {tuple(r)[1:] for r in read_ledger(spark, target).collect()} == expected


def test_ledger_starts_with_any_batch(spark, tmp_path):
    """A first batch without a good row, and a restart after it; the bad lines are made up for the test."""
    for name, first, expected in (("header", SALES_HEADER, (1, 0, 0)), ("bad", "not a record", (1, 0, 1)), ("good", "2,,3,A,5,0", (2, 0, 0))):
        source, target = str(tmp_path / name), str(tmp_path / f"{name}-ledger")
        for i, text in enumerate((first, "1,2017-01-01,3,A,5,0")):
            lines(spark, [("daily_sales", "f", text)], i).coalesce(1).write.mode("append").parquet(source)
            follow_deliveries(spark, source, target)
            follow_deliveries(spark, source, target)
        assert [tuple(r)[2:] for r in read_ledger(spark, target).collect()] == [expected]


def test_tables_from_lines_give_the_same_wide_table(spark, tmp_path):
    folder = data_dir("sf0.001")
    table = spark.read.parquet(f"{folder}/csv_exports.parquet")
    raw = exports.export_catalog(table)
    for name in RAW_SCHEMAS:
        rows = raw[name].orderBy("_row_order") if name == "holiday_events" else raw[name]
        rows.select(*RAW_SCHEMAS[name].names).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = run_etl(spark, str(tmp_path), f"{tmp_path}/out").prepared.wide.collect()
    got = jobs.etl_from_csv(spark, folder, f"{tmp_path}/csv")
    assert len(expected) > 0
    assert_rows_match(got.collect(), expected)
    assert spark.read.parquet(f"{tmp_path}/csv/bad_lines").count() == exports.bad_lines(table).count() > 0


def test_csv_files_leave_malformed_lines_out(spark, tmp_path):
    """CSV files of all tables, two of them with lines damaged for the test."""
    folder, damaged = data_dir("sf0.001"), {"daily_sales": ["7,2017-01-01,3,A,ERR,0", "8,2017-01-01,3,A"], "oil_prices": ["2017-01-02,-"]}
    for name, schema in RAW_SCHEMAS.items():
        rows = spark.read.parquet(f"{folder}/{name}.parquet").toPandas().astype({f.name: "Int64" for f in schema if f.dataType.typeName() == "long"})
        text = rows.to_csv(index=False) + "".join(f"{line}\n" for line in damaged.get(name, []))
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    result = run_etl(spark, str(tmp_path), f"{tmp_path}/out", fmt="csv")
    bad = read_published(spark, f"{tmp_path}/out", "malformed_lines").collect()
    assert sorted((r.table_name, r.line) for r in bad) == sorted((name, line) for name, lines in damaged.items() for line in lines)
    assert_rows_match(result.prepared.wide.collect(), jobs.etl_build_wide(spark, folder).collect())
