import datetime as dt

from pyspark.sql import functions as F

from salesflow.operators.cleaning import (
    drop_duplicate_rows,
    fill_constants,
    first_per_key,
    impute_by_type,
    impute_median,
    impute_mode,
    standardize_dates,
)
from salesflow.schemas import ROW_ORDER


def test_standardize_dates_passes_tables_without_dates(spark):
    df = spark.createDataFrame([(1, "x")], "a bigint, b string")
    assert standardize_dates(df).collect() == df.collect()


def test_drop_duplicates_treats_nulls_as_equal_and_text_exactly(spark):
    df = spark.createDataFrame(
        [(1, "2015-3-7", None), (1, "2015-3-7", None), (1, "2015-03-07", None), (2, "2015-3-7", "a"), (2, "2015-3-7", "A")],
        "id bigint, d string, f string",
    )
    assert drop_duplicate_rows(df).count() == 4


def test_drop_duplicates_keeps_first_in_file_order(spark):
    df = spark.createDataFrame([("x", 5), ("y", 1), ("x", 2)], "v string, o bigint").withColumnRenamed("o", ROW_ORDER)
    got = sorted(drop_duplicate_rows(df).collect())
    assert [(r["v"], r[ROW_ORDER]) for r in got] == [("x", 2), ("y", 1)]


def test_first_per_key_takes_the_earliest_row_and_groups_null_keys(spark):
    d = dt.date(2014, 6, 25)
    rows = [(d, "Local", 3), (d, "National", 1), (None, "A", 9), (None, "B", 4), (dt.date(2015, 1, 1), "X", 2)]
    df = spark.createDataFrame(rows, f"date date, locale string, {ROW_ORDER} bigint")
    got = {r["date"]: r["locale"] for r in first_per_key(df, "date").collect()}
    assert got == {d: "National", None: "B", dt.date(2015, 1, 1): "X"}


def test_impute_median_widens_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n bigint")
    out = impute_median(df, ["n"])
    assert dict(out.dtypes)["n"] == "double"
    assert [r[0] for r in out.collect()] == [1.0, 2.0, 1.5]


def test_impute_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "f string")
    assert [r[0] for r in impute_mode(df, ["f"]).collect()] == ["b", "a", "b", "a", "a", "a", "a"]


def test_impute_by_type_fills_each_column_by_its_policy(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    df = spark.createDataFrame(
        [(1, d2, 10, True), (2, d1, None, None), (3, None, 30, True), (4, d1, 20, False)],
        "id bigint, date date, n bigint, flag boolean",
    )
    report = []
    out = impute_by_type(df, widen=("n",), report=report)
    assert dict(out.dtypes)["n"] == "double" and dict(out.dtypes)["id"] == "bigint"
    rows = {r["id"]: r for r in out.collect()}
    assert rows[2]["n"] == 20.0 and rows[3]["date"] == d1 and rows[2]["flag"] is True
    assert {e["column_name"] for e in report} == {"date", "n", "flag"}


def test_fill_constants_uses_the_defaults(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None, None, 5.0)],
        "transactions double, onpromotion double, holiday_type string, locale string, locale_name string, "
        "description string, transferred boolean, dcoilwtico double",
    )
    r = fill_constants(df).first()
    assert (r.transactions, r.onpromotion, r.holiday_type, r.locale, r.locale_name, r.description, r.transferred) == (
        0.0, 0.0, "Normal", "National", "Ecuador", "Sin feriado", False)
    assert r.dcoilwtico == 5.0
    empty_oil = spark.createDataFrame([(None,)], "dcoilwtico double")
    assert fill_constants(empty_oil).first()[0] is None


def test_cleaning_twice_equals_cleaning_once(spark):
    df = spark.createDataFrame(
        [(1, "2015-1-2", "A", None), (1, "2015-1-2", "A", None), (2, "bad", None, 3.0), (3, "2015-01-02", "A", 5.0)],
        "id bigint, date string, f string, x double",
    )
    once = impute_by_type(drop_duplicate_rows(standardize_dates(df)))
    twice = impute_by_type(drop_duplicate_rows(once))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("x").isNull() | F.col("date").isNull() | F.col("f").isNull()).count() == 0
