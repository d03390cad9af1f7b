import datetime as dt

from salesflow.operators.quality import (
    duplicate_stats,
    null_profile,
    quality_report,
    residual_nulls,
    table_shape,
    validate_table,
)


def test_null_and_duplicate_profile_of_the_worked_example(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a bigint, b bigint")
    nulls = null_profile({"t": df}).collect()
    assert [(r.table_name, r.column_name, r.n_nulls, r.null_pct) for r in nulls] == [("t", "b", 2, 66.67)]
    dup = duplicate_stats({"t": df}).first()
    assert (dup.n_rows, dup.n_duplicates, dup.duplicate_pct) == (3, 1, 33.33)


def test_empty_table_has_null_duplicate_share(spark):
    df = spark.createDataFrame([], "a bigint")
    dup = duplicate_stats({"t": df}).first()
    assert (dup.n_rows, dup.n_duplicates, dup.duplicate_pct) == (0, 0, None)


def test_quality_report_shape_types_and_null_order(spark):
    df = spark.createDataFrame(
        [(1, None, None, dt.date(2020, 1, 1)), (2, "x", None, None), (2, "x", None, None)],
        "a bigint, b string, c double, d date",
    )
    r = quality_report({"t": df}).first()
    assert (r.table_name, r.n_rows, r.n_columns, r.n_duplicates, r.duplicate_pct) == ("t", 3, 4, 1, 33.33)
    assert r.dtypes == {"a": "bigint", "b": "string", "c": "double", "d": "date"}
    assert [(e.column_name, e.n_nulls, e.null_pct) for e in r.nulls] == [("c", 3, 100.0), ("d", 2, 66.67), ("b", 1, 33.33)]


def test_table_shape_lists_columns_in_order(spark):
    df = spark.createDataFrame([(1, "a", True)], "x bigint, y string, z boolean")
    rows = table_shape({"t": df}).orderBy("position").collect()
    assert [(r.column_name, r.position, r.data_type, r.n_rows, r.n_columns) for r in rows] == [
        ("x", 1, "bigint", 1, 3), ("y", 2, "string", 1, 3), ("z", 3, "boolean", 1, 3)]


def test_validate_and_residual_nulls(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 2), None), (1, dt.date(2020, 1, 2), None), (2, dt.date(2020, 1, 1), "x")],
        "id bigint, date date, city string",
    )
    v = validate_table(df).first()
    assert (v.n_rows, v.n_columns, v.n_duplicates, v.min_date, v.max_date) == (3, 3, 1, dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    assert [(e.column_name, e.n_nulls) for e in v.nulls] == [("city", 2)]
    assert [(r.column_name, r.n_nulls) for r in residual_nulls(df).collect()] == [("city", 2)]
