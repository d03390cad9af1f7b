import datetime as dt

from salesflow.operators.timeseries import densify_calendar, interpolate_linear, repair_daily_series

D = dt.date


def _series(spark, rows):
    return spark.createDataFrame(rows, "date date, p double")


def _run(df):
    return {r["date"]: r["p"] for r in df.collect()}


def test_weekend_gap_interpolates_by_day(spark):
    s = _series(spark, [(D(2013, 1, 4), 93.12), (D(2013, 1, 7), 93.20)])
    got = _run(interpolate_linear(densify_calendar(s), "p"))
    assert abs(got[D(2013, 1, 5)] - 93.146667) < 1e-6 and abs(got[D(2013, 1, 6)] - 93.173333) < 1e-6


def test_gap_with_null_price_and_leading_null(spark):
    s = _series(spark, [(D(2013, 1, 1), None), (D(2013, 1, 2), 93.14), (D(2013, 1, 18), 95.61),
                        (D(2013, 1, 21), None), (D(2013, 1, 22), 96.09)])
    got = _run(repair_daily_series(s, "p"))
    assert len(got) == 22
    assert got[D(2013, 1, 1)] == 93.14
    for day, want in ((19, 95.73), (20, 95.85), (21, 95.97)):
        assert abs(got[D(2013, 1, day)] - want) < 1e-9


def test_two_nulls_then_weekend(spark):
    s = _series(spark, [(D(2017, 6, 30), 46.02), (D(2017, 7, 3), None), (D(2017, 7, 4), None), (D(2017, 7, 5), 45.11)])
    got = _run(repair_daily_series(s, "p"))
    for day, want in ((D(2017, 7, 1), 45.838), (D(2017, 7, 2), 45.656), (D(2017, 7, 3), 45.474), (D(2017, 7, 4), 45.292)):
        assert abs(got[day] - want) < 1e-9


def test_interpolation_leaves_ends_null_and_keeps_known_points(spark):
    s = _series(spark, [(D(2020, 1, 1), None), (D(2020, 1, 2), 1.0), (D(2020, 1, 3), None), (D(2020, 1, 4), 3.0),
                        (D(2020, 1, 5), None)])
    got = _run(interpolate_linear(s, "p"))
    assert [got[D(2020, 1, d)] for d in range(1, 6)] == [None, 1.0, 2.0, 3.0, None]


def test_trailing_gap_takes_last_price_and_repeats_count_once(spark):
    s = _series(spark, [(D(2020, 1, 1), 1.0), (D(2020, 1, 1), 1.0), (D(2020, 1, 3), None), (None, 9.0)])
    got = repair_daily_series(s, "p").collect()
    assert sorted((r["date"], r["p"]) for r in got) == [(D(2020, 1, 1), 1.0), (D(2020, 1, 2), 1.0), (D(2020, 1, 3), 1.0)]


def test_interpolation_is_the_same_for_any_partitioning(spark):
    rows = [(D(2020, 1, 1) + dt.timedelta(days=i), (None if i % 3 else float(i))) for i in range(200)]
    s = _series(spark, rows)
    a = sorted(interpolate_linear(s, "p").collect())
    b = sorted(interpolate_linear(s.repartition(7), "p").collect())
    assert a == b
