import datetime as dt

from pyspark.sql import functions as F

from salesflow.functions.expressions import change_pct, parse_date_text, pct_change_expr, pearson, round_half_away


def test_parse_date_text_accepts_padding_and_rejects_everything_else(spark):
    texts = ["2013-01-05", "2013-1-5", "2013-02-30", "x", "2014-13-01", " 2015-03-07", "2015-03-07 ",
             "31/12/2015", "2015.06.02", "n/a", None, "2015-003-07", "12015-1-1"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_date_text("d")).collect()]
    jan5 = dt.date(2013, 1, 5)
    assert got == [jan5, jan5] + [None] * 11


def test_round_half_away_rounds_the_stored_double(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x") * 100, 0)).collect()]
    assert got[:4] == [100.0, 250.0, -250.0, 13.0] and got[4] is None
    two = [r[0] for r in df.select(round_half_away("x")).collect()]
    # 1.005 is stored just below the half, so it rounds down; 0.125 is exact and rounds away.
    assert two[:4] == [1.0, 2.5, -2.5, 0.13]


def test_pct_change_and_change_pct(spark):
    df = spark.createDataFrame([(110.0, 100.0), (99.0, 110.0), (5.0, 0.0), (5.0, None)], "a double, b double")
    got = [r[0] for r in df.select(pct_change_expr("a", "b")).collect()]
    assert abs(got[0] - 0.1) < 1e-12 and abs(got[1] + 0.1) < 1e-12 and got[2] is None and got[3] is None
    ex = spark.createDataFrame([(13.24, 5.85), (2.0, 1.0), (2.0, 1.004)], "p double, n double")
    assert [r[0] for r in ex.select(change_pct("p", "n")).collect()] == [126.32, 100.0, 99.2]


def test_pearson_is_null_for_constant_or_single_pair(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    assert const.agg(pearson("a", "b")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert one.agg(pearson("a", "b")).first()[0] is None
    lin = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5), (None, 1.0)], "a double, b double")
    r = lin.agg(pearson("a", "b")).first()[0]
    assert abs(r - lin.where("a is not null").agg(F.corr("a", "b")).first()[0]) < 1e-12
