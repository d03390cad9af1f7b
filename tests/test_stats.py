import random

import pytest

from salesflow.functions import stats


def _expected_median(vals):
    nn = sorted(v for v in vals if v is not None)
    if not nn:
        return None
    lo, hi = nn[(len(nn) - 1) // 2], nn[len(nn) // 2]
    return lo if lo == hi else (lo + hi) / 2


@pytest.mark.parametrize("direct_rows", [20, 50_000])
def test_exact_median_matches_sorting(spark, monkeypatch, direct_rows):
    monkeypatch.setattr(stats, "_DIRECT_READ_ROWS", direct_rows)
    monkeypatch.setattr(stats, "_ACCURACY", 50)
    rng = random.Random(7)
    cases = {
        "gauss": [rng.gauss(0, 1000) for _ in range(2001)],
        "even": [rng.gauss(5, 3) for _ in range(2000)] + [None] * 5,
        "kg": [round(rng.expovariate(0.01), 3) for _ in range(1500)],
        "edge": [-0.0, 0.0, 5e-324, -5e-324, 1e-310, float("inf"), float("-inf"), 1.0, 2.0, 3.0],
        "ties": [3.0] * 100 + [1.0] * 99,
        "zeros": [0.0] * 300 + [float(i) for i in range(1, 200)],
        "two_values": [0.0] * 250 + [1.0] * 250,
        "wide": [rng.choice([-1, 1]) * rng.random() * 10 ** rng.randint(-300, 300) for _ in range(1000)],
    }
    for name, vals in cases.items():
        df = spark.createDataFrame([(v,) for v in vals], "x double")
        assert stats.exact_medians(df, ["x"])["x"] == _expected_median(vals), name


def test_exact_median_several_columns_and_all_null(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, None, None), (None, None, 4.0), (4, None, 8.0)],
                               "a bigint, b double, c double")
    got = stats.exact_medians(df, ["a", "b", "c"])
    assert got == {"a": 2.0, "b": None, "c": 4.0}


def test_approx_median_rank_error_within_one_percent(spark):
    rng = random.Random(3)
    vals = [rng.lognormvariate(3, 1.5) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    m = stats.approx_medians(df, ["x"])["x"]
    n = len(vals)
    assert sum(v <= m for v in vals) >= 0.49 * n and sum(v >= m for v in vals) >= 0.49 * n


def test_modes_tie_to_smallest_and_ignore_nulls(spark):
    df = spark.createDataFrame(
        [("b", 2.0), ("a", 1.0), ("b", 1.0), ("a", 2.0), (None, None), (None, None), (None, None)],
        "f string, x double",
    )
    assert stats.modes(df, ["f", "x"]) == {"f": "a", "x": 1.0}
    empty = spark.createDataFrame([(None,)], "f string")
    assert stats.modes(empty, ["f"]) == {"f": None}
