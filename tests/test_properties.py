"""Properties checked against brute force on generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesflow import jobs
from salesflow.functions import stats
from salesflow.plans.analytics import baskets, holidays, sales

from .helpers import data_dir

values = st.lists(
    st.one_of(
        st.none(),
        st.sampled_from([0.0, -0.0, 1.0, 2.5, -3.0, math.inf, -math.inf]),
        st.floats(allow_nan=False, allow_infinity=False, width=64),
        st.integers(-5, 5).map(float),
    ),
    min_size=0,
    max_size=40,
)


def _median(vals):
    known = sorted(v for v in vals if v is not None)
    if not known:
        return None
    lo, hi = known[(len(known) - 1) // 2], known[len(known) // 2]
    return lo if lo == hi else (lo + hi) / 2


def _mode(vals):
    known = [v for v in vals if v is not None]
    if not known:
        return None
    counts = {}
    for v in known:
        counts[v] = counts.get(v, 0) + 1
    return min(counts, key=lambda v: (-counts[v], v))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values)
def test_median_and_mode_match_brute_force(spark, monkeypatch, vals):
    # A tiny bracket limit makes the search narrow in several passes even on short lists.
    monkeypatch.setattr(stats, "_DIRECT_READ_ROWS", 3)
    monkeypatch.setattr(stats, "_ACCURACY", 20)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = stats.exact_medians(df, ["x"])["x"]
    want = _median(vals)
    assert (got is None and want is None) or got == want or (math.isnan(got) and math.isnan(want))
    mode = stats.modes(df, ["x"])["x"]
    want_mode = _mode(vals)
    assert mode == want_mode or (mode == 0.0 and want_mode == 0.0)


def test_results_do_not_depend_on_partitioning(spark):
    wide = jobs.etl_build_wide(spark, data_dir("sf0.001"))
    dates = jobs._holiday_dates(spark, data_dir("sf0.001"))
    for build in (sales.family_sales_share, sales.city_state_avg_sales, baskets.store_sales_transactions,
                  lambda w: holidays.holiday_window_profile(w, dates)):
        one = sorted((tuple(r) for r in build(wide.coalesce(1)).collect()), key=str)
        many = sorted((tuple(r) for r in build(wide.repartition(7)).collect()), key=str)
        assert one == many
