"""Hand-worked cases for the analyses, on small wide tables built here."""

import datetime as dt

from salesflow.operators.joins import event_window_join
from salesflow.plans.analytics import baskets, holidays, promotions, sales, stores

D = dt.date
WIDE = (
    "id bigint, date date, store_nbr double, family string, sales double, onpromotion double, city string, "
    "state string, store_type string, cluster bigint, transactions double, dcoilwtico double, holiday_type string, "
    "locale string, locale_name string, description string, transferred boolean"
)


def _wide(spark, rows):
    full = [
        (i, d, s, f, v, p, "C", "S", "A", 1, t, 50.0, "Normal", "National", "Ecuador", "Sin feriado", False)
        for i, (d, s, f, v, p, t) in enumerate(rows)
    ]
    return spark.createDataFrame(full, WIDE)


def test_ticket_counts_store_day_per_family_row_or_once(spark):
    wide = _wide(spark, [(D(2020, 1, 1), 1.0, "A", 30.0, 0.0, 10.0), (D(2020, 1, 1), 1.0, "B", 70.0, 0.0, 10.0),
                         (D(2020, 1, 1), 2.0, "A", 5.0, 0.0, 0.0)])
    per_row = baskets.store_avg_ticket(baskets.store_sales_transactions(wide)).collect()
    assert [(r.store_nbr, r.total_transactions, r.avg_ticket) for r in per_row] == [(1.0, 20.0, 5.0)]
    once = baskets.store_avg_ticket_once(wide).collect()
    assert [(r.store_nbr, r.total_transactions, r.avg_ticket) for r in once] == [(1.0, 10.0, 10.0)]


def test_holiday_sensitivity_rounds_means_before_the_change(spark):
    hol = D(2020, 5, 1)
    wide = _wide(spark, [(hol, 1.0, "A", 2.0, 0.0, 1.0), (D(2020, 5, 2), 1.0, "A", 1.0, 0.0, 1.0),
                         (D(2020, 5, 3), 1.0, "A", 1.012, 0.0, 1.0), (D(2020, 5, 4), 1.0, "B", 3.0, 0.0, 1.0)])
    dates = spark.createDataFrame([(hol,)], "date date")
    rounded = {r.family: r for r in holidays.holiday_sensitivity(wide, dates).collect()}
    assert (rounded["A"].holiday_avg, rounded["A"].normal_avg, rounded["A"].change_pct) == (2.0, 1.01, 98.02)
    assert rounded["B"].holiday_avg is None and rounded["B"].change_pct is None
    exact = {r.family: r for r in holidays.holiday_sensitivity_exact(wide, dates).collect()}
    assert set(exact) == {"A"} and exact["A"].normal_avg == 1.006 and exact["A"].change_pct == 98.81


def test_promo_uplift_needs_both_statuses(spark):
    wide = _wide(spark, [(D(2020, 1, 1), 1.0, "A", 5.85, 0.0, 1.0), (D(2020, 1, 2), 1.0, "A", 13.24, 2.0, 1.0),
                         (D(2020, 1, 1), 1.0, "B", 4.0, None, 1.0)])
    comp = promotions.promo_comparison(wide)
    assert {(r.family, r.promo_status) for r in comp.collect()} == {
        ("A", "Sin promoción"), ("A", "Con promoción"), ("B", "Sin promoción")}
    up = promotions.promo_uplift(comp).collect()
    assert [(r.family, r.no_promo_avg, r.promo_avg, r.change_pct) for r in up] == [("A", 5.85, 13.24, 126.32)]
    assert promotions.promo_mean_uplift(promotions.promo_uplift(comp)).first()[0] == 126.32


def test_overlapping_holiday_windows_repeat_the_sale(spark):
    sale = spark.createDataFrame([(1, D(2016, 2, 11))], "id bigint, date date")
    dates = spark.createDataFrame([(D(2016, 2, 11),), (D(2016, 2, 12),)], "date date")
    pairs = sorted((r.holiday_date, r.day_offset) for r in event_window_join(sale, dates).collect())
    assert pairs == [(D(2016, 2, 11), 0), (D(2016, 2, 12), -1)]


def test_family_share_and_extremes(spark):
    wide = _wide(spark, [(D(2020, 1, 1), float(s), f, v, 0.0, 1.0)
                         for s, f, v in [(1, "A", 30.0), (2, "B", 10.0), (3, "A", 60.0), (4, "C", 0.0)]])
    share = sales.family_sales_share(wide).collect()
    assert [(r.family, r.total_sales, r.share_pct) for r in share] == [("A", 90.0, 90.0), ("B", 10.0, 10.0), ("C", 0.0, 0.0)]
    ext = sales.store_sales_extremes(sales.store_sales_ranking(wide), k=2).collect()
    assert [(r.side, r.store_nbr) for r in ext] == [("top", 3.0), ("top", 1.0), ("bottom", 4.0), ("bottom", 2.0)]


def test_the_finest_totals_of_the_cube_are_not_grouped_again(spark):
    wide = _wide(spark, [(D(2020, 1, 1), 1.0, "A", 2.0, 0.0, 1.0), (D(2020, 1, 9), 1.0, "A", None, 0.0, 1.0), (D(2020, 2, 1), 1.0, "A", 3.0, 0.0, 1.0)])
    cube = stores.sales_cube(wide)
    finest = cube.where("time_level = 'month' AND place_level = 'store' AND by_family").orderBy("month")
    assert [(r.month, r.total_sales, r.n_rows) for r in finest.collect()] == [(1, 2.0, 2), (2, 3.0, 1)]
    assert cube.groupBy("time_level", "place_level", "by_family").count().count() == 24
    expand = next(x for x in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand [" in x)
    assert expand.split("]], [")[0].count("], [") == 22
