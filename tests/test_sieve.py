"""Repeated rows are found by their hashes, so rows without a copy are not shuffled as a whole."""

from salesflow.operators.cleaning import drop_duplicate_rows
from salesflow.operators.quality import distinct_rows_profile
from salesflow.operators.sieve import mark_repeats
from salesflow.plans.etl import unify_star

SCHEMA = "id long, name string, amount double"
ROWS = [(i, f"n{i % 7}" if i % 5 else None, i / 4) for i in range(2000)]
COPIES = [ROWS[3], ROWS[3], ROWS[10], (5000, None, None), (5000, None, None), (6000, "x", 0.0), (6000, "x", -0.0)]


def test_all_repeated_rows_are_marked_and_few_others(spark):
    marked = mark_repeats(spark.createDataFrame(ROWS + COPIES, SCHEMA)).where("_may_repeat").collect()
    assert sorted(r.id for r in marked if r.id in (3, 10, 5000, 6000)) == [3, 3, 3, 10, 10, 5000, 5000, 6000, 6000]
    assert len(marked) < 20


def test_one_copy_of_each_row_is_kept(spark):
    df = spark.createDataFrame(ROWS + COPIES, SCHEMA)
    assert sorted(r.id for r in drop_duplicate_rows(df).collect()) == [*range(2000), 5000, 6000]
    profile = distinct_rows_profile(df, df.columns).first()
    assert (profile.n_rows, profile._distinct, profile._nulls_1) == (2007, 2002, 400 + 1 + 2)


def test_rows_are_compared_only_after_the_marks(spark):
    plan = drop_duplicate_rows(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "bitmap_construct_agg" in plan


def test_sales_meet_the_store_traffic_while_they_are_narrow(spark):
    frame = lambda schema: spark.createDataFrame([], schema)
    joined = unify_star({
        "daily_sales": frame("id long, date date, store_nbr double, family string, sales double, onpromotion double"),
        "stores": frame("store_nbr long, city string, state string, type string, cluster long"),
        "daily_transactions": frame("date date, store_nbr long, transactions double"),
        "oil_prices": frame("date date, dcoilwtico double"),
        "holiday_events": frame("date date, type string, locale string, locale_name string, description string, transferred boolean, _row_order long"),
    })
    joins = [x for x in joined._jdf.queryExecution().analyzed().toString().splitlines() if "Join LeftOuter" in x]
    assert len(joins) == 4 and "date#" in joins[-1] and "store_nbr#" in joins[-1]
