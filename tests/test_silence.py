"""Silent stores: alerts while files arrive in any order, late rows, and restarts."""

import datetime as dt

import pytest

from salesflow.streaming.silence import read_alerts, read_silent_stores, watch_stores

SCHEMA = "id long, date string, store_nbr long, family string, sales double, onpromotion long"
DAY = lambda n: f"2020-1-{n}"


def _file(spark, folder, sent):
    rows = [(1, day, store, "A", None, 0) for store, day in sent]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _runs(df):
    return {(r.store_nbr, r.first_day.day, r.last_day.day, r.n_days, r.ongoing) for r in df.collect()}


FILES = [
    [(1, DAY(1)), (1, DAY(2)), (2, DAY(2)), (None, DAY(9)), (3, "n/a")],
    [(1, DAY(6)), (1, DAY(6))],
    [(2, DAY(4)), (3, DAY(8)), (2, DAY(4))],
    [(1, DAY(4)), (3, DAY(5)), (2, DAY(3))],
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0]])
def test_late_rows_correct_alerts(spark, tmp_path, order):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    for number, i in enumerate(order):
        _file(spark, source, FILES[i])
        watch_stores(spark, source, target)
        if order[0] == 0 and number == 1:  # the other store is ahead by four days
            assert _runs(read_silent_stores(spark, target)) == {(1, 3, 5, 3, False), (2, 3, 6, 4, True)}
    watch_stores(spark, source, target)  # a restart without new files
    sent = {(store, int(day.rsplit("-", 1)[1])) for rows in FILES for store, day in rows if store and day != "n/a"}
    silent = {(s, d) for s in (1, 2, 3) for d in range(min(x for o, x in sent if o == s), 9) if (s, d) not in sent}
    runs = _runs(read_silent_stores(spark, target))
    assert {(s, d) for s, a, b, *_ in runs for d in range(a, b + 1)} == silent
    assert all(n == b - a + 1 and ongoing == (b == 8) for _, a, b, n, ongoing in runs)
    assert all((s, a - 1) in sent for s, a, *_ in runs)
    if order[0] == 0:
        withdrawn = {(r.store_nbr, r.first_day) for r in read_alerts(spark, target).where("change = 'withdrawn'").collect()}
        assert (1, dt.date(2020, 1, 3)) in withdrawn
