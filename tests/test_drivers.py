"""Driver effects against a least-squares fit with a column for every store, weekday and year."""

import datetime as dt

import numpy as np
import pytest

from salesflow.plans.analytics.drivers import sales_driver_effects

SCHEMA = "family string, store_nbr double, date date, onpromotion double, dcoilwtico double, sales double"


def _fit(rows, holidays):
    column = lambda values: (np.array(values)[:, None] == sorted(set(values))).astype(float)
    constants = np.hstack([column([r[1] for r in rows]), column([r[2].weekday() for r in rows]), column([r[2].year for r in rows])])
    own = np.array([[r[3] > 0, r[2] in holidays, r[4] - 50] for r in rows], float)
    x, y = np.hstack([constants, own]), np.log1p([max(r[5], 0) for r in rows])
    rank, inverse = np.linalg.matrix_rank(x), np.linalg.pinv(x.T @ x)
    beta = inverse @ x.T @ y
    free, result = len(y) - rank, []
    for k in range(-3, 0):
        known = np.linalg.matrix_rank(np.delete(x, x.shape[1] + k, axis=1)) < rank
        variance = ((y - x @ beta) ** 2).sum() / free if free else None
        result.append((beta[k] if known else None, np.sqrt(variance * inverse[k, k]) if known and free else None))
    return result


def test_equals_a_fit_with_all_columns(spark):
    draw, first = np.random.default_rng(4), dt.date(2015, 11, 1)
    days = [first + dt.timedelta(i) for i in range(0, 150, 3)]
    holidays, oil = set(days[::7]), {d: round(50 + 9 * np.sin(i / 5), 2) for i, d in enumerate(days)}
    rows = []
    for family, promoted in (("A", 0.3), ("never promoted", 0.0), ("always promoted", 1.0)):
        for store in range(1, 8):
            for d in draw.choice(days, 40, replace=False):
                sales = round(float(draw.gamma(2, 20)), 1) - 3
                rows.append((family, float(store), d, float(draw.random() < promoted), float(oil[d]), sales))
    rows += [("few rows", 1.0, days[0], 1.0, 50.0, 3.0), ("few rows", 2.0, days[1], 0.0, 51.0, 4.0)]
    dates = spark.createDataFrame([(d,) for d in holidays], "date date")
    found = {(r.family, r.driver): r for r in sales_driver_effects(spark.createDataFrame(rows, SCHEMA), dates).collect()}
    assert len(found) == 12
    for family in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == family]
        for driver, (effect, error) in zip(("promotion", "holiday", "oil"), _fit(own, holidays)):
            got = found[family, driver]
            assert got.n_rows == len(own)
            for value, expected in ((got.effect, effect), (got.std_error, error)):
                assert value is None if expected is None else value == pytest.approx(expected, rel=1e-6, abs=1e-9)
