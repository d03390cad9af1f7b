"""Level shifts and similar stores against searches over all cuts and all paths."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from salesflow.plans.analytics import levels

SCHEMA = "id long, date date, store_nbr long, family string, sales double, onpromotion long"


def _cost(y, starts):
    price = 3 * np.mean(np.diff(y) ** 2) / 2 * math.log(len(y)) if len(y) > 1 else 0.0
    return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(y, starts[1:]))


def test_best_cut_of_all(monkeypatch):
    monkeypatch.setattr(levels, "SHORTEST", 3)
    draw = np.random.default_rng(2)
    for n in range(1, 15):
        for _ in range(8):
            y = draw.integers(0, 4, n).astype(float) + 6 * (np.arange(n) > draw.integers(n))
            cuts = [[0, *c] for k in range(n // 3 + 1) for c in itertools.combinations(range(3, n - 2), k)]
            cuts = [c for c in cuts if all(b - a >= 3 for a, b in zip(c, c[1:]))]
            best = min(cuts, key=lambda c: (round(_cost(y, c), 9), len(c), c))
            assert levels.level_starts(y) == best


def test_planted_shift_and_flat_series(spark):
    first = dt.date(2020, 1, 1)
    rows = [(i, first + dt.timedelta(i), 1, "A", (10.0 if i < 60 else 25.0) + i % 3, 0) for i in range(120)]
    rows += [(i, first + dt.timedelta(i), 2, "A", 5.3, 0) for i in range(100)] + [(1, first, 3, "A", None, 0)]
    found = levels.sales_level_shifts(spark.createDataFrame(rows, SCHEMA)).orderBy("store_nbr", "start_date").collect()
    assert [(r.store_nbr, (r.start_date - first).days, (r.end_date - first).days) for r in found] == [(1, 0, 59), (1, 60, 119), (2, 0, 99), (3, 0, 0)]
    assert found[0].change_pct is None and found[1].change_pct == pytest.approx(15 / 11 * 100) and found[3].avg_sales == 0


def _warped(a, b):
    best = {(0, 0): (a[0] - b[0]) ** 2}
    for i, j in itertools.product(range(len(a)), range(len(b))):
        if (i, j) != (0, 0) and abs(i - j) <= 4:
            best[i, j] = (a[i] - b[j]) ** 2 + min(best.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return best[len(a) - 1, len(b) - 1]


def test_similar_stores_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(levels, "BLOCK", 12)
    draw, monday = random.Random(1), dt.date(2020, 1, 6)
    weekly = {store: [round(50 + 40 * math.sin((w + store % 5) / 3) + draw.gauss(0, 9), 1) for w in range(20)] for store in range(1, 31)}
    weekly[31], weekly[32] = [7.0] * 20, [3 * x for x in weekly[4]]
    rows = [(1, monday + dt.timedelta(7 * w + 2), s, "A", x, 0) for s, xs in weekly.items() for w, x in enumerate(xs)]
    rows += [(1, monday - dt.timedelta(3), 1, "A", 999.0, 0), (1, monday + dt.timedelta(144), 2, "A", 999.0, 0), (1, monday + dt.timedelta(139), 2, "B", 0.0, 0)]
    found = {}
    for r in levels.similar_stores(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.store_nbr, {})[r["rank"]] = r.similar_store_nbr, r.distance
    curves = {s: (np.array(xs) - np.mean(xs)) / np.std(xs) for s, xs in weekly.items() if s != 31}
    assert set(found) == set(curves)
    for s, near in found.items():
        best = sorted((round(_warped(curves[s], c), 9), o) for o, c in curves.items() if o != s)[:5]
        assert [near[k][1] for k in range(1, 6)] == pytest.approx([d for d, _ in best], abs=1e-6)
        assert s != 4 or near[1][0] == 32


def test_paths_of_many_pairs_are_followed_together(monkeypatch):
    monkeypatch.setattr(levels, "TOGETHER", 4)
    ones, others = np.random.default_rng(3).normal(size=(2, 11, 15))
    assert levels.warped_distances(ones, others) == pytest.approx([_warped(a, b) for a, b in zip(ones, others)])
    around = levels.surroundings(others)
    for one in ones:
        assert (levels.lower_bounds(one, *around) <= levels.warped_distances(np.tile(one, (11, 1)), others) + 1e-9).all()
