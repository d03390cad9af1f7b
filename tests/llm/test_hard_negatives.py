"""Hard negatives against a comparison of all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, block int, score double"


def _frame(spark, rows: list[tuple]):
    """The rows with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(*row, "x", 1, 0.5) for row in rows], SCHEMA).repartition(3)


def _brute_force(rows: list[tuple], is_anchor) -> set[tuple]:
    known = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            row = label, [int(np.floor(256 * x)) for x in vector]
            known[i] = min(known.get(i, row), row)
    found = set()
    for a in filter(is_anchor, known):
        score = {i: sum(x * y for x, y in zip(known[a][1], known[i][1])) for i in known if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if known[i][0] == known[a][0]][:5]:
            fits = [i for i in ranked if known[i][0] != known[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("width, copies", [(1, 0), (3, 150), (16, 40)])
def test_equals_comparing_all_rows(spark, monkeypatch, width, copies):
    monkeypatch.setattr(hard_negatives, "MIN_BLOCKS", 3)
    draw = random.Random(width)
    vector = lambda: [round(draw.gauss(0.1, 0.3), 1) for _ in range(width)]
    rows = [(i, vector(), draw.randrange(4)) for i in range(400)]
    rows += [(1000 + i, rows[8][1], draw.randrange(4)) for i in range(copies)]  # ties
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * width, [1e9] * width, vector()[:1]]
    rows += [(2000 + i, v, i % 4) for i, v in enumerate(odd)] + [(None, vector(), 1), (2100, vector(), None), rows[8], (8, vector(), 3)]
    rows = [r for r in rows if r[1] != [1e9] * width]
    found = hard_negatives.mine_hard_negatives(_frame(spark, rows), F.col("vec_id") % 8 == 0).collect()
    assert {tuple(r) for r in found} == _brute_force(rows, lambda i: i % 8 == 0)
    assert len({tuple(r) for r in found}) == len(found)


def test_reading_stops_early():
    """Candidates that can't reach the best ones are never scored."""
    import pyarrow as pa

    vectors = np.zeros((5000, 2), np.int32)
    vectors[:10] = [[1000, 1000]] * 10
    block = hard_negatives.Block(pa.table({"id": np.arange(5000), "label": np.zeros(5000, int), "vector": list(vectors)}), 2)
    met = []
    keep = block._keep
    block._keep = lambda *args: (met.append(len(args[4])), keep(*args))
    low, high = np.full((1, 1), 1), np.full((1, 1), np.iinfo(np.int64).max)
    _, rows = block.best(np.array([-1]), np.array([0]), np.array([[1, 1]]), low, high, 3, True)
    assert rows.tolist() == [[[0, 1, 2]]] and sum(met) < 200


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(_frame(spark, [(1, [1.0], 1)]).limit(0), F.lit(True)).count() == 0
