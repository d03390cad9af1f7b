"""Medians and modes from stored counts equal those of all values, in any batches and after a rerun."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from salesflow.functions.stats import modes
from salesflow.streaming import value_counts
from salesflow.streaming.value_counts import add_batch, count_values, medians, most_frequent, read_counts


@pytest.mark.parametrize("ranked", [200_000, 5])
def test_fill_values_equal_those_of_all_rows(spark, tmp_path, monkeypatch, ranked):
    monkeypatch.setattr(value_counts, "RANKED_VALUES", ranked)
    draw, all_rows = random.Random(ranked), []
    for epoch in range(7):
        rows = [(draw.choice([None, 0.0, round(draw.gauss(5, 9), 1)]), draw.choice([None, 3, 4]), draw.choice([None, "a", "b", "B"]), None)
                for _ in range(draw.randrange(1, 60))]
        all_rows += rows
        batch = count_values(spark.createDataFrame(rows, "x double, k long, t string, none double"), ["x", "k", "none"], ["t"])
        add_batch(batch, epoch, str(tmp_path))
        add_batch(batch, epoch, str(tmp_path))  # a batch that runs again after a stop
        if epoch in (0, 3, 6):
            counts = read_counts(spark, str(tmp_path), epoch)
            known = {name: [r[i] for r in all_rows if r[i] is not None] for i, name in enumerate(["x", "k"])}
            assert medians(counts) == {name: statistics.median(values) for name, values in known.items() if values}
            assert most_frequent(counts) == modes(spark.createDataFrame([(r[2],) for r in all_rows], "t string"), ["t"])
    assert len(value_counts._folders(7)) == 3


def test_no_values(spark, tmp_path):
    add_batch(count_values(spark.createDataFrame([], "x double, t string"), ["x"], ["t"]), 0, str(tmp_path))
    counts = read_counts(spark, str(tmp_path), 0)
    assert medians(counts) == {} and most_frequent(counts) == {} and counts.agg(F.count("*")).first()[0] == 0
