"""Columns named like those that operators use inside survive."""

from pyspark.sql import functions as F

from salesflow.llm.paragraphs import remove_repeats
from salesflow.llm.sharding import assign_shards


def test_shards_keep_all_columns(spark):
    names = ["_row", "_block", "_cuts", "_place", "_part", "_values", "_size", "_start", "_within", "id"]
    rows = spark.range(50).select(*(F.col("id").alias(name) for name in names), F.lit(-1).alias("slot"))
    found = assign_shards(rows, 4).collect()
    assert sorted(r["id"] for r in found) == list(range(50)) and all(r[name] == r["id"] for r in found for name in names)
    assert all(r.slot >= 0 for r in found)


def test_repeats_are_cut_beside_a_column_gone(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "kept"), (2, "b", "too")], "doc_id long, text string, gone string")
    repeats = spark.createDataFrame([(1, 1, True), (2, 0, False)], "doc_id long, paragraph int, removed boolean")
    assert {tuple(r) for r in remove_repeats(docs, repeats).collect()} == {(1, "a\nc", "kept"), (2, "b", "too")}
