"""How often each value of some columns occurs, kept while rows arrive, and the exact medians and modes that follow.

Each batch writes one folder.  Folder k (batches are numbered from 1 here) holds the counts of the last
2^z batches up to k, where 2^z is the largest power of two that divides k.  All batches together are
then the counts of few folders, one for each bit that is set in the last number, and a batch rewrites as few.  A batch that
runs again after a stop replaces its own folder with the same counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEMA = "column string, text string, number double, n long"
_KEY = ["column", "text", "number"]
#: A column with at most this many distinct values is ranked in one window, others are narrowed down first.
RANKED_VALUES = 200_000
_PARTS = 64


def count_values(rows: DataFrame, numeric: list[str], other: list[str]) -> DataFrame:
    """(column, text, number, n) of the non-null values of ``rows``; numbers as doubles, all others as text."""
    value = lambda c, text, number: F.struct(F.lit(c).alias("column"), text.cast("string").alias("text"), number.cast("double").alias("number"))
    values = [value(c, F.lit(None), F.col(c)) for c in numeric] + [value(c, F.col(c), F.lit(None)) for c in other]
    listed = rows.select(F.explode(F.array(*values)).alias("v")).select("v.*").where("text IS NOT NULL OR number IS NOT NULL")
    return listed.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n"))


def _folders(upto: int) -> list[int]:
    """Numbers of the folders that together hold batches 1 to ``upto``."""
    found = []
    while upto:
        found.append(upto)
        upto &= upto - 1
    return found


def add_batch(counts: DataFrame, epoch: int, path: str) -> None:
    """Add the counts of the stream's batch ``epoch`` (from 0), replacing what an earlier try of it wrote."""
    number = epoch + 1
    merged = [k for k in _folders(number - 1) if k > number & (number - 1)]
    earlier = _read(counts.sparkSession, path, merged)
    total = counts.unionByName(earlier).groupBy(*_KEY).agg(F.sum("n").alias("n")) if merged else counts
    total.write.mode("overwrite").parquet(f"{path}/batch={number}")


def read_counts(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """The counts of all batches up to ``epoch``."""
    return _read(spark, path, _folders(epoch + 1)).groupBy(*_KEY).agg(F.sum("n").alias("n"))


def _read(spark: SparkSession, path: str, numbers: list[int]) -> DataFrame:
    if not numbers:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(*[f"{path}/batch={k}" for k in numbers])


def most_frequent(counts: DataFrame) -> dict[str, str]:
    """Per text column its most frequent value, ties to the smallest; columns without values are left out."""
    best = F.min_by("text", F.struct((-F.col("n")).alias("n"), "text")).alias("text")
    return {r["column"]: r["text"] for r in counts.where("text IS NOT NULL").groupBy("column").agg(best).collect()}


def medians(counts: DataFrame) -> dict[str, float]:
    """Per numeric column the exact median of its values; columns without values are left out.

    Only a table of distinct values is read.  Where a column has very many, they are cut into parts whose
    counts tell in which part the middle lies, so no task ever ranks more than RANKED_VALUES of them.
    """
    numbers = counts.where("number IS NOT NULL")
    sizes = numbers.groupBy("column").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("values")).collect()
    found, total = {}, {r["column"]: r["total"] for r in sizes}
    ranges = {r["column"]: _middle(numbers.where(F.col("column") == r["column"]), r["total"], r["values"]) for r in sizes}
    if not ranges:
        return {}
    inside = reduce(lambda a, b: a | b, [
        (F.col("column") == c) & F.col("number").between(low, high) for c, (low, high, _) in ranges.items()
    ])
    upto = F.sum("n").over(Window.partitionBy("column").orderBy("number"))
    before = F.create_map(*[F.lit(v) for c, (_, _, below) in ranges.items() for v in (c, below)])
    size = F.create_map(*[F.lit(v) for c, n in total.items() for v in (c, n)])
    placed = numbers.where(inside).withColumn("last", upto + before[F.col("column")]).withColumn("first", F.col("last") - F.col("n") + 1)
    lower, upper = F.floor((size[F.col("column")] + 1) / 2), F.floor(size[F.col("column")] / 2) + 1
    middle = placed.where(lower.between(F.col("first"), F.col("last")) | upper.between(F.col("first"), F.col("last")))
    for row in middle.groupBy("column").agg(F.min("number").alias("a"), F.max("number").alias("b")).collect():
        found[row["column"]] = row["a"] if row["a"] == row["b"] else (row["a"] + row["b"]) / 2
    return found


def _middle(numbers: DataFrame, total: int, values: int) -> tuple[float, float, int]:
    """Bounds of a range with the middle values in it, and how many values lie below it."""
    low, high, below = float("-inf"), float("inf"), 0
    while values > RANKED_VALUES:
        inside = numbers.where(F.col("number").between(low, high))
        cuts = inside.agg(F.percentile_approx("number", [i / _PARTS for i in range(1, _PARTS)], 10_000)).first()[0]
        cuts = sorted(set(cuts))
        part = reduce(lambda a, b: a + b, [(F.col("number") > c).cast("int") for c in cuts])
        parts = inside.groupBy(part.alias("part")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"), F.min("number").alias("low"), F.max("number").alias("high")
        ).orderBy("part").collect()
        chosen, start = [], below
        for p in parts:  # one or two parts hold the middle ranks
            if start < total // 2 + 1 and start + p["n"] >= (total + 1) // 2:
                below = start if not chosen else below
                chosen.append(p)
            start += p["n"]
        low, high, left = chosen[0]["low"], chosen[-1]["high"], sum(p["values"] for p in chosen)
        if left == values:
            break
        values = left
    return low, high, below
