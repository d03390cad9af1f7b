"""A uniform shuffle of a table into shards whose row counts differ by one at most.

Rows are dealt into blocks by a hash of their number.  How many rows each block sends to each shard
is drawn from the multivariate hypergeometric distribution, which is what a uniform shuffle of all
rows would give.  Every block is then permuted by itself and cut at those counts, the pieces are
exchanged, and every shard is permuted again.  No step sorts the whole table, and the drawn matrix
has one row per block, however long the blocks are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.shared import materialised

BLOCK_ROWS = 1_000_000
MIN_BLOCKS = 64
#: Numpy's own sampler refuses totals from here on.
NUMPY_LIMIT = 10**9
#: Standard deviations from the most likely value within which our own sampler draws.
REACH = 12


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard: row sums are the blocks', column sums differ by one at most."""
    draw, total = np.random.default_rng(seed), sum(block_rows)
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for i, rows in enumerate(block_rows):
        left, others = rows, int(room.sum())
        for shard, free in enumerate(room.tolist()):
            others -= free
            matrix[i, shard] = hypergeometric(draw, free, others, left)
            left -= int(matrix[i, shard])
        room -= matrix[i]
    return matrix


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn without repetition from good + bad ones, are good; for tables of any size.

    Numpy draws this for totals below 10^9.  Above, the chances of the values around the most likely one follow
    from each other by their ratios; those more than REACH standard deviations away are too small to count.
    """
    total = good + bad
    if total < NUMPY_LIMIT:
        return int(draw.hypergeometric(good, bad, taken)) if taken else 0
    low, high = max(0, taken - bad), min(taken, good)
    mode = min(high, max(low, (taken + 1) * (good + 1) // (total + 2)))
    reach = REACH * math.sqrt(taken / total * good / total * bad * (total - taken) / max(1, total - 1)) + REACH
    up, down = np.arange(mode, min(high, mode + int(reach)), dtype=float), np.arange(mode, max(low, mode - int(reach)), -1.0)
    above = np.cumprod((good - up) * (taken - up) / ((up + 1) * (bad - taken + up + 1)))
    below = np.cumprod(down * (bad - taken + down) / ((good - down + 1) * (taken - down + 1)))
    chances = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return mode - len(below) + int(np.searchsorted(chances, draw.random() * chances[-1], side="right"))


def assign_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Every order of the rows is equally likely.  The values of the rows play no part, so nulls,
    repeated rows and very long texts need no care; an empty table gives an empty result.  Earlier columns
    ``shard`` and ``slot`` are replaced.  ``rows``
    is written to the checkpoint folder once, so pass only the columns that are needed.
    """
    values = F.struct(*rows.columns).alias("_values")  # so that no column can clash with those used here
    numbered = materialised(rows.select(values, F.monotonically_increasing_id().alias("_row")))
    blocks = max(MIN_BLOCKS, -(-numbered.count() // block_rows))
    dealt = numbered.withColumn("_block", F.pmod(_random("_row", seed), F.lit(blocks)).cast("int"))
    counts = {r["_block"]: r["count"] for r in dealt.groupBy("_block").count().collect()}  # one row per block
    order = sorted(counts)
    matrix = communication_matrix([counts[b] for b in order], shards, seed)
    cuts = rows.sparkSession.createDataFrame(
        [(b, np.cumsum(sent).tolist()) for b, sent in zip(order, matrix)], "_block int, _cuts array<long>"
    )
    place = F.row_number().over(Window.partitionBy("_block").orderBy(_random("_row", seed + 1), "_row"))
    sent = (
        dealt.withColumn("_place", place)
        .join(F.broadcast(cuts), "_block")
        .withColumn("shard", F.size(F.filter("_cuts", lambda cut: cut < F.col("_place"))))
        .withColumn("_part", F.pmod(_random("_row", seed + 2), F.lit(blocks)).cast("int"))
    )
    kept = [F.col("_values")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return _slots(sent, seed + 3).select(*kept, "shard", "slot")


def _slots(sent: DataFrame, seed: int) -> DataFrame:
    """Permute each shard: its parts follow each other, and each part is permuted by itself."""
    sizes = sent.groupBy("shard", "_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_size")
    starts = sizes.select("shard", "_part", before.alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(_random("_row", seed), "_row"))
    return sent.withColumn("_within", within).join(starts, ["shard", "_part"]).withColumn(
        "slot", F.col("_start") + F.col("_within") - 1
    )


def _random(column: str, seed: int) -> Column:
    """A number that looks random but is the same whenever a lost task runs again."""
    return F.xxhash64(F.lit(seed), column)


def write_shards(assigned: DataFrame, path: str) -> None:
    """One folder per shard, each with its rows in the order of their slots."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
