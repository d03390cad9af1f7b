"""Comparing rows that share a bucket, in groups of bounded size.

Candidate search gives every row some bucket keys; rows that share one may be alike.  A bucket can
hold a large share of all rows, so its rows are split into blocks, and each pair of blocks meets in
one group of at most about two blocks.  A group reports a spanning forest of its links, never all
pairs, so the output stays in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048


def shared_buckets(rows: DataFrame, member: str, block: int = BLOCK) -> DataFrame:
    """Rows of the buckets that have several members, with the block pair (``low``, ``high``) they meet in.

    ``rows`` has a long column ``bucket``.  Members of a bucket no larger than ``block`` meet in one
    group; those of a larger one are repeated once per block.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (
        rows.join(sizes, "bucket")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("size", "blocks", "own", "other")
    )


def link_groups(rows: DataFrame, link: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]) -> DataFrame:
    """Edges (a, b) that ``link`` finds within the groups made by ``shared_buckets``.

    ``link`` gets whole groups, many small ones at a time, and for each row the number of its group.
    """
    keys = ["bucket", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            group = _group_numbers(batch, keys)
            whole = group < group[-1] if len(group) else np.zeros(0, bool)
            rest = batch[~whole]
            if whole.any():
                yield link(batch[whole].reset_index(drop=True), group[whole])
        if rest is not None and len(rest):
            yield link(rest.reset_index(drop=True), np.zeros(len(rest), np.int64))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "a long, b long")


def _group_numbers(batch: pd.DataFrame, keys: list[str]) -> np.ndarray:
    values = batch[keys].to_numpy()
    return np.concatenate([[0], np.cumsum((values[1:] != values[:-1]).any(axis=1))])[: len(values)]


class Forest:
    """Disjoint sets of the numbers 0 to n - 1, each named by its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite a[i] with b[i] for all i."""
        while True:
            x, y = self.parent[a], self.parent[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.parent, np.maximum(x, y), np.minimum(x, y))
            while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
                self.parent = up

    def edges(self, names: np.ndarray) -> pd.DataFrame:
        """One edge from each member to its set's smallest member, by the members' names."""
        moved = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return pd.DataFrame({"a": names[moved], "b": names[self.parent[moved]]})
