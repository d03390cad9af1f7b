"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are inner products of integer vectors, so they are exact and ties are real ties.  The best rows
for an anchor are found by Fagin's threshold algorithm: every dimension keeps the candidates sorted by
their value; for an anchor each list is read from the end that its sign there favours; every row met is
scored in full; and reading stops once a row not met yet can't reach the worst result kept, whatever
its place.  Candidates are dealt into blocks of bounded size, each with lists of its own, and blocks of
anchors visit them; the results of the blocks are merged per anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.shared import materialised

#: Rows in a block of candidates and in a block of anchors at most, on average, and blocks at least.
CANDIDATES, ANCHORS, MIN_BLOCKS = 8192, 4096, 24
#: Anchors that read the lists together, and entries of each list read at first; every step reads twice as many.
TOGETHER, FIRST_DEPTH = 64, 32
#: Vectors are multiplied by SCALE and rounded down; components beyond LIMIT after that count as LIMIT.
SCALE, LIMIT = 256, 1 << 24
POSITIVES, NEGATIVES = 5, 3
#: Negatives score at least and at most so many hundredths of their positive.
LEAST, MOST = 50, 95


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a band of scores.

    An anchor's positives are the ``positives`` highest-scoring other rows of its label; its negatives
    for one of them are the ``negatives`` highest-scoring rows of other labels that reach ``least`` to
    ``most`` percent of the positive's score.  Ties go to the smaller id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id or label, and rows whose vector is null or has a null or non-finite component,
    take no part.  Of rows that share an id, the one with the smallest label, then vector, does.
    Missing components of shorter vectors count as 0.  An empty table gives an empty result.
    """
    anchor = F.coalesce(is_anchor, F.lit(False))
    known = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), anchor.alias("anchor"),
        F.transform(vector_col, lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x.cast("double"))).alias("vector"),
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    one = known.withColumn("vector", whole).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    pool = materialised(one.select("id", "row.*"))
    size = pool.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    blocks = max(MIN_BLOCKS, -(-size["rows"] // CANDIDATES)), max(1, -(-size["anchors"] // ANCHORS))
    width = max(1, size["width"] or 1)

    near = _visit(pool, pool.filter("anchor").withColumn("bands", F.array().cast(_BANDS)), blocks, width, positives, same_label=True)
    near = _best(near, ["anchor_id"], positives).select("anchor_id", F.struct(F.col("found_id").alias("id"), "score").alias("positive"))
    bands = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list("positive")).alias("bands"))
    seeking = pool.filter("anchor").join(bands.withColumnRenamed("anchor_id", "id"), "id")
    found = _visit(pool, seeking, blocks, width, negatives, same_label=False, least=least, most=most)
    return _best(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _best(found: DataFrame, window: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each window, over all blocks."""
    order = Window.partitionBy(*window).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _visit(
    pool: DataFrame, anchors: DataFrame, blocks: tuple[int, int], width: int, k: int, same_label: bool, least: int = 0, most: int = 0
) -> DataFrame:
    """Best rows that each anchor finds in each block of candidates."""
    own = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.select(F.col("id").alias("anchor_id"), F.col("label").alias("own"), F.col("vector").alias("anchor_vector"), "bands", own(blocks[1], 1).alias("of_anchors"), all_of(blocks[0]).alias("block"))
    right = pool.select("id", "label", "vector", own(blocks[0], 2).alias("block"), all_of(blocks[1]).alias("of_anchors"))

    def run(own: pa.Table, candidates: pa.Table) -> pa.Table:
        if not own.num_rows or not candidates.num_rows:
            return _table([])
        block, label = Block(candidates, width), own["own"].to_numpy()
        ids, vectors, bands = own["anchor_id"].to_numpy(), _matrix(own["anchor_vector"], width), own["bands"].to_pylist()
        found = []
        for i in range(0, len(ids), TOGETHER):
            part = slice(i, i + TOGETHER)
            if same_label:
                low, high = (np.full((len(ids[part]), 1), v, np.int64) for v in (np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max))
            else:
                low, high = _limits(bands[part], least, most)
            scores, rows = block.best(ids[part], label[part], vectors[part], low, high, k, same_label)
            at = np.argwhere(rows >= 0)
            positive = [bands[i + a][w] if not same_label else {"id": 0, "score": 0} for a, w, _ in at]
            found.append((
                ids[part][at[:, 0]], np.array([p["id"] for p in positive], np.int64), np.array([p["score"] for p in positive], np.int64),
                block.ids[rows[tuple(at.T)]], scores[tuple(at.T)],
            ))
        return _table(found)

    keys = ["of_anchors", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, ", ".join(f"{name} long" for name in _COLUMNS))


_BANDS = "array<struct<id:long,score:long>>"
_COLUMNS = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]


def _table(parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(_COLUMNS)
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(_COLUMNS, columns)})


def _limits(bands: list[list[dict]], least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of every band; anchors with fewer bands get empty ones."""
    low, high = np.ones((len(bands), max(map(len, bands))), np.int64), np.zeros((len(bands), max(map(len, bands))), np.int64)
    for i, own in enumerate(bands):
        for j, band in enumerate(own):
            low[i, j], high[i, j] = -(-least * band["score"] // 100), most * band["score"] // 100
    return low, high


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, short ones filled up with zeros."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


class Block:
    """Candidates with one sorted list for each dimension."""

    def __init__(self, candidates: pa.Table, width: int):
        by_id = np.argsort(candidates["id"].to_numpy(), kind="stable")
        self.ids, self.labels = candidates["id"].to_numpy()[by_id], candidates["label"].to_numpy()[by_id]
        self.vectors = _matrix(candidates["vector"], width)[by_id]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)

    def best(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and rows (-1 for none) of the ``k`` best candidates in each anchor's windows [low, high]."""
        largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(self.vectors).max(initial=0)) * vectors.shape[1]
        exact = np.float64 if largest < 1 << 53 else np.int64  # floats multiply much faster and are exact up to there
        none = np.iinfo(np.int64).min
        scores, rows = np.full((*low.shape, k), none), np.full((*low.shape, k), -1)
        read, depth, met = 0, FIRST_DEPTH, np.zeros(len(self.ids), bool)
        active = np.flatnonzero((low <= high).any(axis=1))
        while len(active) and read < len(self.ids):
            depth = min(depth, len(self.ids))
            own = vectors[active]
            new = np.zeros(len(self.ids), bool)
            new[self.lists[len(self.ids) - depth : len(self.ids) - read, (own > 0).any(axis=0)]] = True
            new[self.lists[read:depth, (own < 0).any(axis=0)]] = True
            if not own.any(axis=1).all():  # an anchor of zeros has no favoured end: every row scores 0
                new[:] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            scored = (own.astype(exact) @ self.vectors[new].T.astype(exact)).astype(np.int64)
            fits = (self.labels[new] == labels[active][:, None]) == same_label
            fits &= self.ids[new] != ids[active][:, None]
            self._keep(scores, rows, active, np.where(fits, scored, none), new, low, high, k)
            # The most that a row not met yet can score.
            favoured = np.where(own > 0, self.sorted[len(self.ids) - depth], self.sorted[depth - 1])
            threshold = (own * favoured).sum(axis=1)
            open_ = (threshold[:, None] >= np.maximum(scores[active][:, :, -1], low[active])) & (low <= high)[active]
            active, read, depth = active[open_.any(axis=1)], depth, 2 * depth
        return scores, rows

    @staticmethod
    def _keep(scores, rows, active, scored, new, low, high, k) -> None:
        """Merge newly met rows into the best ones of each window; equal scores go to the earlier row."""
        none = np.iinfo(np.int64).min
        for w in range(low.shape[1]):
            inside = np.where((scored >= low[active, w][:, None]) & (scored <= high[active, w][:, None]), scored, none)
            best, at = [scores[active, w]], [rows[active, w]]
            for _ in range(min(k, len(new))):
                top = inside.argmax(axis=1)
                value = np.take_along_axis(inside, top[:, None], axis=1)
                best.append(value)
                at.append(np.where(value == none, -1, new[top][:, None]))
                np.put_along_axis(inside, top[:, None], none, axis=1)
            best, at = np.hstack(best), np.hstack(at)
            order = np.lexsort((at, -np.maximum(best, none + 1)), axis=1)[:, :k]
            scores[active, w] = np.take_along_axis(best, order, axis=1)
            rows[active, w] = np.take_along_axis(at, order, axis=1)
