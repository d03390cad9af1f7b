"""Stretches of words that documents share word for word, wherever these begin and end.

A shared passage can begin in the middle of one line and end in another, so no paragraph equals it.
Here every text gets windows of WINDOW words at places that its own words choose: of each REACH
windows in a row, the one with the smallest hash.  Two texts choose alike wherever they agree, so a
common run of ``WINDOW + REACH - 1`` words (25) always has a window in common.  A passage of 50 words
in which one word was changed, added or left out keeps such a run on one side of that word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.shared import bound_batches
from salesflow.llm.shingles import NONE, SHINGLE_WORDS, mixed, shingles

#: Words of a window, a multiple of the shingle length; shorter common runs are never reported.
WINDOW = 15
#: Windows in a row of which one is chosen.
REACH = 11
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where a document shares a run of words with another one.

    Returns (``id_col``, first_word, n_words, cluster, copies, keep_id, removed).  Words are runs of
    letters and digits, counted from 0.  Every common run of 25 words is found, none of fewer than
    WINDOW; the stretch covers the windows found in the run, so it can begin later and end earlier.
    Windows that overlap form one stretch.  ``copies`` is the largest number of rows that share one of
    its windows, ``keep_id`` the smallest id among them; that document's own stretch is not removed.
    Null, empty and short texts have no window.  Rows that repeat an id count as one document; in
    rows without an id each window is reported by itself, and such rows come last.
    """
    bound_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = chosen_windows(batch.column("text").to_pylist())
            ids = batch.column("id").take(pa.array(chosen["text"], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(chosen["word"], pa.int32()), pa.array(chosen["node"], pa.int64())], ["id", "word", "node"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = texts.mapInArrow(choose, f"id {id_type}, word int, node long")
    shared = windows.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"), ((F.min("id") != F.max("id")) | (F.count("id") < F.count("*"))).alias("apart")
    ).filter("copies > 1 AND apart").drop("apart")
    places = windows.join(shared, "node").withColumn("removed", ~F.col("id").eqNullSafe(F.col("first")))
    text = ["id", "removed", F.when(F.col("id").isNull(), F.col("node"))]
    in_order = Window.partitionBy(*text).orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag("word").over(in_order) + WINDOW, F.lit(True)).cast("int")
    numbered = places.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(in_order))
    return numbered.groupBy(*text, "stretch").agg(
        F.min("word").alias("first_word"), (F.max("word") - F.min("word") + WINDOW).alias("n_words"),
        F.min("node").alias("cluster"), F.max("copies").alias("copies"), F.min("first").alias("first"),
    ).select(F.col("id").alias(id_col), "first_word", "n_words", "cluster", "copies", F.col("first").alias("keep_id"), "removed")


def chosen_windows(texts: list[str | None]) -> pd.DataFrame:
    """(text, word, node) of the windows that the texts choose; of equal ones in a text, the first."""
    found = shingles(texts)
    tail = WINDOW - SHINGLE_WORDS
    n = max(0, len(found.hashes) - tail)
    node = np.zeros(n, np.uint64)
    for at in range(0, WINDOW, SHINGLE_WORDS):
        node = mixed(node + found.hashes[at : at + n])
    whole = (found.text[:n] == found.text[tail:]) & (found.hashes[tail:] != NONE)
    edge = np.full(REACH - 1, _LAST)
    order = np.concatenate([edge, np.where(whole, node, _LAST), edge])
    lowest = np.where(_over_reach(order, np.maximum) == _LAST, np.uint64(0), _over_reach(order, np.minimum))
    at = np.flatnonzero(whole & (_over_reach(lowest, np.maximum) == node))
    rows = pd.DataFrame({"text": found.text[at], "word": found.word[at], "node": node[at].view(np.int64)})
    return rows.drop_duplicates(["text", "node"])


def _over_reach(values: np.ndarray, pick: Callable) -> np.ndarray:
    """The smallest or largest of the REACH values from each place on."""
    reached = 1
    while reached < REACH:
        step = min(reached, REACH - reached)
        values, reached = pick(values[:-step], values[step:]), reached + step
    return values
