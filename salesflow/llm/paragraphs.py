"""Passages that repeat across documents, found by MinHash over paragraphs.

A paragraph is a line of text.  Equal paragraphs collapse to one first, however many documents hold
them.  The others get BANDS keys of ROWS MinHash values each; paragraphs that share a key are
compared by the exact Jaccard similarity of their word shingles.  At a similarity of 0.8 a pair
shares some key with a probability of 99.8 percent.  Linked paragraphs form clusters, and all but
one occurrence of a cluster can be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.buckets import Forest, link_groups, shared_buckets
from salesflow.llm.components import connected_components
from salesflow.llm.shared import materialised, unused_name
from salesflow.llm.shingles import mixed, ranked, shingles

BANDS, ROWS = 12, 4
SIMILARITY = 0.8
#: Shorter passages repeat by chance or by custom, as greetings and headings do.
MIN_WORDS = 50
#: Paragraphs of one bucket that are compared at a time.
BLOCK = 512


def repeated_paragraphs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Every occurrence of a paragraph that occurs several times, in the same or in similar words.

    Returns (``id_col``, paragraph, n_words, cluster, copies, keep_id, removed).  ``paragraph``
    counts the lines of the text from 0; ``copies`` is the number of occurrences in the cluster.
    The occurrence in the document with the smallest id, and there the first one, is not removed.
    Rows that repeat an id count as one document, rows without an id come last.  Null and empty texts
    have no paragraph.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "line"))
    found = (
        lines.withColumn("words", F.regexp_replace(F.trim(F.lower("line")), "[\\x20\\x09-\\x0D]+", " "))
        .withColumn("n_words", F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
        .filter(F.col("n_words") >= min_words)
        .withColumn("node", F.xxhash64("words"))
    )
    occurrences = materialised(found.select("id", "paragraph", "n_words", "node").distinct())
    distinct = materialised(found.groupBy("node").agg(F.first("words").alias("words")))
    components = connected_components(similar_paragraphs(distinct))
    named = occurrences.join(components, "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "paragraph")
    clusters = named.groupBy("cluster").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    return (
        named.join(clusters.filter("copies > 1"), "cluster")
        .select(
            F.col("id").alias(id_col), "paragraph", "n_words", "cluster", "copies", F.col("first.id").alias("keep_id"),
            (~place.eqNullSafe(F.col("first"))).alias("removed"),
        )
    )


def similar_paragraphs(distinct: DataFrame) -> DataFrame:
    """Edges that connect similar paragraphs of ``distinct`` (node, words)."""

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch[at : at + 2000]
                yield _band_rows(part["node"].to_numpy(np.int64), list(part["words"]))

    rows = distinct.mapInPandas(bands, "bucket long, node long")
    candidates = shared_buckets(rows, "node", BLOCK).join(distinct, "node")
    return link_groups(candidates, _link)


def remove_repeats(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the paragraphs that ``repeats`` marks as removed; rows without an id stay as they are."""
    name = unused_name(docs, "gone")
    gone = repeats.filter("removed").groupBy(id_col).agg(F.collect_set("paragraph").alias(name))
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(name, i))
    text = F.when(F.col(name).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, id_col, "left").withColumn(text_col, text).select(*docs.columns)


def _band_rows(nodes: np.ndarray, texts: list[str]) -> pd.DataFrame:
    found = shingles(texts)
    owners, starts = np.unique(found.text, return_index=True)
    buckets = []
    for band in range(BANDS):
        key = np.full(len(owners), band + 1, np.uint64)
        for row in range(ROWS):
            key = mixed(key ^ np.minimum.reduceat(ranked(found.hashes, band * ROWS + row), starts))
        buckets.append(key.view(np.int64))
    return pd.DataFrame({"bucket": np.concatenate(buckets), "node": np.tile(nodes[owners], BANDS)})


def _link(rows: pd.DataFrame, group: np.ndarray) -> pd.DataFrame:
    """Compare the paragraphs of each group, skipping pairs that are connected already."""
    forest, sets, texts = Forest(len(rows)), {}, rows["words"]
    nodes = rows["node"].to_numpy(np.int64)
    found = shingles(list(texts))
    for i, part in enumerate(np.split(found.hashes, np.searchsorted(found.text, np.arange(1, len(rows))))):
        sets[i] = frozenset(part[part > 0].tolist())
    bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for first, last in zip(bounds[:-1], bounds[1:]):
        for i in range(first + 1, last):
            for j in range(first, i):
                if forest.parent[i] != forest.parent[j] and _alike(sets[i], sets[j]):
                    forest.join(np.array([i]), np.array([j]))
    return forest.edges(nodes)


def _alike(a: frozenset, b: frozenset) -> bool:
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = len(a & b)
    return both > 0 and both >= SIMILARITY * (len(a) + len(b) - both)
