"""Near-duplicate documents by SimHash fingerprints and fuzzy hashing with the binary Golay code.

Two documents are linked if their 64-bit fingerprints differ in at most three bits.  Comparing all
pairs is out of the question, so fingerprints are cut into four segments of 16 bits in a ring.  Of
at most three wrong bits, some segment has none while the next one has at most one.  The exact
segment and a fuzzy key of the next one therefore find every link.

The fuzzy key comes from the perfect (23, 12) Golay code: every 23-bit word lies within three bits
of exactly one codeword.  A segment decodes to one codeword index; flipping each of its bits in
turn gives at most five further ones.  If two segments differ in one bit, the own index of either
is among the indices of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.buckets import Forest, link_groups, shared_buckets
from salesflow.llm.components import connected_components
from salesflow.llm.shared import keep_rows, materialised, row_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
_SEED = 42
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a whole text; zero if it is null or has no word.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  Every
    occurrence of a shingle votes with its XXH64; a bit is set if more than half the votes set it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(stops), _CHUNK):
        part = stops[at : at + _CHUNK]
        hashes = np.fromiter((digest(line[a:b], _SEED) for a, b in zip(starts[at:], part)), "<u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``fingerprint``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text_col)))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (long), ``component`` and ``key``.

    ``component`` is the smallest id that can be reached over links, the row's own included; ``key``
    names the row (see ``shared.row_key``).  Null and empty texts have fingerprint zero and are
    linked like any other.  Rows that repeat an id count as one document.  A row without an id gets
    the component of the rows with its fingerprint, null if none of them has an id.
    """
    rows = materialised(
        fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle_words)
        .select("id", "fingerprint", row_key("id", "text").alias("key"))
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("node"))
    components = connected_components(close_fingerprints(distinct.filter("node is not null")))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component", "key")


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Edges (a, b) between nodes whose fingerprints are within three bits, enough to connect all of them.

    ``distinct`` has the long columns ``node`` and ``fingerprint``, one row per fingerprint.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _bucket_rows(batch["node"].to_numpy(np.int64), batch["fingerprint"].to_numpy(np.int64))

    rows = distinct.select("node", "fingerprint").mapInPandas(spread, "bucket long, node long, fingerprint long")
    return link_groups(shared_buckets(rows, "node"), _link)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns.

    Rows without an id cannot be ranked within a group and stay.
    """
    kept = near_duplicates(docs, id_col, text_col).filter(F.col(id_col).isNull() | (F.col("component") == F.col(id_col)))
    return keep_rows(docs, kept, id_col, text_col)


def _link(rows: pd.DataFrame, group: np.ndarray) -> pd.DataFrame:
    """Compare each row with the next one of its group, then with the one after that, and so on."""
    prints, forest = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), Forest(len(rows))
    at, step = np.arange(len(rows)), 1
    while len(at := at[at + step < len(rows)]) and len(at := at[group[at] == group[at + step]]):
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= MAX_DISTANCE
        forest.join(at[near], at[near] + step)
        step += 1
    return forest.edges(rows["node"].to_numpy(np.int64))


def _bucket_rows(nodes: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
    first, indices = golay_indices()
    segments = prints.view(np.uint64)[:, None] >> np.arange(0, 64, 16, dtype=np.uint64) & np.uint64(0xFFFF)
    segments, parts = segments.astype(np.int64), []
    for ring in range(4):
        exact, fuzzy = segments[:, ring], segments[:, (ring + 1) % 4]
        many = first[fuzzy + 1] - first[fuzzy]
        row = np.repeat(np.arange(len(nodes)), many)
        within = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        bucket = ring << 28 | exact[row] << 12 | indices[first[fuzzy][row] + within]
        parts.append(pd.DataFrame({"bucket": bucket, "node": nodes[row], "fingerprint": prints[row]}))
    return pd.concat(parts, ignore_index=True)


@lru_cache(maxsize=1)
def golay_indices() -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices of every 16-bit segment, its own and those one bit away.

    Those of segment s are ``indices[first[s]:first[s + 1]]``, each once.
    """
    error = np.zeros(2048, np.int64)  # the one pattern of at most three wrong bits for each remainder
    patterns = [sum(1 << i for i in bits) for n in range(4) for bits in combinations(range(23), n)]
    error[_remainder(np.array(patterns))] = patterns
    flips = np.array([0, *(1 << i for i in range(16))])
    words = (np.arange(1 << 16)[:, None] ^ flips) << 7
    found = np.sort((words ^ error[_remainder(words)]) >> 11, axis=1)
    new = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
    return np.concatenate([[0], np.cumsum(new.sum(1))]), found[new]


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials over GF(2) when divided by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ GENERATOR << bit - 11, words)
    return words
