"""Exact duplicates by polynomial fingerprints that are put together from parts, then compared.

Texts are equal if they are identical once ASCII white space is deleted.  The fingerprint of a text
is a polynomial in its UTF-8 bytes, modulo two primes.  A part's hash, multiplied by the base to
the power of the part's offset, is its share of the sum, so the parts of a huge text are hashed by
different tasks.  Only texts that share a fingerprint are then compared, part by part: the smallest and the
largest part at each place must be the same.  Should fingerprints ever collide, SHA-256 digests
tell the texts apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import bound_batches, keep_rows, materialised, row_key, unused_name
from salesflow.llm.sieve import with_suspicion

#: Bytes of a text that are hashed and compared at a time.
PART_BYTES = 1 << 16
#: (prime modulus, base) of the two polynomials.
POLYNOMIALS = ((2147483647, 1103515245), (2147483629, 1220703125))
PRINT = ["n_bytes", "first", "second"]


def power_table(prime: int, base: int, size: int) -> np.ndarray:
    """base**0 to base**(size - 1) modulo a prime below 2**31."""
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
    return powers[:size]


def share_of_print(part: bytes, offset: int, powers: list[np.ndarray]) -> tuple[int, ...]:
    """What a part of a text, ``offset`` bytes from its start, adds to the text's two polynomials."""
    values = np.frombuffer(part, np.uint8).astype(np.int64)
    return tuple(
        int(np.dot(values, power[: len(part)])) % prime * pow(base, offset, prime) % prime
        for (prime, base), power in zip(POLYNOMIALS, powers)
    )


def with_fingerprints(texts: DataFrame, part_bytes: int = PART_BYTES, keep_bytes: bool = False) -> DataFrame:
    """``texts`` with text_sha256, n_bytes, first and second instead of their column ``text``.

    All are those of the text without white space, whose ``bytes`` are added on request.  Texts over
    ``part_bytes`` are hashed part by part in different tasks; their copies are put together once.
    """
    kept = "text_sha256 string, n_bytes long, first long, second long" + ", bytes binary" * keep_bytes
    others = [c for c in texts.columns if c != "text"]
    powers = lambda: [power_table(prime, base, part_bytes) for prime, base in POLYNOMIALS]

    @F.pandas_udf(kept)
    def whole(column: pd.Series) -> pd.DataFrame:
        rows, tables = [], powers()
        for text in column:
            data = (text or "").encode("utf-8", "replace").translate(None, b" \t\n\v\f\r")
            row = hashlib.sha256(data).hexdigest(), len(data), *share_of_print(data, 0, tables)
            rows.append((*row, data) if keep_bytes else row)
        return pd.DataFrame(rows, columns=["text_sha256", *PRINT, "bytes"][: 4 + keep_bytes])

    @F.pandas_udf("first long, second long")
    def partial(parts: pd.Series, offsets: pd.Series) -> pd.DataFrame:
        tables = powers()
        return pd.DataFrame([share_of_print(p, int(o), tables) for p, o in zip(parts, offsets)], columns=PRINT[1:])

    raw_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    small = texts.filter(raw_bytes <= part_bytes).withColumn("print", whole("text")).select(*others, "print.*")
    huge = (
        texts.filter(raw_bytes > part_bytes)
        .select(*others, F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", "").cast("binary").alias("bytes"))
        .withColumn("text_sha256", F.sha2("bytes", 256))
        .withColumn("n_bytes", F.length("bytes").cast("long"))
    )
    shares = (
        huge.select("key", "text_sha256", F.explode(_parts("bytes", part_bytes)).alias("part"))
        .repartition("key", "part.place")
        .select("text_sha256", "part.place", partial("part.bytes", F.col("part.place") * part_bytes).alias("share"))
        .dropDuplicates(["text_sha256", "place"])
    )
    combined = shares.groupBy("text_sha256").agg(
        *((F.sum(f"share.{name}") % prime).alias(name) for name, (prime, _) in zip(PRINT[1:], POLYNOMIALS))
    )
    return small.unionByName(huge.join(combined, "text_sha256").select(*small.columns))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """One row per input row: ``id_col``, keep_id, group_size, kept, text_sha256 and ``key``.

    Of equal texts, the row with the most characters in its original text stays, then the one with
    the smallest id; a row without an id only if no other is as long.  Exactly one row of a group
    is kept, also among rows that repeat id and text.  Null texts count as empty, and empty texts
    are equal.  ``key`` names the row (see ``shared.row_key``).
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.select("id", row_key("id", "text").alias("key"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), "text")
    rows = materialised(with_fingerprints(texts, part_bytes).withColumn("row", F.monotonically_increasing_id()))
    collided = collisions(with_fingerprints(_with_partners(texts, rows), part_bytes, keep_bytes=True), part_bytes)
    collided = materialised(collided).withColumn("collided", F.lit(True))
    rows = rows.join(collided, PRINT, "left").withColumn("apart", F.when(F.col("collided"), F.col("text_sha256")).otherwise(""))
    best = F.max(F.struct("n_chars", F.col("id").isNotNull().alias("named"), (-F.col("id")).alias("lowest"), "row"))
    groups = rows.groupBy(*PRINT, "apart").agg(F.count("*").alias("group_size"), best.alias("best"))
    return rows.join(groups, [*PRINT, "apart"]).select(
        F.col("id").alias(id_col),
        (-F.col("best.lowest")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "key",
    )


def _with_partners(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """(key, text) of the texts whose fingerprint occurs several times in ``rows``, and of few others."""
    shared = rows.groupBy(*PRINT).agg(F.count("*").alias("n")).filter("n > 1").select(F.xxhash64(*PRINT))
    partners = with_suspicion(rows, F.xxhash64(*PRINT), shared, "partner").filter("partner").select("key.a").distinct()
    return with_suspicion(texts.select("key", "text"), F.col("key.a"), partners, "partner").filter("partner").drop("partner")


def collisions(printed: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Fingerprints that texts with different bytes share, found part by part."""
    parts = printed.select(*PRINT, F.explode(_parts("bytes", part_bytes)).alias("part"))
    places = parts.groupBy(*PRINT, F.col("part.place").alias("place")).agg(
        F.min("part.bytes").alias("low"), F.max("part.bytes").alias("high")
    )
    return places.filter("low != high").select(*PRINT).distinct()


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row that stays of each group of equal texts, with all its columns."""
    found = materialised(exact_duplicates(docs, id_col, text_col).select("key", "kept", "group_size"))
    name = unused_name(docs, "copied")
    marked = with_suspicion(docs, row_key(id_col, text_col)["a"], found.filter("group_size > 1").select("key.a"), name)
    chosen = keep_rows(marked.filter(name), found.filter("kept"), id_col, text_col)
    return marked.filter(~F.col(name)).unionByName(chosen).select(*docs.columns)


def _parts(column: str, part_bytes: int) -> Column:
    """The pieces of a binary column with their places, one empty piece for an empty value."""
    last = F.floor(F.greatest(F.length(column) - 1, F.lit(0)) / part_bytes).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda place: F.struct(
            place.alias("place"), F.substring(F.col(column), place * part_bytes + 1, F.lit(part_bytes)).alias("bytes")
        ),
    )
