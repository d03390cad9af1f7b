"""Benchmark passages in training documents, by spaced-seed hashing.

A mask slides over the words of a text and hashes those under its ones; words under its zeros may
differ.  Hashes of documents and benchmark items are joined, each hit proposes a place where the
item could lie, and there the words are compared one by one.  A word that stands one place off counts
too, so a word that was added, left out or split does not part the rest of the passage from its place.

The two masks are chosen so that in any passage of six words or more with at most a fifth of its words
replaced, at least one of them still finds four of its original words in place.  Shorter items are compared
as a whole with every run of as many words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import drop_rows, materialised, row_key, unused_name
from salesflow.llm.sieve import with_suspicion

MASKS = ("1111", "110011")
#: Items of fewer words must stand in a document word for word.
MIN_WORDS = 6
SIMILARITY = 0.8
#: An excerpt of an item counts as a leak from this many words on.
EXCERPT_WORDS = 13
#: Benchmark hashes are sent to all tasks if there are no more than this many (40 bytes each).
BROADCAST_HASHES = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters, marks and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}\\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame) -> DataFrame:
    """``texts`` with one row (hash, at) for every place of every mask over their array ``words``.

    Each mask is two pairs of neighbouring words, so both are made from the same pair hashes.
    """
    follow = lambda array, gap: F.zip_with(
        F.slice(array, 1, F.greatest(F.size(array) - gap, F.lit(0))),
        F.slice(array, gap + 1, F.size(array)),
        lambda one, other: F.xxhash64(one, other, F.lit(gap)),
    )
    others, gaps = texts.columns, [mask.rindex("11") for mask in MASKS]
    paired = texts.withColumn("pairs", follow("words", 1))
    hashed = paired.select(*others, *(follow("pairs", gap).alias(f"m{gap}") for gap in gaps))
    first, second = (f"m{gap}" for gap in gaps)
    placed = hashed.select(
        *(c for c in others if c != "words"), F.size(first).alias("n"), F.posexplode(F.concat(first, second)).alias("at", "hash")
    )
    return placed.withColumn("at", F.when(F.col("at") < F.col("n"), F.col("at")).otherwise(F.col("at") - F.col("n"))).drop("n")


def short_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Places (id, item, start, n_words, key) of ``items`` of fewer than MIN_WORDS words in ``texts``, word for word."""
    items = items.filter(F.size("item_words") < MIN_WORDS)
    lengths = [row[0] for row in items.select(F.size("item_words")).distinct().collect()]  # five at most
    words = F.col("words")

    def runs(n: int) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(words)), lambda at: at + n <= F.size(words))
        return F.transform(begins, lambda at: F.struct(at.alias("start"), F.slice(words, at + 1, F.lit(n)).alias("item_words")))

    every = F.flatten(F.array(*map(runs, lengths or [1])))
    if items.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        items = F.broadcast(items)
    placed = texts.filter(F.lit(bool(lengths))).withColumn("words", word_hashes(F.col("text"))).select("id", "key", F.inline(every))
    return placed.join(items, "item_words").select("id", "item", "start", F.size("item_words").alias("n_words"), "key")


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Places where a document holds a benchmark item, or EXCERPT_WORDS words of it in a row.

    At least ``similarity`` of the item's or the excerpt's words must be in place.  Returns (``id_col``,
    ``item_col``, first_word, n_words, similarity, key), one row for each row of ``docs``, item and
    place; ``key`` names the document's row (see ``shared.row_key``).  The last columns but that
    describe the whole item also where only an excerpt was found: where it begins or would begin, its
    length, and the share of its words in place.  An item with words added or left out can be
    reported at neighbouring places.  Items of fewer than six words match word for word only.  Null and
    empty texts and items without a word match nothing.  Ids may be null.  Repeated rows are reported once.
    """
    items = (
        benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_words"))
        .filter(F.size("item_words") > 0)
        .distinct()
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", row_key("id", "text"))
    short = short_items(texts, items).withColumn("same", F.col("n_words"))
    items = items.filter(F.size("item_words") >= MIN_WORDS).withColumn("version", F.xxhash64("item_words"))
    sought = seeds(items.select("version", F.col("item_words").alias("words")).distinct()).withColumnRenamed("at", "item_at")
    if sought.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        sought = F.broadcast(sought)
    places = materialised(
        seeds(texts.select("key", word_hashes(F.col("text")).alias("words")))
        .join(sought, "hash")
        .select("key", "version", (F.col("at") - F.col("item_at")).alias("start"))
        .distinct()
    )
    suspects = with_suspicion(texts, F.col("key.a"), places.select("key.a"), "suspect").filter("suspect")
    found = suspects.join(places.join(items, "version"), "key").withColumn("words", word_hashes(F.col("text")))
    n_words, enough = F.size("item_words"), math.ceil(similarity * EXCERPT_WORDS)
    stands = lambda i, off: F.get("item_words", i) == F.get("words", F.col("start") + i + off)
    in_place = F.filter(F.sequence(F.lit(0), n_words - 1), lambda i: stands(i, 0) | stands(i, -1) | stands(i, 1))
    excerpt = lambda at: F.exists(
        F.zip_with(at, F.slice(at, enough, F.size(at)), lambda first, last: last - first < EXCERPT_WORDS), lambda near: near
    )
    # The places go through an array of one element, so that they are computed once for all conditions.
    held = F.filter(F.array(in_place), lambda at: (F.size(at) >= similarity * n_words) | excerpt(at))
    return (
        found.select("id", "item", "start", n_words.alias("n_words"), F.explode(held).alias("at"), "key")
        .withColumn("same", F.size("at"))
        .drop("at")
        .unionByName(short)
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_col),
            F.col("start").alias("first_word"),
            "n_words",
            (F.col("same") / F.col("n_words")).alias("similarity"),
            "key",
        )
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; repeated rows stay repeated.

    Items of fewer than ``min_words`` words don't count: answers such as "yes" or "in 1914" stand in many
    documents that have nothing to do with the benchmark.
    """
    found = materialised(benchmark_overlaps(docs, benchmark, id_col, text_col).filter(F.col("n_words") >= min_words).select("key"))
    name = unused_name(docs, "suspect")
    marked = with_suspicion(docs, row_key(id_col, text_col)["a"], found.select("key.a"), name)
    suspects = drop_rows(marked.filter(name), found, id_col, text_col)
    return marked.filter(~F.col(name)).unionByName(suspects).select(*docs.columns)
