"""Small made-up corpora with odd rows, for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "se", "ti") for b in ("", "da", "fe", "go", "hu", "ja", "ky")]
SCHEMA = "doc_id long, text string, lang string, row_key string, component int, bytes string"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


def edited(draw: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for i in draw.sample(range(len(words)), changes):
        words[i] = "Changed" + str(draw.randrange(1000))
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, very long ones, and characters beyond the basic plane."""
    return [None, "", " \n\t ", "x", "A b", "é" * 3000, "word " * 30_000, "😀 ß ı   '", "\x00\x1f", "!!!"]


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """The texts as documents, with further columns whose names the operators use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "k", 1, "b") for i, t in zip(ids, texts)], SCHEMA).repartition(3)


def components(n: int, linked) -> list[int]:
    """Smallest number reachable from each of 0 to n - 1, by comparing all pairs."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if label[i] != label[j] and linked(i, j):
                    low, high = sorted((label[i], label[j]))
                    label, changed = [low if x == high else x for x in label], True
    return label
