"""Every place of every notice, and draws for tables of any size."""

import itertools
import random
import re

import numpy as np

from salesflow.llm import licenses, sharding
from tests.llm.corpus import documents, sentence


def _places(text: str, notices: list[int]) -> list[tuple[int, int]]:
    """(template, first word) of notices that a text was built from, found word by word."""
    split = lambda said: re.findall("[a-z0-9]+", said.lower())
    words, found = split(text), []
    for template in notices:
        own = split(licenses.TEMPLATES[template][1])
        found += [(template, i) for i in range(len(words)) if words[i : i + len(own)] == own]
    return sorted(found, key=lambda place: place[1])


def test_every_place_in_any_order(spark):
    number = {name: max(i for i, (own, _) in enumerate(licenses.TEMPLATES) if own == name) for name in ("BSD-3-Clause", "BSD-2-Clause", "MIT-0", "Zlib")}
    draw, texts, expected = random.Random(4), [], []
    for order in [*itertools.permutations(number.values(), 3), *([t] * 3 for t in number.values())]:
        for between in (0, 40):
            text = " ".join(f"{sentence(draw, between)} {licenses.TEMPLATES[t][1]}" for t in order)
            texts.append(text)
            expected.append(_places(text, sorted(set(order))))
    found = {i: [] for i in range(len(texts))}
    for row in licenses.find_licenses(documents(spark, texts)).collect():
        found[row.doc_id].append((licenses.TEMPLATES[row.template][0], row.first_word))
    for i, places in enumerate(expected):
        assert sorted(found[i], key=lambda p: p[1]) == [(licenses.TEMPLATES[t][0], word) for t, word in places]


def test_matrix_of_more_than_a_billion_rows():
    matrix = sharding.communication_matrix([10**6] * 1500 + [3], 40, 0)
    assert matrix.sum(axis=1).tolist() == [10**6] * 1500 + [3]
    assert matrix.sum(axis=0).max() - matrix.sum(axis=0).min() == 1 and matrix.min() >= 0


def test_own_draws_are_distributed_like_numpys(monkeypatch):
    monkeypatch.setattr(sharding, "NUMPY_LIMIT", 0)
    draw = np.random.default_rng(3)
    for good, bad, taken in ((3, 4, 5), (0, 5, 2), (5, 0, 2), (50, 1000, 400), (10**6, 10**7, 10**4)):
        own = np.array([sharding.hypergeometric(draw, good, bad, taken) for _ in range(20_000)])
        other = draw.hypergeometric(good, bad, taken, 20_000)
        values = np.union1d(own, other)
        shares = [np.searchsorted(np.sort(x), values, side="right") / len(x) for x in (own, other)]
        assert np.abs(shares[0] - shares[1]).max() < 0.02
