"""Personal data against plain regular expressions; all addresses and numbers are made up."""

import random
import re

from salesflow.llm.personal_data import KINDS, find_personal_data, fit_classifier
from tests.llm.corpus import documents, odd_texts

CARD, OTHER_CARD = "4111 1111 1111 1111", "5500-0000-0000-0004"
PARTS = [
    "a.b@c.de", "@", "x@y", "é@a.b", "a@b.c@d.e", ".f+g@h.i-", "1.2.3.4", "999.1.1.1.5", "1.2.3.4.5.6.7.8", "0256.1.1.1", "007.1.2.3",
    CARD, OTHER_CARD, "4111111111111112", "4111111111111111", "12", "-", " ", "  ", "+1 (202) 555-0143", "+12", "+4930123456",
    "(555)", "😀", "\n", "word", "+1+2 345 678 901",
]


def _plain(text: str) -> list[tuple]:
    def luhn(digits: str) -> bool:
        doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda said: re.sub("[^0-9]", "", said)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda said: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda said: all(int(part) <= 255 for part in said.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda said: 13 <= len(digits(said)) <= 19 and luhn(digits(said))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda said: 9 <= len(digits(said)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (rule, valid) in rules.items() for m in re.finditer(rule, text) if valid(m[0])]


def _found(spark, texts: list) -> dict[int, list]:
    return {row.doc_id: row.spans for row in find_personal_data(documents(spark, texts)).collect()}


def test_plain_cases_equal_the_plain_patterns(spark):
    draw = random.Random(3)
    texts = odd_texts() + ["".join(draw.choices(PARTS, k=12)) for _ in range(400)] + ["7" * 50_000, "a" * 200_000, "a@b" + ".c" * 50_000]
    found = _found(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i] if s.plain] == _plain(text or "")


def test_further_spans(spark):
    texts = [f"paid by card {CARD} {OTHER_CARD} today", "write to jo.doe [at] example [dot] org", "call +1 (202) 555-0143 10.0.0.300 now",
             "phone 202-555-0143, please", "order 4111111111111112 of 2024-01-02, version 1.2.3, token ab4111111111111111cd"]
    found = _found(spark, texts)
    said = {i: [(s.kind, texts[i][s.start : s.end]) for s in spans if not s.plain] for i, spans in found.items()}
    assert said == {
        0: [("card", CARD), ("card", OTHER_CARD)], 1: [("email", "jo.doe [at] example [dot] org")], 2: [("phone", "+1 (202) 555-0143")],
        3: [("phone", "202-555-0143")], 4: [],
    }


def test_labelers_that_disagree_with_the_others_count_less():
    agree = {"shape": 1, "known": 1, "cue": 1, "other": 0, "apart": 1, "grouped": 0, "long": 0}
    deny = {"shape": -1, "known": -1, "cue": 0, "other": -1, "apart": -1, "grouped": 0, "long": 0}
    rows = [agree | {"known": v} for v in (1, -1)] + [deny | {"known": v} for v in (1, -1)]
    weights = fit_classifier([row | {"kind": "card", "count": 500} for row in rows])
    assert set(weights) == set(KINDS) and weights["card"][2] < 0.5 * weights["card"][1]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, ["x"]).limit(0)).count() == 0
