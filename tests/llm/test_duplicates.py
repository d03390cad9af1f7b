"""Near and exact duplicates and repeated paragraphs against brute force."""

import hashlib
import random
import re

import numpy as np
import xxhash

from salesflow.llm import exact_dedup, paragraphs, simhash, stretches
from salesflow.llm.components import connected_components
from tests.llm.corpus import components, documents, edited, odd_texts, sentence


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    draw = random.Random(1)
    for text in odd_texts() + [sentence(draw, n) for n in (1, 2, 3, 4, 50)]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_close_fingerprints_lose_no_link(spark):
    draw = random.Random(2)
    prints = []
    for _ in range(25):
        start = draw.getrandbits(64)
        for _ in range(12):
            prints.append(start)
            for bit in draw.sample(range(64), draw.choice([1, 2, 3, 3, 4, 5])):
                start ^= 1 << bit
    prints = sorted(set(prints))
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    edges = simhash.close_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long").repartition(4))
    for a, b in edges.collect():
        assert a != b
    found = {r.node: r.component for r in connected_components(edges).collect()}
    expected = components(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert [found.get(i, i) for i in range(len(prints))] == expected


def test_large_bucket_is_split_into_blocks(spark):
    """Many fingerprints that differ in few places share buckets of several blocks."""
    prints = [i * 0x1001 for i in range(5000)]
    rows = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = connected_components(simhash.close_fingerprints(rows))
    assert found.count() == 4999 and found.select("component").distinct().count() == 1


def test_near_duplicates_of_odd_rows(spark):
    draw = random.Random(3)
    base = sentence(draw, 400)
    texts = odd_texts() + [base, edited(draw, base, 1), base, sentence(draw, 80)]
    ids = [*range(len(texts) - 1), None]
    docs = documents(spark, texts + [base], ids + [10])  # the row of id 10 comes twice
    rows = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert len(rows) == len(texts) + 1
    for row in rows:
        if row.doc_id is not None:
            assert row.component == expected[row.doc_id]
            assert row.fingerprint % (1 << 64) == prints[row.doc_id]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted(
        [(False, i) for i in set(expected[:-1])] + [(True, 0)]
    )


def test_exact_duplicates(spark):
    draw = random.Random(4)
    long = sentence(draw, 900)
    texts = odd_texts() + [long, long.replace(" ", "  "), " " + long, long + "x", "a b c", "abc", "ab c", "abd"]
    docs = documents(spark, texts + ["abd"], [*range(len(texts)), len(texts) - 1])
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append(i)
    for part_bytes in (64, 1 << 16):  # with small parts, most texts are put together from several
        rows = exact_dedup.exact_duplicates(docs, part_bytes=part_bytes).collect()
        assert len(rows) == len(texts) + 1
        for squeezed, members in groups.items():
            keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
            size = len(members) + (squeezed == "abd")
            for row in (r for r in rows if r.doc_id in members):
                assert (row.keep_id, row.group_size) == (keep, size)
                assert row.text_sha256 == hashlib.sha256(squeezed.encode()).hexdigest()
            assert [r.doc_id for r in rows if r.doc_id in members and r.kept] == [keep]
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_colliding_fingerprints_are_told_apart(spark):
    same = [(3, 1, 2, b"abc"), (3, 1, 2, b"abc"), (3, 5, 6, b"abc"), (3, 5, 6, b"abd")]
    printed = spark.createDataFrame(same, "n_bytes long, first long, second long, bytes binary")
    assert [tuple(r) for r in exact_dedup.collisions(printed, 2).collect()] == [(3, 5, 6)]


def jaccard(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a.lower().split(), b.lower().split()))
    return len(a & b) / len(a | b)


def test_repeated_paragraphs(spark):
    draw = random.Random(5)
    passages = [sentence(draw, 70) for _ in range(6)]
    texts = [None, "", "short line\nshort line"]
    for i in range(30):
        lines = [sentence(draw, 60), "Kind regards"]
        if i % 3:
            lines.insert(draw.randrange(3), edited(draw, passages[i % 6], i % 3 - 1))
        texts.append("\n".join(lines))
    docs = documents(spark, texts)
    found = paragraphs.repeated_paragraphs(docs)
    lines = [(i, k, line) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if len(line.split()) >= 50]
    label = components(len(lines), lambda a, b: jaccard(lines[a][2], lines[b][2]) >= 0.8)
    expected = {
        (i, k): (label.count(own), lines[own][0], own != at) for at, ((i, k, _), own) in enumerate(zip(lines, label)) if label.count(own) > 1
    }
    assert {(r.doc_id, r.paragraph): (r.copies, r.keep_id, r.removed) for r in found.collect()} == expected
    left = {r.doc_id: r.text for r in paragraphs.remove_repeats(docs, found).collect()}
    for i, text in enumerate(texts):
        kept = [line for k, line in enumerate((text or "").split("\n")) if not expected.get((i, k), (0, 0, False))[2]]
        assert left[i] == (None if text is None else "\n".join(kept))


def test_stretches_shared_inside_other_lines(spark):
    draw = random.Random(6)
    passages = [sentence(draw, n) for n in (50, 51, 60, 200)]
    texts = odd_texts() + ["word " * 40_000, sentence(draw, 34)]
    for i in range(40):
        words = sentence(draw, 150).split(" ")
        if i % 5:
            shared = passages[i % 5 - 1].split(" ")
            shared[20] += draw.choice([" ", "\n", ", "]) + shared.pop(21)
            at = draw.randrange(150)
            words[at:at] = shared
        texts.append(" ".join(words))
    ids = [None if i == 30 else i for i in range(len(texts))]
    words = [re.findall(r"\w+", (t or "").lower()) for t in texts]

    def runs(i, n):
        return {tuple(words[i][k : k + n]) for k in range(len(words[i]) - n + 1)}

    long, short = ([runs(i, n) for i in range(len(texts))] for n in (50, stretches.WINDOW))
    found = stretches.repeated_stretches(documents(spark, texts, ids)).collect()
    reported = {r.doc_id for r in found}
    for i, own in enumerate(ids):
        others = [j for j in range(len(texts)) if j != i]
        if any(long[i] & long[j] for j in others):
            assert own in reported
        if own is not None and not any(short[i] & short[j] for j in others):
            assert own not in reported
    for r in found:
        assert r.copies > 1 and r.removed == (r.doc_id != r.keep_id)
        if r.doc_id is not None:
            inside = tuple(words[r.doc_id][r.first_word : r.first_word + stretches.WINDOW])
            assert inside in short[r.keep_id] and r.n_words >= stretches.WINDOW


def test_passages_with_a_changed_word_inside_other_lines(spark):
    draw, texts = random.Random(8), []
    new = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    for n in (50, 51, 60, 60, 75):
        for at in (n // 2 - 1, n // 2):
            passage = new(n)
            for change in (passage[at : at + 1], new(1)):
                words = new(40) + passage[:at] + change + passage[at + 1 :] + new(40)
                texts.append("".join(w + ("\n" if i % 12 == 11 else " ") for i, w in enumerate(words)))
    texts.append(" ".join(new(200)))
    found = stretches.repeated_stretches(documents(spark, texts)).collect()
    assert {(r.doc_id, r.keep_id) for r in found} == {(i, i - i % 2) for i in range(len(texts) - 1)}


def test_a_repeated_row_shares_nothing_with_itself(spark):
    text = sentence(random.Random(7), 90)
    assert stretches.repeated_stretches(documents(spark, [text, text], [1, 1])).count() == 0


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert paragraphs.repeated_paragraphs(none).count() == 0
    assert stretches.repeated_stretches(none).count() == 0
