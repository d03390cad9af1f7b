"""The corpus jobs over whole tables, against plain Python."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash

from salesflow.llm import bpe, personal_data, queries
from tests.helpers import data_dir
from tests.llm.test_encoding import RANKS
from tests.llm.test_personal_data import _plain

SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_exact_duplicates(spark, folder, docs):
    groups = {}
    for d in docs:
        groups.setdefault(SPACE.sub("", d.text or ""), []).append(d)
    expected = set()
    for text, own in groups.items():
        keep = min(own, key=lambda d: (-len(d.text or ""), d.doc_id)).doc_id
        expected |= {(d.doc_id, keep, len(own), d.doc_id == keep, _sha(text)) for d in own}
    found = queries.exact_duplicate_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(docs)


def test_fingerprints_and_components(spark, folder, docs):
    def fingerprint(text: str) -> int:
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        pieces = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))

    prints = {d.doc_id: fingerprint(d.text or "") for d in docs}
    found = {r.doc_id: r for r in queries.simhash_components(spark, folder).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    ids, values = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    close = np.bitwise_count(values[:, None] ^ values) <= 3
    label = np.arange(len(ids))
    while not np.array_equal(label, lower := np.where(close, label, len(ids)).min(axis=1)):
        label = lower
    assert [found[i].component_id for i in ids] == ids[label].tolist()


def test_token_digests(spark, folder, docs):
    import base64

    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in bpe.read_ranks(RANKS).splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in queries.token_round_trip(spark, folder).collect()}
    assert len(found) == len(docs)
    for d in docs:
        ids = library.encode_ordinary(d.text or "")
        assert tuple(found[d.doc_id])[1:4] == (len(ids), _sha(" ".join(map(str, ids))), _sha(d.text or ""))


def test_shards(spark, folder, docs):
    found = queries.shuffled_shards(spark, folder).collect()
    text = {d.doc_id: (d.text or "").encode() for d in docs}
    assert sorted(r.doc_id for r in found) == sorted(text)
    assert all((r["size"], r.text_crc32) == (len(text[r.doc_id]) + 16, zlib.crc32(text[r.doc_id])) for r in found)
    slots = [sorted(r.slot for r in found if r.shard == shard) for shard in range(40)]
    assert all(own == list(range(len(own))) for own in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_personal_data_digests(spark, folder, docs):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert len(found) == len(docs)
    for d in docs:
        row, plain = found[d.doc_id], _plain(d.text or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in plain]
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [sum(p[0] == kind for p in plain) for kind in personal_data.KINDS]
        assert row.base_sha256 == _sha(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}


def test_learned_scores_name_the_held_out_documents(spark, folder, docs):
    held_out = {d.doc_id: zlib.crc32(str(d.doc_id).encode()) % 5 == 0 for d in docs}
    for job, label in ((queries.document_quality, "predicted"), (queries.document_languages, "lang_pred")):
        found = job(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in found} == held_out and len(found) == len(docs)
        assert all(0 <= r.score <= 1 and r[label] is not None for r in found)
