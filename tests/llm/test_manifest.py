"""Merkle proofs against trees built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesflow.llm import manifest
from tests.llm.corpus import documents, odd_texts

digest = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def test_positions_in_the_log():
    for leaves in [*range(1, 40), 255, 256]:
        nodes = [digest(str(i)) for i in range(leaves)]
        levels = _levels(nodes)
        log = manifest.append_nodes(nodes, len(levels) - 1)
        assert len(log) == sum(map(len, levels))
        for level, row in enumerate(levels):
            assert [log[manifest.position(level, i, leaves)] for i in range(len(row))] == row


@pytest.mark.parametrize("bits", [2, 8])
def test_proofs_lead_to_the_root(spark, monkeypatch, tmp_path, bits):
    """Small segments give many tiers; a group holds most rows, one a single row, and one has no name."""
    monkeypatch.setattr(manifest, "SEGMENT_BITS", bits)
    monkeypatch.setattr(manifest, "SEGMENT", 1 << bits)
    texts = odd_texts() + [f"text {i}" for i in range(60)]
    ids = [None, 5, 5, *range(len(texts) - 3)]
    group = F.when(F.col("doc_id") == 50, "é").when(F.col("doc_id") > 52, "z").when(F.col("doc_id") > 4, "a")
    docs = documents(spark, texts, ids).withColumn("tree", group)
    rows = docs.select("doc_id", "tree", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("place"))
    manifest.write_manifest(rows, "tree", ["doc_id"], "place", str(tmp_path / "log"))
    proofs = manifest.read_proofs(spark, str(tmp_path / "log"))
    changed = F.when(F.col("row.doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("row.place"))
    found = proofs.withColumn("folded", manifest.folded(changed, F.col("place"), F.col("siblings"))).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, text in zip(ids, texts):
        name = None if i is None or i <= 4 else "é" if i == 50 else "z" if i > 52 else "a"
        trees.setdefault(name, []).append((i is not None, i, digest(field(i), field(text))))
    order = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    subroots = {name: _levels([leaf for *_, leaf in sorted(trees[name])])[-1][0] for name in order}
    root = _levels([subroots[name] for name in order])[-1][0]
    assert len(found) == len(texts)
    for row in found:
        assert (row.subroot, row.root) == (subroots[row.row.tree], root)
        assert (row.folded == root) == (row.row.doc_id != 7)


def test_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    manifest.write_manifest(rows, "lang", ["doc_id"], "leaf", str(tmp_path / "log"))
    assert manifest.read_proofs(spark, str(tmp_path / "log")).count() == 0
