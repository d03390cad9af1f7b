"""Token ids against the tiktoken library, chat round trips, and sharding."""

import base64
import collections
import hashlib
import os
import random
import tracemalloc

import tiktoken

from pyspark.sql import functions as F

from salesflow.llm import bpe, chat, sharding
from tests.llm.corpus import documents, odd_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = ["a", "B", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "日本", "😀", "'s", "'LL", "12", "½", "!!", "_", "ß"]


def test_ids_match_tiktoken(spark):
    draw, raw = random.Random(1), bpe.read_ranks(RANKS)
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts() + ["<|endoftext|>", "ab" * 2000] + ["".join(draw.choices(PIECES, k=40)) for _ in range(300)]
    rows = bpe.with_token_ids(documents(spark, texts), raw, name="b").withColumn("again", bpe.decode_ids(F.col("b.ids"), raw)).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.b.ids == library.encode_ordinary(text)
        assert bytes(row.b.decoded) == bytes(row.again) == text.encode()


def test_portions_do_not_change_the_ids(monkeypatch):
    own, text = bpe.encoder(bpe.read_ranks(RANKS)), "one two  three's \n four 5 six, seven " * 20
    whole = own.encode(text).tolist()
    monkeypatch.setattr(bpe, "PORTION_CHARS", 7)
    assert len(list(bpe._portions(text))) > 20 and own.encode(text).tolist() == whole


def test_events_fold_to_final_messages(spark):
    """Made-up chat: a slip is edited, and an answer is streamed, discarded and streamed again."""
    log = [
        (1, 1, 0, "message", "user", "helo"), (1, 1, 1, "edit", None, "hello"),
        (1, 2, 0, "message", "assistant", None), (1, 2, 1, "delta", None, "bad"),
        (1, 2, 2, "regenerate", None, None), (1, 2, 4, "delta", None, "there"), (1, 2, 3, "delta", None, "Hi "),
        (None, 1, 0, "delta", None, "lost"),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq int, kind string, role string, text string")
    found = {(r.conv_id, r.message): (r.role, r.text) for r in chat.fold_events(events.repartition(3)).collect()}
    assert found == {(1, 1): ("user", "hello"), (1, 2): ("assistant", "Hi there"), (None, 1): (None, "lost")}


def test_conversations_read_back(spark):
    """Made-up turns full of control strings, backslashes and line breaks."""
    draw = random.Random(2)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "s>", "\n", "ok", " ", "😀", "$1", "<\\s>"]
    said = lambda n: "".join(draw.choices(parts, k=n))
    turns = [(c, m, draw.choice(["user", "assistant", "system", "a\nb\\", ""]), said(draw.randrange(9))) for c in range(40) for m in range(12)]
    messages = spark.createDataFrame(turns, "conv_id long, message long, role string, text string").repartition(4)
    rendered = chat.render_conversations(messages)
    rows = rendered.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"))
    for row in rows.collect():
        own = [(role, text) for conv, _, role, text in turns if conv == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(text for role, text in own if role == "assistant")


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(1003).select((F.col("id") % 7).alias("doc_id"), F.lit(None).cast("string").alias("text"))
    found = sharding.assign_shards(rows, 10, seed=3).collect()
    shards = collections.defaultdict(list)
    for row in found:
        shards[row.shard].append(row.slot)
    assert sorted(map(len, shards.values())) == [100] * 7 + [101] * 3
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sharding.assign_shards(rows.limit(0), 10).count() == 0
    assert sharding.assign_shards(rows.limit(3), 10).count() == 3


def test_every_place_is_equally_likely(spark):
    """Chi-squared of where the rows of one source end up, over several seeds."""
    counts = collections.Counter()
    for seed in range(4):
        rows = sharding.assign_shards(spark.range(2000).repartition(5, "id"), 8, seed=seed).filter("id < 400").collect()
        counts.update(r.shard for r in rows)
    assert sum((counts[s] - 200) ** 2 / 200 for s in range(8)) < 30


def test_matrix_adds_up():
    matrix = sharding.communication_matrix([5, 0, 17, 3], 4, 0)
    assert matrix.sum(1).tolist() == [5, 0, 17, 3] and sorted(matrix.sum(0)) == [6, 6, 6, 7]


def test_shards_are_written_in_order(spark, tmp_path):
    sharding.write_shards(sharding.assign_shards(spark.range(50), 3), str(tmp_path / "shards"))
    one = spark.read.parquet(str(tmp_path / "shards" / "shard=1")).collect()
    assert [r.slot for r in one] == sorted(r.slot for r in one)


def test_perfect_hash_has_no_gaps():
    keys = [hashlib.md5(str(i).encode()).digest()[: 1 + i % 9] + str(i).encode() for i in range(5000)]
    table = bpe.PerfectHash(keys)
    assert sorted(map(table.find, keys)) == list(range(5000)) and table.find(b"absent") == -1


def test_remembered_pieces_take_little_memory():
    tracemalloc.start()
    try:
        ids = bpe.PieceIds(lambda data: data[:4] * 2)
        for i in range(400_000):
            ids[f"piece{i}"]
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
