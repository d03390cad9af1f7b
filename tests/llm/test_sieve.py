"""Marked rows, and samples of groups, against plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from salesflow.llm.shared import sample_of_groups
from salesflow.llm.sieve import with_suspicion


def test_every_member_is_marked_and_few_others(spark):
    draw = random.Random(1)
    keys = [draw.getrandbits(64) - (1 << 63) for _ in range(20_000)]
    for n in (0, 1, 3000):
        rows = spark.createDataFrame([(k, "x") for k in keys + [None, keys[0]]], "bits long, bitmap_number string")
        members = spark.createDataFrame([(k,) for k in keys[:n] + keys[:1] * (n > 0) + [None]], "member long")
        marked = with_suspicion(rows, F.col("bits"), members, "partner")
        assert marked.columns == ["bits", "bitmap_number", "partner"]
        found = marked.collect()
        assert Counter(r.bits for r in found) == Counter(keys + [None, keys[0]])
        named = {r.bits for r in found if r.partner}
        assert set(keys[:n]) <= named and None not in named and len(named) <= n + 0.05 * len(keys)


def test_samples_are_the_smallest_hashes_of_each_group(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") < 20, "few").when(F.col("id") % 3 == 0, "some").otherwise("many").alias("size"))
    hashed = rows.withColumn("hash", F.xxhash64("id")).collect()
    expected = set()
    for name in ("few", "some", "many"):
        expected |= {r.id for r in sorted((r for r in hashed if r["size"] == name), key=lambda r: r.hash)[:100]}
    found = sample_of_groups(rows, "size", "id", 100)
    assert found.columns == rows.columns and {r.id for r in found.collect()} == expected
