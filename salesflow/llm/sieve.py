"""Telling rows without a partner from the others before anything wide is shuffled.

Few texts have a copy or a suspected benchmark passage, yet a join sends every text through the
shuffle to find that out.  Here the keys of those few set bits in a table of bitmaps that every task
gets, and a row whose bit is unset can't be among them.  A set bit proves nothing, so the join
still follows for the rows that it marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from salesflow.llm.shared import materialised, unused_name
from salesflow.operators.sieve import BITMAP_BITS, mark_members

#: Bits for each key, so that about one foreign row in 64 is marked by chance.
BITS_PER_KEY = 64
#: All bitmaps together take no more than 32 MB; with more keys than fit, more rows are marked by chance.
MOST_BITMAPS = 8192


def with_suspicion(rows: DataFrame, key: Column, members: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``, true wherever the hash ``key`` is in ``members`` and for few other rows.

    ``members`` has a single long column, also of hashes; nulls in it count for nothing.  Rows whose key is null
    are not marked.  No row is lost, repeated or shuffled.
    """
    hashes = materialised(members.toDF("hash").dropna())
    bitmaps = min(MOST_BITMAPS, 1 << (hashes.count() * BITS_PER_KEY // BITMAP_BITS).bit_length())
    return mark_members(rows, key, hashes, bitmaps, name, unused_name(rows, "bitmap_number"), unused_name(rows, "bits"))
