"""Finding the few rows that have an equal one without sending the whole table through a shuffle.

Grouping a large table by all its columns shuffles every row and fills each task's memory with rows that have
no copy.  Here only a hash of each row is shuffled.  Rows with equal values have equal hashes, so a row whose
hash occurs once has no copy; only the others are compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that one bitmap of Spark's ``bitmap_construct_agg`` holds (4 KB).
BITMAP_BITS = 32768
#: Bitmaps for the hashes that several rows share: 8 MB at most, however large the table.
REPEAT_BITMAPS = 2048


def mark_members(
    rows: DataFrame, key: Column, hashes: DataFrame, bitmaps: int, name: str, number: str = "_bitmap_number", bits: str = "_bits"
) -> DataFrame:
    """``rows`` with a boolean column ``name``, true wherever the hash ``key`` is in ``hashes.hash`` and for few other rows.

    The hashes set bits in ``bitmaps`` bitmaps that every task gets.  ``number`` and ``bits`` are names that no column has.
    """
    bit = lambda hashed: F.pmod(hashed, F.lit(bitmaps * BITMAP_BITS))
    place_of = lambda hashed: F.floor(bit(hashed) / BITMAP_BITS).cast("int")
    filled = (
        hashes.select(place_of(F.col("hash")).alias(number), (bit(F.col("hash")) % BITMAP_BITS).alias("bit"))
        .repartition(number)
        .groupBy(number)
        .agg(F.bitmap_construct_agg("bit").alias(bits))
    )
    place = (bit(key) % BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring(F.col(bits), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn(number, place_of(key)).join(F.broadcast(filled), number, "left")
    return marked.select(*rows.columns, F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False)).alias(name))


def mark_repeats(rows: DataFrame, name: str = "_may_repeat") -> DataFrame:
    """``rows`` with a boolean column ``name``, true for every row that has an equal one (nulls equal) and for few others."""
    key = F.xxhash64(*rows.columns)
    # Dealt out before they are counted: nearly all hashes differ, so counting them earlier would only fill memory.
    # The number of parts is fixed because hashes are small on disk but not in memory; merged parts would be large there.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = rows.select(key.alias("hash")).repartition(parts, "hash").groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return mark_members(rows, key, shared, REPEAT_BITMAPS, name)
