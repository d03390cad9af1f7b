"""A Merkle manifest of a dataset: proof that a row is part of it, unchanged, without the other rows.

The rows of each group, in order, are the leaves of a tree in which every two neighbours are hashed
into their parent; an odd last node is hashed alone.  The groups' roots, in order, are the leaves of one
more tree, whose root stands for the whole dataset.

The nodes are kept in an append log.  Builders take aligned segments of SEGMENT leaves and append every
node as soon as all below it is there, which is the tree's postorder.  Where a node stands follows from
the sizes of the complete subtrees before it (``position``), so siblings are addressed directly when a
proof is read, and no links are stored.  A segment's root is a leaf of a segment one tier up, so that no
task sees more than SEGMENT leaves at once however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.shared import bound_batches, materialised

#: Levels of a segment, and its leaves.
SEGMENT_BITS = 8
SEGMENT = 1 << SEGMENT_BITS


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of the columns' values as text, each after its length in bytes; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, place: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up (see ``read_proofs``)."""
    steps = F.transform(siblings, lambda sibling, level: F.struct(sibling.alias("digest"), F.getbit(place, level).alias("right")))
    parent = lambda node, s: F.when(s["right"] == 1, F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"]))
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(parent(node, s), 256))


def write_manifest(leaves: DataFrame, group: str, order: list[str], leaf: str, path: str) -> None:
    """Write the log for ``leaves`` to the new folder ``path``.

    ``leaf`` is the column with the rows' digests.  Each value of ``group`` has a tree; trees are ordered by
    the bytes of that value, null first.  Leaves are ordered by the columns ``order``, nulls first, and
    by their digests where these tie; repeated rows are leaves of their own.  The columns of ``leaves`` are stored
    with the log, so pass those that name a row, and no texts.  An empty table gives a log without nodes.
    """
    bound_batches(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.struct(*order, leaf).alias("order"), F.col(leaf).alias("digest"), F.struct(*leaves.columns).alias("row"))
    _write_tiers(_placed(rows), f"{path}/rows")
    roots = _roots(leaves.sparkSession, f"{path}/rows").select(
        F.lit("").alias("tree"), F.struct("tree").alias("order"), "digest", F.struct("tree", _levels(F.col("size")).alias("height")).alias("row")
    )
    _write_tiers(_placed(roots), f"{path}/groups")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a manifest with its proof: row (a struct), subroot, root, place and siblings.

    ``siblings`` has one digest for each level from the leaf up to the root, empty where a node was hashed
    alone; bit i of ``place`` tells whether the node of level i is the right one of its pair.
    """
    start = lambda siblings, *carried: (F.lit(0).cast("long").alias("place"), siblings.alias("siblings"), F.struct(*carried).alias("carried"))
    root = _roots(spark, f"{path}/groups").select("tree", *start(F.array().cast("array<string>"), F.col("digest").alias("root")))
    groups = _with_siblings(spark, f"{path}/groups", root)
    whole = groups.select("row.tree", *start(
        F.col("siblings"), "carried.root", F.col("digest").alias("subroot"), F.call_function("shiftleft", "place", "row.height").alias("group")
    ))
    return _with_siblings(spark, f"{path}/rows", whole).select(
        "row", "carried.subroot", "carried.root", (F.col("place") + F.col("carried.group")).alias("place"), "siblings"
    )


def _levels(size: Column) -> Column:
    """Levels above the leaves of a tree of ``size`` leaves."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with their place in their tree, from 0, and the tree's size; no tree needs to fit in a task."""
    ordered = materialised(materialised(rows).repartitionByRange("tree", "order").sortWithinPartitions("tree", "order"))
    # These numbers go up by one within a partition, whose own number is in the upper bits.
    at = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    parts = at.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    whole, before = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("part")
    starts = parts.select(
        "tree", "part", (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size")
    )
    return at.join(starts, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row")


def _write_tiers(nodes: DataFrame, path: str) -> None:
    """Append the segments of all tiers, the leaves' one first, until every tree has a single segment."""
    spark, row_type, tier = nodes.sparkSession, nodes.schema["row"].dataType, 0
    while True:
        segments = nodes.groupBy("tree", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members")
        )
        height = F.when(F.col("size") > SEGMENT, SEGMENT_BITS).otherwise(_levels(F.col("size")))
        log = segments.withColumn("height", height.cast("int")).withColumn("nodes", _log_of(F.col("members.digest"), F.col("height")))
        log.write.parquet(f"{path}/tier={tier}")
        written = spark.read.parquet(f"{path}/tier={tier}")
        if (written.agg(F.max("size")).first()[0] or 0) <= SEGMENT:
            return
        nodes = written.select(
            "tree", F.col("segment").alias("place"), F.ceil(F.col("size") / SEGMENT).alias("size"), F.element_at("nodes", -1).alias("digest"),
            F.lit(None).cast(row_type).alias("row"),
        )
        tier += 1


def _roots(spark: SparkSession, path: str) -> DataFrame:
    """Root and number of leaves of every tree."""
    log = spark.read.parquet(path)
    sizes = log.filter("tier = 0 and segment = 0").select("tree", "size")
    top = log.filter(F.col("tier") == _top(log)).select("tree", F.element_at("nodes", -1).alias("digest"))
    return top.join(sizes, "tree")


def _top(log: DataFrame) -> int:
    return log.agg(F.max("tier")).first()[0] or 0


def _with_siblings(spark: SparkSession, path: str, roots: DataFrame) -> DataFrame:
    """Every leaf (tree, place, digest, row) with the siblings on its way up, those of its tree's root included.

    ``roots`` has a row (tree, place 0, siblings, carried) for every tree.  What it carries goes down from tier to tier,
    each joined by segments, so that the leaves themselves are never shuffled.
    """
    log, found = spark.read.parquet(path), roots
    for tier in range(_top(log), -1, -1):
        above = found.select("tree", F.col("place").alias("segment"), F.col("siblings").alias("above"), "carried")
        segments = log.filter(F.col("tier") == tier).join(above, ["tree", "segment"])
        own = segments.withColumn("own", _siblings_in(F.col("nodes"), F.size("members"), F.col("height")))
        each = own.select("tree", "above", "carried", F.explode(F.arrays_zip("members", "own")).alias("leaf"))
        found = each.select("tree", "carried", "leaf.members.*", F.concat("leaf.own", "above").alias("siblings"))
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _log_of(digests: pd.Series, heights: pd.Series) -> pd.Series:
    return pd.Series([append_nodes(list(d), h) for d, h in zip(digests, heights)], dtype=object)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _siblings_in(nodes: pd.Series, leaves: pd.Series, heights: pd.Series) -> pd.Series:
    return pd.Series([[siblings(n, i, m, h) for i in range(m)] for n, m, h in zip(nodes, leaves, heights)], dtype=object)


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """All nodes of a segment in the order in which they are completed."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == 2:
            close(level)

    def close(level: int) -> None:
        pair, waiting[level] = waiting[level], []
        append(level + 1, sha256("".join(pair).encode()).hexdigest())

    for leaf in leaves:
        append(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of a segment's node, by its level and its number there."""
    if (index + 1) << level <= leaves:  # complete with its last leaf, before which come the complete subtrees of all earlier ones
        last = ((index + 1) << level) - 1
        return 2 * last - last.bit_count() + level
    # The last nodes of the levels that have no complete one there follow at the end, lowest first.
    complete_levels = (leaves & -leaves).bit_length()
    return 2 * leaves - leaves.bit_count() + level - complete_levels


def siblings(nodes: list[str], leaf: int, leaves: int, height: int) -> list[str]:
    """The siblings of a leaf and of the nodes above it, read from a segment's log; empty where there is none."""
    found = []
    for level in range(height):
        other = (leaf >> level) ^ 1
        found.append(nodes[position(level, other, leaves)] if other << level < leaves else "")
    return found
