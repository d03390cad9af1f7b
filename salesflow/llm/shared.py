"""Small helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.session import ensure_checkpoint_dir


#: Setting for the size of the batches that Python workers get, and what it is set to where it is unset.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit batches for Python workers by bytes, not only by rows: texts can be long, and a batch is held several times."""
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sample_of_groups(rows: DataFrame, group: str, id_col: str, most: int) -> DataFrame:
    """Of each group the ``most`` rows whose ids have the smallest hashes; all rows of smaller groups.

    Rows are counted first, and only those with a hash below a limit worked out from the count are
    ranked, so no task gets many more rows than it keeps.  The limit leaves room for about twice as
    many.  Ids that many rows repeat can make a sample smaller, never larger.  The counts are sent to all
    tasks: groups are the classes of a model, which the driver holds anyway.
    """
    size, place, limit = (unused_name(rows, name) for name in ("size", "place", "limit"))
    order = F.xxhash64(id_col)
    sizes = rows.groupBy(F.col(group).alias(limit)).agg(F.count("*").alias(size))
    low = order.cast("double") / 2.0**64 + 0.5 <= (2.0 * most + 50) / F.col(size)
    first = Window.partitionBy(group).orderBy(order, id_col)
    near = rows.join(F.broadcast(sizes), F.col(group) == F.col(limit)).filter(low)
    return near.withColumn(place, F.row_number().over(first)).filter(F.col(place) <= most).select(*rows.columns)


def row_key(id_col: str, text_col: str) -> Column:
    """128 bits that name a row by its id and text; never null, so rows without an id or text join too."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(
        F.xxhash64(F.col(id_col), F.col(text_col).isNull(), text).alias("a"), F.xxhash64(text, F.length(text)).alias("b")
    )


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``kept.key``; a row that repeats id and text comes once."""
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    return keyed.join(kept.select(F.col("key").alias(key)), key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not in ``dropped.key``; repeated rows stay repeated."""
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    return keyed.join(dropped.select(F.col("key").alias(key)), key, "left_anti").select(*docs.columns)
