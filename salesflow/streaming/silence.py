"""Stores that send no sales for a day or longer, watched while sales files arrive.

The state is small: per store the stretches of consecutive days it has sent rows for.  A batch adds its
days, which can start, join or extend stretches; the days between them, and those after the last one
up to the latest day of any store, are silent.  Two kinds of tables lie under the target folder, each with
one partition per batch, so a batch that runs again after a stop replaces what it wrote before:

* ``days``: the stretches of all stores after the batch;
* ``alerts``: what the batch changed: silent runs raised, and earlier alerts withdrawn because late
  rows arrived or because the run has grown and is raised again with its new length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.operators.cleaning import standardize_dates
from salesflow.streaming.ingest import EPOCH, run_stream, sales_stream

_DAYS = f"store_nbr long, first_sent date, last_sent date, {EPOCH} long"
RUN = ["store_nbr", "first_day", "last_day", "n_days", "ongoing"]


def join_stretches(stretches: DataFrame) -> DataFrame:
    """Stretches (store_nbr, first_sent, last_sent) with those that overlap or follow each other made one."""
    order = Window.partitionBy("store_nbr").orderBy("first_sent", "last_sent")
    reached = F.max("last_sent").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_sent") > F.date_add("reached", 1), F.lit(True)).cast("int")
    numbered = stretches.withColumn("reached", reached).withColumn("part", F.sum(begins).over(order))
    return numbered.groupBy("store_nbr", "part").agg(F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent")).drop("part")


def silent_runs(stretches: DataFrame) -> DataFrame:
    """Runs of silent days: store_nbr, first_day, last_day, n_days and whether the run reaches the latest day of any store."""
    latest = F.lit(stretches.agg(F.max("last_sent")).first()[0]).cast("date")
    following = F.lead("first_sent").over(Window.partitionBy("store_nbr").orderBy("first_sent"))
    gaps = stretches.withColumn("next", following).select(
        "store_nbr", F.date_add("last_sent", 1).alias("first_day"), F.coalesce(F.date_sub("next", 1), latest).alias("last_day")
    )
    n_days = (F.datediff("last_day", "first_day") + 1).cast("long")
    return gaps.where("first_day <= last_day").select(
        "store_nbr", "first_day", "last_day", n_days.alias("n_days"), (F.col("last_day") == latest).alias("ongoing")
    )


def _write(rows: DataFrame, epoch: int, path: str) -> None:
    """Write a batch's partition, in place of what an earlier try of the batch wrote."""
    rows.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch}")


def _stretches(spark: SparkSession, target: str, epoch: int) -> DataFrame:
    """The state after a batch; none before the first."""
    if epoch < 0:
        return spark.createDataFrame([], _DAYS).drop(EPOCH)
    return spark.read.schema(_DAYS).parquet(f"{target}/days/{EPOCH}={epoch}").drop(EPOCH)


def watch_batch(batch: DataFrame, epoch: int, target: str) -> None:
    """Add a batch of raw sales and write the alerts it raises and withdraws."""
    spark, before = batch.sparkSession, _stretches(batch.sparkSession, target, epoch - 1)
    sent = standardize_dates(batch).where("date IS NOT NULL AND store_nbr IS NOT NULL").select("store_nbr", "date").distinct()
    new = sent.select("store_nbr", F.col("date").alias("first_sent"), F.col("date").alias("last_sent"))
    _write(join_stretches(before.unionByName(new)), epoch, f"{target}/days")
    old, now = silent_runs(before), silent_runs(_stretches(spark, target, epoch))
    raised, withdrawn = now.exceptAll(old), old.exceptAll(now)
    changes = withdrawn.withColumn("change", F.lit("withdrawn")).unionByName(raised.withColumn("change", F.lit("raised")))
    _write(changes, epoch, f"{target}/alerts")


def watch_stores(
    spark: SparkSession, source_dir: str, target: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None, once: bool = True
):
    """Watch the sales files that arrive in ``source_dir``, keeping state and alerts under ``target``."""
    stream = sales_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    return run_stream(stream, lambda batch, epoch: watch_batch(batch, epoch, target), f"{target}/_checkpoint", once)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts in the order of batches (``_epoch``): runs with their ``change``, raised or withdrawn."""
    return spark.read.parquet(f"{target}/alerts")


def read_silent_stores(spark: SparkSession, target: str) -> DataFrame:
    """The silent runs that stand now: every alert raised and not withdrawn."""
    standing = F.sum(F.when(F.col("change") == "raised", 1).otherwise(-1))
    return read_alerts(spark, target).groupBy(*RUN).agg(standing.alias("standing")).where("standing > 0").select(*RUN)
