"""A ledger of delivered CSV files, kept while their lines arrive.

Each batch of lines is compared with the records of all earlier ones.  Two tables under the target
folder hold the state, each with one partition per batch, so a batch that runs again after a stop
replaces what it wrote before:

* ``records``: a digest of every distinct good record, written by the batch that brought it first;
* ``ledger``: the batch's new, repeated and malformed rows per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import list_files
from salesflow.sources.exports import parsed_lines
from salesflow.streaming.ingest import EPOCH, run_stream

_RECORDS = f"table_name string, record binary, file_name string, {EPOCH} long"
_FILE = ["table_name", "file_name"]


def record_batch(batch: DataFrame, epoch: int, target: str) -> None:
    """Add a batch of lines to the ledger; of equal records the earliest line's file brought the new one."""
    spark = batch.sparkSession
    lines = parsed_lines(batch).withColumn("record", F.unhex(F.sha2(F.to_json("cells", {"ignoreNullFields": "false"}), 256)))
    good, data = F.col("good") & ~F.col("is_header"), ~F.col("is_header")
    first = lines.where(good).groupBy("table_name", "record").agg(
        F.min_by("file_name", F.struct("arrived_at", "line_id")).alias("file_name")
    )
    if list_files(spark, f"{target}/records") is not None:
        known = spark.read.schema(_RECORDS).parquet(f"{target}/records").where(F.col(EPOCH) < epoch)
        first = first.join(known, ["table_name", "record"], "left_anti")
    _replace_epoch(first, epoch, f"{target}/records")
    added = spark.read.schema(_RECORDS).parquet(f"{target}/records").where(F.col(EPOCH) == epoch)
    new = added.groupBy(*_FILE).agg(F.count("*").alias("n_new"))
    seen = lines.groupBy(*_FILE).agg(F.count_if(good).alias("n_good"), F.count_if(data & ~F.col("good")).alias("n_bad"))
    counted = seen.join(new, _FILE, "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)))
    _replace_epoch(counted, epoch, f"{target}/ledger")


def _replace_epoch(rows: DataFrame, epoch: int, path: str) -> None:
    (
        rows.withColumn(EPOCH, F.lit(epoch).cast("long")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(path)
    )


def follow_deliveries(
    spark: SparkSession, source_dir: str, target: str, file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None, once: bool = True,
):
    """Keep the ledger under ``target`` current with the files of lines that arrive in ``source_dir``."""
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return run_stream(
        reader.parquet(source_dir), lambda batch, epoch: record_batch(batch, epoch, target), f"{target}/_checkpoint", once
    )


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Per file the rows that were new, already delivered and malformed."""
    return spark.read.parquet(f"{target}/ledger").groupBy(*_FILE).agg(
        F.sum("n_new").alias("n_new"), F.sum(F.col("n_good") - F.col("n_new")).alias("n_repeated"), F.sum("n_bad").alias("n_bad")
    )
