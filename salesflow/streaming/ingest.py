"""Incremental ingestion of daily sales files with Structured Streaming.

New files in a source folder are read as a stream with the declared schema; each micro-batch
goes through ``foreachBatch`` into Parquet tables under a target folder:

* ``sales``: the ingested sales, dates parsed, every distinct raw row once, partitioned by
  month of the sale date.  A batch keeps its distinct rows that are not yet in the table (an
  anti-join on every column, nulls equal) and appends them tagged with the batch number
  ``_epoch``.  Only the month partitions the batch touches are read for that comparison, so a
  day's batch does not scan the whole history.
* ``store_totals``: running per-store totals, one small snapshot per batch, advanced by the
  rows that batch added.
* ``wide``: the wide sales table kept current (see :mod:`salesflow.streaming.refresh`).

A batch that is re-run after a stop finds the rows it already appended by their ``_epoch``, so
every step can be repeated without losing or double-counting rows; the stream's checkpoint in
the target folder records which files each batch read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.expressions import decimal_sum
from salesflow.operators.cleaning import drop_duplicate_rows, standardize_dates
from pyspark.sql import types as T

from salesflow.schemas import DAILY_SALES, RAW_SCHEMAS
from salesflow.session import list_files
from salesflow.sources.catalog import table_path

EPOCH = "_epoch"
MONTH = "_month"
SALES_COLUMNS = [f.name for f in RAW_SCHEMAS[DAILY_SALES].fields]
# The stored sales table: dates parsed, batch number, partitioned by sale month.
STORED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType) for f in RAW_SCHEMAS[DAILY_SALES].fields]
    + [T.StructField(EPOCH, T.LongType()), T.StructField(MONTH, T.StringType())]
)


def _month(date_col: str = "date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


@dataclass(frozen=True)
class StreamTarget:
    """Folder layout of a streaming target.

    Each stream numbers its own batches, so each has a sales table of its own.
    """

    root: str
    sales_table: str = "sales"

    @property
    def sales(self) -> str:
        return f"{self.root.rstrip('/')}/{self.sales_table}"

    @property
    def totals(self) -> str:
        return f"{self.root.rstrip('/')}/store_totals"

    @property
    def wide(self) -> str:
        return f"{self.root.rstrip('/')}/wide"

    @property
    def to_fill(self) -> str:
        """Sales whose wide rows depend on fill values."""
        return f"{self.root.rstrip('/')}/wide_to_fill"

    @property
    def value_counts(self) -> str:
        """How often each value of the columns with fill values occurs."""
        return f"{self.root.rstrip('/')}/value_counts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def sales_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sales files arriving in ``source_dir`` (matching ``file_pattern``), declared types."""
    reader = spark.readStream.schema(RAW_SCHEMAS[DAILY_SALES]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stored_sales(spark: SparkSession, input_dir: str, table: str = DAILY_SALES) -> tuple[str, str]:
    """(folder, file pattern) by which a stream reads a stored table: one file, or a folder of part files."""
    path = table_path(input_dir, table, "parquet")
    entries = list_files(spark, path)
    if entries is None:
        raise FileNotFoundError(path)
    folder, name = path.rsplit("/", 1)
    return (folder, name) if [e[0] for e in entries] == [name] else (path, "*")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_sales_table(spark: SparkSession, target: StreamTarget) -> DataFrame | None:
    """The ingested sales (with their batch number), or None before the first batch."""
    if not _exists(spark, target.sales):
        return None
    return spark.read.schema(STORED_SCHEMA).parquet(target.sales)


def ingest_batch(batch: DataFrame, epoch: int, target: StreamTarget) -> DataFrame:
    """Append the batch's new distinct rows to the sales table; returns this epoch's rows.

    Rows the same epoch appended before a stop are kept and not appended again.
    """
    spark = batch.sparkSession
    parsed = standardize_dates(batch).select(*SALES_COLUMNS)
    rows = drop_duplicate_rows(parsed)
    existing = read_sales_table(spark, target)
    # The batch's months (bounded by the calendar) select the partitions to compare with.
    months = [r[0] for r in parsed.select(_month().alias(MONTH)).distinct().collect()]
    known = [m for m in months if m is not None]
    touched = F.col(MONTH).isin(known) if known else F.lit(False)
    if len(known) < len(months):
        touched = touched | F.col(MONTH).isNull()
    if existing is not None:
        existing = existing.where(touched).select(*SALES_COLUMNS)
        cond = None
        for c in SALES_COLUMNS:
            e = rows[c].eqNullSafe(existing[c])
            cond = e if cond is None else (cond & e)
        rows = rows.join(existing, cond, "left_anti")
    (
        rows.withColumn(EPOCH, F.lit(epoch).cast("long")).withColumn(MONTH, _month())
        .write.mode("append").partitionBy(MONTH).parquet(target.sales)
    )
    return read_sales_table(spark, target).where(touched & (F.col(EPOCH) == epoch)).select(*SALES_COLUMNS)


def update_store_totals(new_rows: DataFrame, epoch: int, target: StreamTarget) -> None:
    """Write the totals snapshot of this epoch: the previous snapshot plus the epoch's rows."""
    spark = new_rows.sparkSession
    delta = new_rows.groupBy("store_nbr").agg(
        decimal_sum("sales").alias("_sum"), F.count(F.col("sales")).alias("_known"), F.count(F.lit(1)).alias("_rows")
    )
    if _exists(spark, target.totals):
        prev = spark.read.parquet(target.totals).where(F.col(EPOCH) < epoch)
        last = prev.agg(F.max(EPOCH)).first()[0]
        if last is not None:
            base = prev.where(F.col(EPOCH) == last).select("store_nbr", "_sum", "_known", "_rows")
            delta = base.unionByName(delta).groupBy("store_nbr").agg(
                F.sum("_sum").alias("_sum"), F.sum("_known").alias("_known"), F.sum("_rows").alias("_rows")
            )
    (
        delta.withColumn(EPOCH, F.lit(epoch).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH).parquet(target.totals)
    )


def read_store_totals(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """store_nbr, total_sales (null if no known sales) and n_rows from the latest snapshot."""
    snaps = spark.read.parquet(target.totals)
    last = snaps.agg(F.max(EPOCH)).first()[0]
    return snaps.where(F.col(EPOCH) == last).select(
        "store_nbr",
        F.when(F.col("_known") > 0, F.col("_sum").cast("double")).alias("total_sales"),
        F.col("_rows").cast("long").alias("n_rows"),
    )


def run_stream(stream: DataFrame, handler, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start ``handler(batch, epoch)`` over the stream; with ``once`` process what is there, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def ingest_sales(spark: SparkSession, source_dir: str, target_dir: str, file_pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Ingest arriving sales files into ``target_dir/sales`` and keep ``store_totals`` current."""
    target = StreamTarget(target_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        update_store_totals(ingest_batch(batch, epoch, target), epoch, target)

    stream = sales_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    return run_stream(stream, handle, target.checkpoint("ingest"), once)


def read_ingested_sales(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested sales table without its batch numbers."""
    table = read_sales_table(spark, StreamTarget(target_dir))
    if table is None:
        return spark.createDataFrame([], RAW_SCHEMAS[DAILY_SALES]).withColumn("date", F.col("date").cast("date"))
    return table.select(*SALES_COLUMNS)
