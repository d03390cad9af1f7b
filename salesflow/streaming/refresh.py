"""Keep the wide sales table current while sales files keep arriving.

Most wide rows depend only on their own sale and the (static) lookups; a few depend on
whole-table fill values: a sale with a missing date, store, family, amount or promotion count
takes the table's most frequent value or median, and a sale dated outside the oil calendar takes
a price derived from the dates of all sales.  The stored wide table keeps the two kinds apart in
one partition column ``_part``:

* ``e<epoch>``: rows of that batch that needed no fill value; final once written;
* ``filled``: every row that used a fill value, rebuilt each batch with the current fill values, so
  no row keeps a stale fill.

The sales behind the ``filled`` rows are kept by themselves, and so is how often each value occurs
(:mod:`salesflow.streaming.value_counts`).  A batch therefore reads its own sales and these two tables, not all
ingested sales.  It overwrites only its own partitions, so re-running it after a stop repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators.cleaning import fill_constants, fill_with
from salesflow.operators.joins import join_calendar_lookup
from salesflow.plans.etl import clean_stages, oil_by_date, unify_star
from salesflow.schemas import DAILY_SALES, DAILY_TRANSACTIONS, HOLIDAY_EVENTS, OIL_PRICES, STORES, WIDE_COLUMNS
from salesflow.sources.catalog import read_table, table_path
from salesflow.streaming.ingest import (
    SALES_COLUMNS,
    StreamTarget,
    ingest_batch,
    run_stream,
    sales_stream,
)
from salesflow.streaming.value_counts import add_batch, count_values, medians, most_frequent, read_counts

PART = "_part"
FILLED = "filled"
MEDIAN_COLUMNS = ["store_nbr", "sales", "onpromotion"]
MODE_COLUMNS = ["date", "family"]
WIDENED = ("store_nbr", "onpromotion")


def clean_lookups(spark: SparkSession, input_dir: str, stage_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Stores, transactions, holidays and oil cleaned as the ETL job cleans them."""
    raw = {n: read_table(spark, table_path(input_dir, n, fmt), n, fmt) for n in (STORES, DAILY_TRANSACTIONS, HOLIDAY_EVENTS, OIL_PRICES)}
    return clean_stages(raw, stage_dir).cleaned


def _needs_fill() -> F.Column:
    cond = None
    for c in MEDIAN_COLUMNS + MODE_COLUMNS:
        e = F.col(c).isNull()
        cond = e if cond is None else (cond | e)
    return cond


def fill_values(counts: DataFrame) -> dict[str, object]:
    """Most frequent date and family and exact medians of the numeric columns, from the counts of all values."""
    return {**most_frequent(counts), **medians(counts)}


def _wide_rows(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    return fill_constants(unify_star({DAILY_SALES: sales, **lookups}))


def _replace_part(rows: DataFrame, part: str, path: str) -> None:
    (
        rows.withColumn(PART, F.lit(part))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    )


def refresh_batch(new_rows: DataFrame, epoch: int, target: StreamTarget, lookups: dict[str, DataFrame]) -> None:
    """Write this batch's plain wide rows and rebuild the filled ones with current fill values."""
    spark = new_rows.sparkSession
    add_batch(count_values(new_rows, MEDIAN_COLUMNS, MODE_COLUMNS), epoch, target.value_counts)
    oil_dates = lookups[OIL_PRICES].select("date")
    complete, own_part = new_rows.where(~_needs_fill()), f"e{epoch:012d}"
    plain = complete.join(F.broadcast(oil_dates), ["date"], "left_semi")
    _replace_part(_wide_rows(plain, lookups), own_part, target.wide)
    outside = complete.join(F.broadcast(oil_dates), ["date"], "left_anti")
    _replace_part(new_rows.where(_needs_fill()).unionByName(outside), own_part, target.to_fill)
    candidates = spark.read.schema(new_rows.schema).parquet(target.to_fill).select(*SALES_COLUMNS)
    counts = read_counts(spark, target.value_counts, epoch)
    values = fill_values(counts)
    filled = _wide_rows(fill_with(candidates, values, widen_to_double=WIDENED), lookups)
    dates = counts.where("column = 'date'").select(F.col("text").cast("date").alias("date"))
    prices = oil_by_date(dates, lookups[OIL_PRICES])
    filled = join_calendar_lookup(filled, prices, ["date"]).withColumn(
        "dcoilwtico", F.coalesce(F.col("dcoilwtico"), F.col("_oil"))
    ).select(*WIDE_COLUMNS)
    _replace_part(filled, FILLED, target.wide)


def refresh_wide(
    spark: SparkSession,
    source_dir: str,
    lookups_dir: str,
    target_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    once: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Ingest arriving sales files and keep ``target_dir/wide`` equal to the ETL's wide table."""
    target = StreamTarget(target_dir, "wide_sales")
    lookups = clean_lookups(spark, lookups_dir, f"{target_dir.rstrip('/')}/lookups", fmt)

    def handle(batch: DataFrame, epoch: int) -> None:
        refresh_batch(ingest_batch(batch, epoch, target), epoch, target, lookups)

    stream = sales_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    return run_stream(stream, handle, target.checkpoint("wide"), once)


def read_wide(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored wide table, without its partition column."""
    return spark.read.parquet(StreamTarget(target_dir).wide).select(*WIDE_COLUMNS)
