"""Reading the raw inputs: one table per file or folder, each with its declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.schemas import HOLIDAY_EVENTS, RAW_SCHEMAS, ROW_ORDER, TABLE_NAMES
from salesflow.sources.exports import bad_lines, export_table

# Tables whose row order carries meaning ("the first event listed for a date").
ORDERED_TABLES = (HOLIDAY_EVENTS,)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet", with_row_order: bool | None = None
) -> DataFrame:
    """Read one raw table with its declared schema; dates stay text.

    With ``with_row_order`` the table gains ``_row_order``, the row's position in its source
    (file path, then row number within the file), so "first in file order" survives any
    partitioning.  CSV files carry no row number, so there the position is the split's start
    offset plus an id that rises within each split.  Malformed CSV lines are left out whole (see
    ``malformed_csv_lines``), so a bad cell never becomes a null that a later step would fill.
    """
    schema = RAW_SCHEMAS[name]
    if with_row_order is None:
        with_row_order = name in ORDERED_TABLES
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.lit(0).cast("long").alias("block"),
            F.col("_metadata.row_index").alias("row"),
        )
    elif fmt == "csv":
        df = export_table(csv_lines(spark, path, name), name, ["place"]).drop(ROW_ORDER)
        order = F.col("place")
    else:
        raise ValueError(f"unsupported input format: {fmt}")
    own = [F.col(f.name) for f in schema.fields]
    return df.select(*own, order.alias(ROW_ORDER)) if with_row_order else df.select(*own)


def csv_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The lines of a table's CSV files in the shape of :mod:`salesflow.sources.exports`, with their ``place``."""
    place = F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
    )
    return spark.read.text(path).select(
        F.lit(name).alias("table_name"), F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"), place.alias("place"),
    )


def malformed_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the five tables' CSV files that are no records of their table; reading a table leaves them out."""
    parts = [bad_lines(csv_lines(spark, table_path(base_dir, name, "csv"), name)) for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts).drop("line_id")




def load_raw_catalog(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five raw tables under their names, read lazily with declared column types."""
    return {name: read_table(spark, table_path(base_dir, name, fmt), name, fmt) for name in TABLE_NAMES}


def data_columns(df: DataFrame) -> list[str]:
    """The table's own columns, without the row-order bookkeeping column."""
    return [c for c in df.columns if c != ROW_ORDER]


def catalog_sizes(catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n_rows (repeats included) and n_columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(data_columns(df))).cast("long").alias("n_columns"),
        )
        for name, df in catalog.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
