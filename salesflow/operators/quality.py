"""Profiling and validation: shapes, null counts, exact repeats, date ranges, audits.

Every profile of a table is one aggregate pass, plus a count of repeats that compares only rows
with equal hashes; results are a few rows per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.expressions import exact_mean, round_half_away, safe_div
from salesflow.operators.sieve import mark_repeats
from salesflow.sources.catalog import data_columns

NULL_ENTRY = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("n_nulls", T.LongType()),
    T.StructField("null_pct", T.DoubleType()),
])


def type_name(dtype: T.DataType) -> str:
    """Spark's simple lower-case type name: bigint, double, string, date, boolean, ..."""
    return dtype.simpleString()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _pct(part: Column, whole: Column) -> Column:
    return round_half_away(safe_div(part, whole) * F.lit(100.0), 2)


def _null_entries(cols: list[str], n_rows: Column) -> Column:
    """Array of (column_name, n_nulls, null_pct) for columns holding nulls, most nulls first."""
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_nulls_{i}").cast("long").alias("n_nulls"),
            _pct(F.col(f"_nulls_{i}"), n_rows).alias("null_pct"),
        )
        for i, c in enumerate(cols)
    ])
    kept = F.filter(entries, lambda e: e["n_nulls"] > 0)
    return F.array_sort(
        kept,
        lambda a, b: F.when(a["n_nulls"] > b["n_nulls"], -1)
        .when(a["n_nulls"] < b["n_nulls"], 1)
        .when(a["column_name"] < b["column_name"], -1)
        .when(a["column_name"] > b["column_name"], 1)
        .otherwise(0),
    ).cast(T.ArrayType(NULL_ENTRY))


def distinct_rows_profile(df: DataFrame, cols: list[str], extra: list | None = None, distinct: bool = False) -> DataFrame:
    """One aggregate row with n_rows, _distinct, a null count per column (``_nulls_i``) and the aggregates ``extra``.

    Repeats are counted apart (nulls equal to each other), among the rows that share their hash with another one.
    They are not looked for where the caller knows that all rows are ``distinct``.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(cols)]
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *nulls, *(extra or []))
    if distinct:
        return counts.withColumn("_distinct", F.col("n_rows"))
    suspected = mark_repeats(df.select(*cols)).where("_may_repeat").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    repeats = suspected.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("_repeats"))
    return counts.crossJoin(F.broadcast(repeats)).withColumn("_distinct", F.col("n_rows") - F.col("_repeats")).drop("_repeats")


def table_profile(df: DataFrame, name: str, distinct: bool = False) -> DataFrame:
    """One row: table_name, n_rows, n_columns, dtypes, nulls, n_duplicates, duplicate_pct.

    Repeats are counted as rows minus distinct rows, nulls equal to each other.
    """
    cols = data_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    dtypes = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(type_name(types[c])))])
    n_rows = F.col("n_rows")
    n_dup = (n_rows - F.col("_distinct")).cast("long")
    return distinct_rows_profile(df, cols, distinct=distinct).select(
        F.lit(name).alias("table_name"),
        n_rows.cast("long").alias("n_rows"),
        F.lit(len(cols)).cast("long").alias("n_columns"),
        dtypes.alias("dtypes"),
        _null_entries(cols, n_rows).alias("nulls"),
        n_dup.alias("n_duplicates"),
        _pct(n_dup, n_rows).alias("duplicate_pct"),
    )


def quality_report(tables: dict[str, DataFrame], distinct: set[str] = frozenset()) -> DataFrame:
    """:func:`table_profile` for every table of a catalog, one row per table; those named ``distinct`` hold no equal rows."""
    return union_all([table_profile(df, name, name in distinct) for name, df in tables.items()])


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, Spark type name, and the table's size."""
    frames = []
    for name, df in tables.items():
        cols = data_columns(df)
        types = {f.name: f.dataType for f in df.schema.fields}
        listing = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(type_name(types[c])).alias("data_type"),
            )
            for i, c in enumerate(cols)
        ])
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("n_rows"), F.explode(listing).alias("_c"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("_c.column_name"),
                F.col("_c.position").cast("int").alias("position"),
                F.col("_c.data_type"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.lit(len(cols)).cast("int").alias("n_columns"),
            )
        )
    return union_all(frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column holding nulls: n_nulls and null_pct of the table's rows."""
    frames = []
    for name, df in tables.items():
        cols = data_columns(df)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(cols)])
            .select(F.explode(_null_entries(cols, F.col("n_rows"))).alias("_e"))
            .select(F.lit(name).alias("table_name"), "_e.column_name", "_e.n_nulls", "_e.null_pct")
        )
    return union_all(frames)


def duplicate_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: n_rows, n_duplicates (rows minus distinct rows) and duplicate_pct."""
    frames = []
    for name, df in tables.items():
        cols = data_columns(df)
        agg = distinct_rows_profile(df, cols).select("n_rows", F.col("_distinct").alias("_d"))
        n_dup = (F.col("n_rows") - F.col("_d")).cast("long")
        frames.append(agg.select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("long").alias("n_rows"),
            n_dup.alias("n_duplicates"),
            _pct(n_dup, F.col("n_rows")).alias("duplicate_pct"),
        ))
    return union_all(frames)


def date_range_profile(tables: dict[str, DataFrame], date_col: str = "date") -> DataFrame:
    """One row per dated table: earliest and latest non-null date."""
    frames = [
        df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")).select(
            F.lit(name).alias("table_name"), "min_date", "max_date"
        )
        for name, df in tables.items()
        if date_col in df.columns
    ]
    return union_all(frames)


def validate_table(df: DataFrame, date_col: str = "date") -> DataFrame:
    """One row describing a table without changing it: shape, repeats, date range and nulls."""
    cols = data_columns(df)
    span = [F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")]
    return distinct_rows_profile(df, cols, span).select(
        "n_rows",
        F.lit(len(cols)).cast("int").alias("n_columns"),
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_duplicates"),
        "min_date",
        "max_date",
        _null_entries(cols, F.col("n_rows")).alias("nulls"),
    )


def residual_nulls(df: DataFrame) -> DataFrame:
    """One row per column still holding nulls: column_name and n_nulls."""
    cols = data_columns(df)
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(cols)])
        .select(F.explode(_null_entries(cols, F.col("n_rows"))).alias("_e"))
        .select("_e.column_name", "_e.n_nulls")
    )


def null_cells(df: DataFrame) -> Column:
    """Aggregate: null cells summed over all columns."""
    cols = data_columns(df)
    if not cols:
        return F.lit(0).cast("long")
    return reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in cols]).cast("long")


def audit_counts(df: DataFrame) -> tuple[int, int]:
    """(rows, null cells) of a table, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("n"), null_cells(df).alias("z")).first()
    return int(row["n"]), int(row["z"])


def summary_stats(df: DataFrame, column: str, median: float | None, mode: object) -> DataFrame:
    """Count, min, max and exact mean of a numeric column's known values, with given median and mode."""
    x = F.col(column).cast("double")
    return df.agg(
        F.count(x).cast("long").alias("n_values"),
        F.min(x).alias("min_sales"),
        F.max(x).alias("max_sales"),
        exact_mean(x).alias("mean_sales"),
    ).select(
        "n_values", "min_sales", "max_sales", "mean_sales",
        F.lit(median).cast("double").alias("median_sales"),
        F.lit(mode).cast("double").alias("mode_sales"),
    )
