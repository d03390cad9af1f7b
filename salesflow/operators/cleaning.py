"""Cleaning operators: date parsing, exact-repeat removal, imputation and fixed defaults."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.expressions import parse_date_text
from salesflow.functions.stats import approx_medians, exact_medians, modes, typed_literal
from salesflow.operators.sieve import mark_repeats
from salesflow.schemas import ROW_ORDER

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Defaults for the gaps a star join leaves: no traffic is zero, a day without an event is an
# ordinary national day.  The texts are the source system's own labels.
WIDE_DEFAULTS = {
    "transactions": 0.0,
    "onpromotion": 0.0,
    "holiday_type": "Normal",
    "locale": "National",
    "locale_name": "Ecuador",
    "description": "Sin feriado",
    "transferred": False,
}


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def standardize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Parse a text date column into DATE; bad or impossible dates become null.

    A table without the column passes through unchanged.
    """
    if column not in df.columns:
        return df
    return df.withColumn(column, parse_date_text(F.col(column)))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row (nulls equal to each other).

    When the table carries its row order, the copy kept is the first one in file order, so
    order-dependent steps later see the original position.  Other tables may be large: their rows are
    shuffled and compared only where another row has the same hash.
    """
    if ROW_ORDER in df.columns:
        cols = [c for c in df.columns if c != ROW_ORDER]
        return df.groupBy(*cols).agg(F.min(ROW_ORDER).alias(ROW_ORDER)).select(*df.columns)
    marked = mark_repeats(df)
    single, suspected = (marked.where(c).select(*df.columns) for c in (~F.col("_may_repeat"), F.col("_may_repeat")))
    return single.unionByName(suspected.dropDuplicates())


def null_counts(df: DataFrame, columns: list[str] | None = None) -> dict[str, int]:
    """Null count of each column, in one pass."""
    cols = columns if columns is not None else [c for c in df.columns if c != ROW_ORDER]
    if not cols:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def fill_with(df: DataFrame, values: dict[str, object], widen_to_double: tuple[str, ...] = ()) -> DataFrame:
    """Replace nulls column by column with scalar values; listed integer columns become DOUBLE."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    for name in df.columns:
        c = F.col(name)
        target = T.DoubleType() if name in widen_to_double else types[name]
        if name in widen_to_double:
            c = c.cast("double")
        if name in values and values[name] is not None:
            c = F.coalesce(c, typed_literal(values[name], target))
        out.append(c.alias(name))
    return df.select(*out)


def impute_median(df: DataFrame, columns: list[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Fill nulls of numeric columns with the column's median; the columns become DOUBLE.

    The exact median is found by a distributed rank search; ``approximate`` uses a quantile
    sketch instead (rank error at most n / accuracy) and needs a single pass.
    """
    stats = approx_medians(df, columns, accuracy) if approximate else exact_medians(df, columns)
    return fill_with(df, stats, widen_to_double=tuple(columns))


def impute_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value, ties to the smallest."""
    return fill_with(df, modes(df, columns))


def impute_by_type(
    df: DataFrame,
    widen: tuple[str, ...] = (),
    exclude: tuple[str, ...] = (),
    approximate: bool = False,
    report: list | None = None,
    known_nulls: dict[str, int] | None = None,
) -> DataFrame:
    """Fill every column that holds nulls: numeric ones by median, others by mode.

    ``widen`` names integer columns that must come out as DOUBLE whether or not they hold nulls,
    so the output schema does not depend on the data.  Columns without nulls cost nothing beyond
    the single null-count pass, which ``known_nulls`` (counts gathered while the table was
    written) replaces.
    """
    cols = [c for c in df.columns if c != ROW_ORDER and c not in exclude]
    if known_nulls is not None and all(c in known_nulls for c in cols):
        counts = {c: known_nulls[c] for c in cols}
    else:
        counts = null_counts(df, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    to_fill = [c for c in cols if counts[c] > 0]
    numeric = [c for c in to_fill if is_numeric(types[c])]
    other = [c for c in to_fill if not is_numeric(types[c])]
    values: dict[str, object] = {}
    steps = {}
    if numeric:
        steps["medians"] = lambda: approx_medians(df, numeric) if approximate else exact_medians(df, numeric)
    if other:
        steps["modes"] = lambda: modes(df, other)
    for found in _side_by_side(steps).values():
        values.update(found)
    if report is not None:
        for c in to_fill:
            policy = ("approximate median" if approximate else "median") if c in numeric else "most frequent"
            report.append({"column_name": c, "policy": policy, "fill_value": values.get(c), "n_filled": counts[c]})
    widened = tuple(c for c in cols if c in widen or (c in numeric and not isinstance(types[c], T.DoubleType)))
    return fill_with(df, values, widen_to_double=widened)


def _side_by_side(steps: dict) -> dict:
    """Run independent statistics (each its own Spark jobs) from parallel threads."""
    if len(steps) <= 1:
        return {k: f() for k, f in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {k: pool.submit(f) for k, f in steps.items()}
        return {k: fut.result() for k, fut in futures.items()}


def fill_constants(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Replace nulls with fixed per-column defaults; other values are unchanged."""
    mapping = WIDE_DEFAULTS if defaults is None else defaults
    return fill_with(df, {k: v for k, v in mapping.items() if k in df.columns})


def first_per_key(df: DataFrame, key: str | list[str], order: str = ROW_ORDER) -> DataFrame:
    """The whole first row of each key by ``order``; a null key forms its own group.

    A grouped ``min_by`` keeps one row per key with partial aggregation, so a key holding many
    rows does not gather them in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), F.col(order)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )
