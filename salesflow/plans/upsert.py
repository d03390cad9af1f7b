"""Merging restated daily sales into a table keyed by (date, store_nbr, family).

The table keeps, per key, the row with the highest id (the latest restatement).  Rows whose key
is incomplete or whose date does not parse are not merged; they go, as received, to a
quarantine table.
The table is kept by month.  A merge rewrites only the months that its rows touch, beside their
earlier versions, and then lists the version of every month under its own number.  Readers follow the
newest complete list, so a failed merge leaves the previous state readable and runs again under the
same number.  The quarantine gets one folder per merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.expressions import SUM_TYPE, parse_date_text
from salesflow.operators.cleaning import standardize_dates
from salesflow.plans.reference import dsum
from salesflow.schemas import DAILY_SALES, RAW_SCHEMAS
from salesflow.session import list_files
from salesflow.streaming.ingest import SALES_COLUMNS

KEY = ["date", "store_nbr", "family"]
KEYED_SCHEMA = T.StructType([
    T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType) for f in RAW_SCHEMAS[DAILY_SALES]
])


def _versions(spark: SparkSession, path: str) -> tuple[int, dict[str, int]]:
    """Number of the newest complete merge and, for every month, the merge that wrote it last."""
    merges = f"{path.rstrip('/')}/merges"
    done = [
        int(name.split("=")[1]) for name, _, _ in list_files(spark, merges) or []
        if list_files(spark, f"{merges}/{name}/_SUCCESS") is not None
    ]
    if not done:
        return 0, {}
    # One row per month, so the list is bounded by the calendar.
    return max(done), {r.month: r.version for r in spark.read.parquet(f"{merges}/merge={max(done)}").collect()}


def _read_months(spark: SparkSession, path: str, months: dict[str, int]) -> DataFrame:
    if not months:
        return spark.createDataFrame([], KEYED_SCHEMA)
    return spark.read.schema(KEYED_SCHEMA).parquet(*[f"{path.rstrip('/')}/data/version={v}/month={m}" for m, v in sorted(months.items())])


def read_keyed_sales(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table as the newest complete merge left it."""
    return _read_months(spark, path, _versions(spark, path)[1])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct row that was set aside, as received."""
    return spark.read.schema(RAW_SCHEMAS[DAILY_SALES]).parquet(path).select(*SALES_COLUMNS).dropDuplicates()


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: the one with the highest id (ties between copies are equal rows).

    A grouped ``max_by`` combines map-side, so a key restated many times costs one row per task.
    """
    rest = [c for c in SALES_COLUMNS if c not in KEY]
    return (
        rows.groupBy(*KEY)
        .agg(F.max_by(F.struct(*rest), F.struct(F.col("id"), *[F.col(c) for c in rest if c != "id"])).alias("_r"))
        .select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in rest])
        .select(*SALES_COLUMNS)
    )


def complete_sales(raw: DataFrame, also: list[str] = ()) -> DataFrame:
    """Raw sales with parsed dates, without rows that lack a date, store or family; ``also`` names further columns to keep."""
    parsed = standardize_dates(raw.select(*SALES_COLUMNS, *also))
    return parsed.where(F.col("date").isNotNull() & F.col("store_nbr").isNotNull() & F.col("family").isNotNull())


def upsert_sales(updates: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge ``updates`` (raw daily sales) into the keyed table; returns the new table."""
    spark, raw = updates.sparkSession, updates.select(*SALES_COLUMNS)
    last, versions = _versions(spark, table_path)
    merge = last + 1
    aside = parse_date_text("date").isNull() | F.col("store_nbr").isNull() | F.col("family").isNull()
    raw.where(aside).dropDuplicates().write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/merge={merge}")
    month = F.date_format("date", "yyyy-MM").alias("month")
    rows = complete_sales(raw)
    touched = [r.month for r in rows.select(month).distinct().collect()]
    before = _read_months(spark, table_path, {m: v for m, v in versions.items() if m in touched})
    merged = latest_per_key(before.unionByName(rows)).select("*", month)
    # Rebalancing gives each month a few files of even size.
    merged.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(
        f"{table_path.rstrip('/')}/data/version={merge}"
    )
    versions |= {m: merge for m in touched}
    written = spark.createDataFrame(sorted(versions.items()), "month string, version long")
    written.coalesce(1).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/merges/merge={merge}")
    return read_keyed_sales(spark, table_path)


def restatement_impact(raw: DataFrame) -> DataFrame:
    """How much of each month's recorded sales comes from rows that a later restatement replaces.

    Rows of one date, store and family are versions of one sale, the one with the highest id being
    the latest.  Returns year, month, n_sales, n_restated, latest_sales and superseded_sales.
    """
    amount = F.coalesce(F.col("sales").cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE))
    versions = complete_sales(raw).dropDuplicates().withColumn("amount", amount).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.max_by("amount", F.struct("id", "amount")).alias("latest")
    )
    return versions.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_if(F.col("n") > 1).alias("n_restated"),
        F.sum("latest").cast("double").alias("latest_sales"),
        F.sum(F.col("total") - F.col("latest")).cast("double").alias("superseded_sales"),
    )


RESTATEMENT_IMPACT_SQL = f"""
WITH s AS (SELECT DISTINCT * REPLACE (CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                                      THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date) FROM daily_sales),
v AS (SELECT date, coalesce(sales, 0) AS sales, count(*) OVER k AS n,
             row_number() OVER (k ORDER BY id DESC, coalesce(sales, 0) DESC) AS r
      FROM s WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
      WINDOW k AS (PARTITION BY date, store_nbr, family))
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) FILTER (WHERE r = 1) AS n_sales, count(*) FILTER (WHERE r = 1 AND n > 1) AS n_restated,
       {dsum("CASE WHEN r = 1 THEN sales ELSE 0 END")} AS latest_sales,
       {dsum("CASE WHEN r > 1 THEN sales ELSE 0 END")} AS superseded_sales
FROM v GROUP BY 1, 2
"""
