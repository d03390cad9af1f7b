"""The ETL job: clean the five raw inputs, join them into the wide sales table, finish it.

Stages, each a DataFrame transformation:

1. ``dates``       parse date text (bad dates become null);
2. ``duplicates``  drop exact repeat rows (first copy in file order where order matters);
3. ``nulls``       fill gaps: oil becomes a complete daily series; elsewhere numeric columns
                   take their exact median and other columns their most frequent value;
4. join            sales left-joined to stores, store-day transactions, oil and each date's
                   first holiday row (unify_star);
5. validate        shape, repeats, date range and nulls of the joined table (rejects nothing);
6. finish          fixed defaults, oil outside the oil calendar, remaining sales gaps, and
                   repeat removal only if validation counted repeats.

The tables that grow with the sales (daily sales and store-day transactions) are written once
after repeat removal, because the fill statistics read them several times; the small lookups
stay lazy.  The joined rows are written once too: past the broadcast limit the join with the traffic
shuffles all sales, and the wide table, its checks and readers of the joined rows would each repeat it.
The wide table is written once, with the joined rows validated during that write: the date range of the
sales and the few filled rows tell beforehand whether prices outside the oil series or repeats need care.  Readers get the new outputs in one step, once all are complete, and every
analysis reads the wide table back with column pruning.  Writing to shared storage also cuts the
lineage, so a lost executor costs one stage, not the whole job.  Independent steps (the five
tables' cleaning; the wide table and the quality report) are submitted side by side.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.stats import exact_medians
from salesflow.operators.cleaning import (
    drop_duplicate_rows,
    fill_constants,
    fill_with,
    first_per_key,
    impute_by_type,
    standardize_dates,
)
from salesflow.operators.joins import checked_broadcast, join_calendar_lookup, join_daily_lookup, join_lookup
from salesflow.operators.quality import validate_table
from salesflow.operators.timeseries import backward_fill, forward_fill, interpolate_linear, repair_daily_series
from salesflow.schemas import (
    DAILY_SALES,
    DAILY_TRANSACTIONS,
    HOLIDAY_EVENTS,
    OIL_PRICES,
    RAW_SCHEMAS,
    ROW_ORDER,
    STORES,
    WIDE_COLUMNS,
)
from salesflow.session import list_files, work_dir
from salesflow.sinks.files import CODEC
from salesflow.sources.catalog import load_raw_catalog, malformed_csv_lines, table_path

if TYPE_CHECKING:
    from salesflow.sinks.jdbc import JdbcTarget

# Tables that grow with the volume of sales; they are written between cleaning stages because
# the fill statistics scan them several times.  The others (the store list, a calendar and a
# price series) are small: once their fill values are known they stay lazy plans.
GROWING_TABLES = (DAILY_SALES, DAILY_TRANSACTIONS)
# Tables whose every row is joined; of the calendars each date is joined once.
JOINED_BY_ROW = (DAILY_SALES, STORES, DAILY_TRANSACTIONS)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return the table read back."""
    df.write.mode("overwrite").parquet(path, compression=CODEC)
    return df.sparkSession.read.parquet(path)


def materialize_observed(df: DataFrame, path: str, metrics: list) -> tuple[DataFrame, dict]:
    """Write ``df`` like :func:`materialize`, gathering aggregate ``metrics`` during the write.

    The metrics ride along with the write job (``observe``), so profiling costs no extra pass.
    """
    obs = Observation(f"m{uuid.uuid4().hex[:8]}")
    df.observe(obs, *metrics).write.mode("overwrite").parquet(path, compression=CODEC)
    return df.sparkSession.read.parquet(path), obs.get


#: Names of the observed bounds of a table's dates.
FIRST_DATE, LAST_DATE = "_first_date", "_last_date"


def null_count_metrics(df: DataFrame) -> list:
    return [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns if c != ROW_ORDER]


def widened_columns(table: str) -> tuple[str, ...]:
    """Integer columns that may hold nulls: their median can be fractional, so they become DOUBLE."""
    return tuple(
        f.name
        for f in RAW_SCHEMAS[table].fields
        if f.nullable and isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    )


def parse_dates_stage(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: standardize_dates(df) for name, df in tables.items()}


def clean_oil(df: DataFrame) -> DataFrame:
    """Oil prices as a complete daily series (calendar, interpolation, end fills)."""
    return repair_daily_series(df.select("date", "dcoilwtico"), "dcoilwtico")


def impute_table(
    name: str, df: DataFrame, approximate: bool = False, report: list | None = None, known_nulls: dict | None = None
) -> DataFrame:
    """Fill a cleaned table's nulls by its policy (oil by series repair, others by type)."""
    if name == OIL_PRICES:
        return clean_oil(df)
    return impute_by_type(
        df, widen=widened_columns(name), approximate=approximate, report=report, known_nulls=known_nulls
    )


@dataclass
class CleanStages:
    """The output of each cleaning stage, table by table, and what the fill step used."""

    parsed: dict[str, DataFrame]
    deduped: dict[str, DataFrame]
    cleaned: dict[str, DataFrame]
    fills: dict[str, list]
    observed: dict[str, dict]


def run_concurrently(tasks: dict) -> dict:
    """Run independent driver-side steps (each submitting its own Spark jobs) side by side.

    Spark schedules jobs from several threads at once, so small stages of one table no longer
    leave the cluster idle while another table's stages wait.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def _clean_table(name: str, parsed: DataFrame, stage_dir: str | None, approximate: bool):
    deduped = drop_duplicate_rows(parsed)
    known = None
    if stage_dir and name in GROWING_TABLES:
        bounds = [F.min("date").alias(FIRST_DATE), F.max("date").alias(LAST_DATE)]
        deduped, known = materialize_observed(deduped, f"{stage_dir}/deduped/{name}", null_count_metrics(deduped) + bounds)
    fills: list = []
    # Filling is a projection over the written deduplicated table (fill values are literals),
    # so the cleaned table stays lazy and costs nothing to recompute.
    cleaned = impute_table(name, deduped, approximate, fills, known)
    return deduped, cleaned, fills, known


def clean_stages(
    raw: dict[str, DataFrame], stage_dir: str | None = None, approximate: bool = False
) -> CleanStages:
    """Run the three cleaning stages over every table, the tables side by side.

    With ``stage_dir`` the deduplicated tables that grow with the sales are written there before
    imputation (the fill statistics scan them several times), with their null counts observed
    during the write.
    """
    parsed = parse_dates_stage(raw)
    done = run_concurrently({
        n: (lambda n=n: _clean_table(n, parsed[n], stage_dir, approximate)) for n in parsed
    })
    deduped = {n: done[n][0] for n in parsed}
    cleaned = {n: done[n][1] for n in parsed}
    fills = {n: done[n][2] for n in parsed}
    return CleanStages(parsed, deduped, cleaned, fills, {n: done[n][3] for n in parsed if done[n][3]})


def unify_star(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Cleaned sales left-joined to their lookups; unmatched columns stay null.

    Stores and store-day transactions are broadcast only after a size check (both grow with the
    business; past the limit, transactions join with a shuffle of both sides by
    month and store); oil prices and first holidays are calendars, one row per day of a fixed
    span, and are broadcast as such.  A sale matching k rows of a lookup appears k times.
    """
    sales = cleaned[DAILY_SALES].select(
        "id", "date", F.col("store_nbr").cast("double").alias("store_nbr"), "family", "sales",
        F.col("onpromotion").cast("double").alias("onpromotion"),
    )
    stores = cleaned[STORES].select(
        F.col("store_nbr").cast("double").alias("store_nbr"), "city", "state",
        F.col("type").alias("store_type"), "cluster",
    )
    traffic = cleaned[DAILY_TRANSACTIONS].select(
        "date", F.col("store_nbr").cast("double").alias("store_nbr"),
        F.col("transactions").cast("double").alias("transactions"),
    )
    oil = cleaned[OIL_PRICES].select("date", "dcoilwtico")
    holidays = first_per_key(cleaned[HOLIDAY_EVENTS], "date").select(
        "date", F.col("type").alias("holiday_type"), "locale", "locale_name", "description", "transferred"
    )
    # Traffic comes first: past the broadcast limit this join shuffles the sales, which are still narrow here.
    wide = join_daily_lookup(sales, traffic, "store_nbr")
    wide = join_lookup(wide, stores, ["store_nbr"])
    wide = join_calendar_lookup(wide, oil, ["date"])
    wide = join_calendar_lookup(wide, holidays, ["date"])
    return wide.select(*WIDE_COLUMNS)


def repair_oil_by_date(wide: DataFrame) -> DataFrame:
    """Fill missing oil prices from the wide table's own dated prices.

    Per distinct date (a table bounded by the calendar): straight line between the nearest
    earlier and later priced dates, else the nearest priced date on the one side that has one.
    Rows of one date get the same price.
    """
    per_date = wide.where(F.col("date").isNotNull()).groupBy("date").agg(F.min("dcoilwtico").alias("_oil"))
    per_date = interpolate_linear(per_date, "_oil")
    per_date = forward_fill(backward_fill(per_date, "_oil"), "_oil")
    joined = join_calendar_lookup(wide, per_date, ["date"])
    return joined.withColumn("dcoilwtico", F.coalesce(F.col("dcoilwtico"), F.col("_oil"))).select(*wide.columns)


def finalize_wide(joined: DataFrame, validation: Row | None = None) -> DataFrame:
    """Fill defaults, repair oil, fill sales by median, and drop repeats if validation saw any."""
    if validation is None:
        validation = validate_table(joined).first()
    null_columns = {e["column_name"] for e in (validation["nulls"] or [])}
    wide = fill_constants(joined)
    if "dcoilwtico" in null_columns:
        wide = repair_oil_by_date(wide)
    if "sales" in null_columns:
        wide = fill_with(wide, exact_medians(wide, ["sales"]))
    if validation["n_duplicates"] and validation["n_duplicates"] > 0:
        wide = wide.dropDuplicates()
    return wide.select(*WIDE_COLUMNS)


@dataclass
class Prepared:
    """Everything the analyses share: raw, staged and cleaned tables and the wide table."""

    raw: dict[str, DataFrame]
    stages: CleanStages
    joined: DataFrame
    validation: Row
    wide: DataFrame
    report: DataFrame
    _holiday_dates: DataFrame | None = None

    @property
    def cleaned(self) -> dict[str, DataFrame]:
        return self.stages.cleaned

    def holiday_dates(self) -> DataFrame:
        """National holiday dates of the cleaned calendar, kept in memory once computed.

        The calendar is a few hundred rows; caching it spares every holiday analysis the
        calendar's own cleaning.  A lost cached block is recomputed from its plan.
        """
        if self._holiday_dates is None:
            from salesflow.plans.analytics.holidays import national_holiday_dates

            self._holiday_dates = national_holiday_dates(self.cleaned[HOLIDAY_EVENTS]).cache()
        return self._holiday_dates


def oil_by_date(dates: DataFrame, oil: DataFrame) -> DataFrame:
    """Per date of ``dates`` the oil price, repaired over these dates as :func:`repair_oil_by_date` does."""
    per_date = join_calendar_lookup(dates.distinct(), oil, ["date"]).groupBy("date").agg(F.min("dcoilwtico").alias("_oil"))
    per_date = interpolate_linear(per_date, "_oil")
    return forward_fill(backward_fill(per_date, "_oil"), "_oil")


def repeats_by_filling(deduped: DataFrame, cleaned: DataFrame, fills: list[dict], key: list[str]) -> bool:
    """Whether filling nulls made rows of a table equal that were distinct before.

    Only rows that had a null can have become equal to another one, so these few are looked for
    among all rows, first by the columns ``key``, which hold no nulls; the table itself is not grouped.
    """
    if not fills:
        return False
    had_null = reduce(Column.__or__, [F.col(f["column_name"]).isNull() for f in fills])
    if key:
        keys = deduped.where(had_null).select(*key)
        if deduped.select(*key).join(checked_broadcast(keys.distinct()), key, "left_semi").count() == keys.count():
            return False
    widened = tuple(c for c, kind in cleaned.dtypes if kind == "double" and dict(deduped.dtypes)[c] != "double")
    filled = fill_with(deduped.where(had_null), {f["column_name"]: f["fill_value"] for f in fills}, widened)
    columns = [c for c in cleaned.columns if c != ROW_ORDER]
    distinct = filled.select(*columns).distinct()
    wanted = distinct.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return cleaned.join(checked_broadcast(wanted), same, "left_semi").count() > distinct.count()


def repeating_tables(stages: CleanStages) -> set[str]:
    """Which of the tables joined row by row hold equal rows after cleaning; before their nulls were filled none did."""

    def repeats(name: str) -> bool:
        fills = stages.fills[name]
        key = [f.name for f in RAW_SCHEMAS[name] if not f.nullable and f.name not in {e["column_name"] for e in fills}]
        return repeats_by_filling(stages.deduped[name], stages.cleaned[name], fills, key)

    found = run_concurrently({n: (lambda n=n: repeats(n)) for n in JOINED_BY_ROW})
    return {n for n in JOINED_BY_ROW if found[n]}


def write_wide(stages: CleanStages, joined: DataFrame, path: str, repeating: set[str]) -> tuple[DataFrame, Row]:
    """Write the finished wide table in one go, validating the joined rows on the way.

    Row count, date range and null counts of the joined (not yet filled) rows are observed during the
    write.  The cleaned tables' rows and the keys of the calendars are distinct, so the joined table can
    only repeat a row if filling made rows of a table equal (``repeating``, see :func:`repeating_tables`); only
    then are its repeats counted and dropped.
    Returns the written table, equal to :func:`finalize_wide` of ``joined``, and the validation row,
    equal to :func:`validate_table` of it.
    """
    cols, cleaned = list(joined.columns), stages.cleaned
    first, last = cleaned[OIL_PRICES].where("dcoilwtico IS NOT NULL").agg(F.min("date"), F.max("date")).first()
    n_dup = 0
    if repeating:
        grouped = joined.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
        n_dup = int(grouped.agg(F.sum(F.col("_c") - 1)).first()[0] or 0)
    metrics = [F.count(F.lit(1)).alias("_rows"), F.min("date").alias("_min"), F.max("date").alias("_max")]
    obs = Observation(f"v{uuid.uuid4().hex[:8]}")
    wide = fill_constants(joined.observe(obs, *metrics, *null_count_metrics(joined)))
    dates = stages.observed.get(DAILY_SALES) or cleaned[DAILY_SALES].agg(
        F.min("date").alias(FIRST_DATE), F.max("date").alias(LAST_DATE)
    ).first()
    if dates[FIRST_DATE] is not None and first is not None and (dates[FIRST_DATE] < first or dates[LAST_DATE] > last):
        prices = oil_by_date(cleaned[DAILY_SALES].select("date"), cleaned[OIL_PRICES])
        wide = join_calendar_lookup(wide, prices, ["date"]).withColumn("dcoilwtico", F.coalesce("dcoilwtico", "_oil"))
    wide = wide.select(*WIDE_COLUMNS)
    wide = materialize(wide.dropDuplicates() if n_dup else wide, path)
    m = obs.get
    n_rows = int(m["_rows"])
    nulls = sorted(((c, int(m[c])) for c in cols if int(m[c]) > 0), key=lambda e: (-e[1], e[0]))
    entries = [
        Row(column_name=c, n_nulls=n, null_pct=_round2(n * 100.0 / n_rows) if n_rows else None) for c, n in nulls
    ]
    return wide, Row(
        n_rows=n_rows, n_columns=len(cols), n_duplicates=n_dup, min_date=m["_min"], max_date=m["_max"], nulls=entries,
    )


def _round2(x: float) -> float:
    """Half away from zero at two decimals, as :func:`round_half_away` does in Spark."""
    from decimal import ROUND_HALF_UP, Decimal

    scaled = Decimal(repr(x * 100.0)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(scaled) / 100.0


@dataclass
class EtlResult:
    prepared: Prepared
    wide_path: str
    report_path: str
    exported_rows: int | None


def run_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    export: "JdbcTarget | None" = None,
    fmt: str = "parquet",
    approximate: bool = False,
    export_table: str = "ventas_limpia",
    raw: dict[str, DataFrame] | None = None,
) -> EtlResult:
    """The whole ETL job: clean, join, validate, finish, then publish.

    Publishes the outputs ``wide`` (Parquet) and ``quality_report.json`` (the cleaned tables' profile) of
    ``output_dir`` in one step (see :mod:`salesflow.sinks.releases`), then replaces the database table when a
    JDBC target is given.  Malformed lines of CSV input are left out and published as ``malformed_lines``.  A job that stops leaves the earlier outputs current, and its next run starts
    over.  ``raw`` gives the five raw tables where they are not read from ``input_dir``.
    """
    from salesflow.operators.quality import quality_report
    from salesflow.sinks.files import report_document, write_json_document
    from salesflow.sinks.jdbc import replace_jdbc_table
    from salesflow.sinks.releases import next_release

    release = next_release(spark, output_dir)
    wide_path, report_path = f"{release.folder}/wide", f"{release.folder}/quality_report.json"
    outputs = ["wide", "quality_report.json"]
    if raw is None and fmt == "csv":
        materialize(malformed_csv_lines(spark, input_dir), f"{release.folder}/malformed_lines")
        outputs.append("malformed_lines")
    raw = raw or load_raw_catalog(spark, input_dir, fmt)
    stages = clean_stages(raw, f"{release.folder}/stages", approximate)
    repeating = repeating_tables(stages)

    def write_joined() -> tuple[DataFrame, DataFrame, Row]:
        joined = materialize(unify_star(stages.cleaned), f"{release.folder}/stages/joined")
        return joined, *write_wide(stages, joined, wide_path, repeating)

    def write_report() -> DataFrame:
        distinct = set(JOINED_BY_ROW) - repeating
        report = materialize(quality_report(stages.cleaned, distinct), f"{release.folder}/stages/report")
        write_json_document(spark, report_document(report, stages.cleaned), report_path)
        return report

    done = run_concurrently({"wide": write_joined, "report": write_report})
    joined, wide, validation = done["wide"]
    release.publish(spark, outputs)
    exported = replace_jdbc_table(wide, export, export_table) if export is not None else None
    return EtlResult(Prepared(raw, stages, joined, validation, wide, done["report"]), wide_path, report_path, exported)


_PREPARED: dict[tuple, Prepared] = {}
_PREPARED_LOCK = threading.Lock()


def _input_signature(input_dir: str, fmt: str) -> str:
    """Changes whenever a file of an input table changes, wherever the tables are stored."""
    spark, parts = SparkSession.active(), [input_dir, fmt]
    for name in RAW_SCHEMAS:
        parts.append(f"{name}:{list_files(spark, table_path(input_dir, name, fmt))}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def prepared(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> Prepared:
    """The ETL job's output for an input folder, run once per Spark application and reused.

    The job writes under the session's work folder; every analysis then reads the written wide
    table, so one ETL run feeds them all.
    """
    key = (spark.sparkContext.applicationId, _input_signature(input_dir, fmt))
    with _PREPARED_LOCK:
        if key not in _PREPARED:
            out = work_dir(spark, "etl", f"{key[1]}-{uuid.uuid4().hex[:8]}")
            _PREPARED[key] = run_etl(spark, input_dir, out, fmt=fmt).prepared
        return _PREPARED[key]
