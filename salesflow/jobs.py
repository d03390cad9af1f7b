"""Job entry points: each takes a Spark session and the folder of raw input tables.

Every job reads the five raw tables (``<input_dir>/<table>.parquet``) and returns its result as
a DataFrame.  Jobs over the cleaned or wide tables share one ETL run per Spark application
(:func:`salesflow.plans.etl.prepared`): the cleaned tables and the wide table are written once
under the session's work folder and read back by every job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.stats import exact_medians, modes
from salesflow.operators import cleaning, quality, timeseries
from salesflow.operators.encoding import encode_categoricals as _encode
from salesflow.plans import coherent, etl, history, sketches, upsert
from salesflow.plans.analytics import baskets, drivers, holidays, indicators, levels, overlaps, promotions, sales, stores
from salesflow.plans.checks import cross_table_check as _cross_table_check
from salesflow.plans.forecast import backtest_and_forecast
from salesflow.plans.suite import analysis_suite as _suite
from salesflow.plans.suite import publish_marts as _publish
from salesflow.schemas import (
    DAILY_SALES,
    DAILY_TRANSACTIONS,
    DATED_TABLES,
    HOLIDAY_EVENTS,
    OIL_PRICES,
    ROW_ORDER,
    STORES,
    TABLE_NAMES,
)
from salesflow.session import work_dir
from salesflow.sinks.files import replace_table, report_document, write_json_document
from salesflow.sources import exports
from salesflow.sources.catalog import catalog_sizes, load_raw_catalog, read_table, table_path


def _raw(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(input_dir, name), name)


def _wide(spark: SparkSession, input_dir: str) -> DataFrame:
    return etl.prepared(spark, input_dir).wide


def _holiday_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """National holiday dates of the cleaned calendar."""
    return etl.prepared(spark, input_dir).holiday_dates()


def _parsed_oil(spark: SparkSession, input_dir: str) -> DataFrame:
    oil = cleaning.standardize_dates(_raw(spark, input_dir, OIL_PRICES))
    return oil.select("date", "dcoilwtico").dropDuplicates()


# --- loading and profiling of the raw tables -------------------------------------------------

def load_raw_catalog_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """table_name, n_rows and n_columns of the five raw tables, read with declared types."""
    return catalog_sizes(load_raw_catalog(spark, input_dir))


def table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.table_shape(load_raw_catalog(spark, input_dir))


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.null_profile(load_raw_catalog(spark, input_dir))


def duplicate_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.duplicate_stats(load_raw_catalog(spark, input_dir))


def date_range_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = load_raw_catalog(spark, input_dir)
    return quality.date_range_profile({n: cleaning.standardize_dates(raw[n]) for n in DATED_TABLES})


def quality_report_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile of the raw tables; also saved as a JSON document under the work folder.

    The profile is computed once: written as a small table, from which both the JSON document
    and the returned frame are read.
    """
    raw = load_raw_catalog(spark, input_dir)
    base = work_dir(spark, "reports", f"quality_report_raw-{uuid.uuid4().hex[:12]}")
    report = etl.materialize(quality.quality_report(raw), f"{base}/table")
    write_json_document(spark, report_document(report, raw), f"{base}.json")
    return report


def quality_report_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile of the cleaned tables, as the ETL job saved it next to the wide table."""
    return etl.prepared(spark, input_dir).report


def sales_summary_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    sales_raw = _raw(spark, input_dir, DAILY_SALES)
    median = exact_medians(sales_raw, ["sales"])["sales"]
    mode = modes(sales_raw, ["sales"])["sales"]
    return quality.summary_stats(sales_raw, "sales", median, mode)


def encode_categoricals(spark: SparkSession, input_dir: str) -> DataFrame:
    return _encode(load_raw_catalog(spark, input_dir))


def cross_table_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether the raw tables fit together; what fails is listed in a table under the work folder."""
    failures = work_dir(spark, "checks", uuid.uuid4().hex[:12])
    return _cross_table_check(load_raw_catalog(spark, input_dir), failures)


def _export_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, "csv_exports"))


def csv_catalog_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Files, columns, good and malformed rows of each table delivered as CSV; malformed lines are kept apart."""
    lines = _export_lines(spark, input_dir)
    replace_table(exports.bad_lines(lines), work_dir(spark, "exports", uuid.uuid4().hex[:12], "bad_lines"))
    return exports.export_sizes(lines)


def etl_from_csv(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The wide table made of the CSV exports alone; malformed lines are stored beside it."""
    lines, out = _export_lines(spark, input_dir), output_dir or work_dir(spark, "exports", uuid.uuid4().hex[:12])
    replace_table(exports.bad_lines(lines), f"{out}/bad_lines")
    return etl.run_etl(spark, input_dir, out, raw=exports.export_catalog(lines)).prepared.wide


# --- cleaning ----------------------------------------------------------------------------------

def standardize_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.standardize_dates(_raw(spark, input_dir, DAILY_SALES))


def drop_duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(_raw(spark, input_dir, DAILY_SALES))


def oil_daily_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    return timeseries.densify_calendar(_parsed_oil(spark, input_dir))


def oil_interpolate(spark: SparkSession, input_dir: str) -> DataFrame:
    return timeseries.interpolate_linear(timeseries.densify_calendar(_parsed_oil(spark, input_dir)), "dcoilwtico")


def oil_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    return timeseries.repair_daily_series(_parsed_oil(spark, input_dir), "dcoilwtico")


def impute_median_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.impute_median(_raw(spark, input_dir, DAILY_SALES), ["sales"])


def impute_median_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.impute_median(_raw(spark, input_dir, DAILY_SALES), ["sales"], approximate=True)


def impute_mode_family(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.impute_mode(_raw(spark, input_dir, DAILY_SALES), ["family"])


def clean_sales_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return etl.prepared(spark, input_dir).cleaned[DAILY_SALES]


def clean_transactions_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return etl.prepared(spark, input_dir).cleaned[DAILY_TRANSACTIONS]


def clean_store_list(spark: SparkSession, input_dir: str) -> DataFrame:
    return etl.prepared(spark, input_dir).cleaned[STORES]


def impute_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """What the fill stage did per table and column: policy, fill value and cells filled.

    Oil is repaired as a daily series, so its row gives the null cells of the calendar-filled
    series, each filled by interpolation or from the nearest end.
    """
    p = etl.prepared(spark, input_dir)
    rows = [
        (name, f["column_name"], f["policy"], None if f["fill_value"] is None else str(f["fill_value"]), int(f["n_filled"]))
        for name, fills in p.stages.fills.items()
        for f in fills
    ]
    listed = spark.createDataFrame(
        rows, "table_name string, column_name string, policy string, fill_value string, n_filled bigint"
    )
    calendar = timeseries.densify_calendar(p.stages.deduped[OIL_PRICES].select("date", "dcoilwtico"))
    oil = calendar.agg(F.count_if(F.col("dcoilwtico").isNull()).alias("n_filled")).select(
        F.lit(OIL_PRICES).alias("table_name"), F.lit("dcoilwtico").alias("column_name"),
        F.lit("daily series: interpolation, nearest end").alias("policy"),
        F.lit(None).cast("string").alias("fill_value"), "n_filled",
    )
    return listed.unionByName(oil)


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and null cells before and after each cleaning stage, per table."""
    p = etl.prepared(spark, input_dir)
    s = p.stages
    frames = {"raw": p.raw, "dates": s.parsed, "duplicates": s.deduped, "nulls": s.cleaned}
    counts = etl.run_concurrently({
        (k, n): (lambda df=df[n]: quality.audit_counts(df)) for k, df in frames.items() for n in TABLE_NAMES
    })
    rows = []
    for before, stage in (("raw", "dates"), ("dates", "duplicates"), ("duplicates", "nulls")):
        for n in TABLE_NAMES:
            (rb, zb), (ra, za) = counts[(before, n)], counts[(stage, n)]
            ncols = len([c for c in frames[stage][n].columns if c != ROW_ORDER])
            rows.append((stage, n, rb, ra, ncols, zb, za))
    return spark.createDataFrame(
        rows,
        "stage string, table_name string, n_rows_before bigint, n_rows_after bigint, n_columns int, "
        "n_nulls_before bigint, n_nulls_after bigint",
    )


def first_event_per_date(spark: SparkSession, input_dir: str) -> DataFrame:
    events = cleaning.drop_duplicate_rows(cleaning.standardize_dates(_raw(spark, input_dir, HOLIDAY_EVENTS)))
    return cleaning.first_per_key(events, "date").drop(ROW_ORDER)


# --- the wide table ----------------------------------------------------------------------------

def unify_star(spark: SparkSession, input_dir: str) -> DataFrame:
    return etl.prepared(spark, input_dir).joined


def validate_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shape, repeats, date range and nulls of the joined table, as found while it was written."""
    done = etl.prepared(spark, input_dir)
    return spark.createDataFrame([done.validation], quality.validate_table(done.joined).schema)


def fill_constants(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.fill_constants(etl.prepared(spark, input_dir).joined)


def finalize_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    p = etl.prepared(spark, input_dir)
    return etl.finalize_wide(p.joined, p.validation)


def residual_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.residual_nulls(_wide(spark, input_dir))


def etl_build_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """The wide table as written by the ETL job (run once per application for this input)."""
    return _wide(spark, input_dir)


def export_wide_database(spark: SparkSession, input_dir: str, target=None) -> DataFrame:
    """Replace table ventas_limpia with the wide rows; (table_name, n_rows) as written.

    The database comes from ``target`` or from the session settings ``spark.salesflow.jdbc.url``,
    ``spark.salesflow.jdbc.user`` and ``spark.salesflow.jdbc.password``.
    """
    from salesflow.sinks.jdbc import JdbcTarget, replace_jdbc_table

    if target is None:
        url = spark.conf.get("spark.salesflow.jdbc.url", None)
        if not url:
            if not spark.sparkContext.master.startswith("local["):
                raise ValueError("name the database in spark.salesflow.jdbc.url")
            # Without a configured database, an embedded Derby database under the work folder
            # (in-process, no server) receives the table.
            app = spark.sparkContext.applicationId
            folder = work_dir(spark, "database", f"{etl._input_signature(input_dir, 'parquet')}-{app}")
            target = JdbcTarget(f"jdbc:derby:{folder};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
            n = replace_jdbc_table(_wide(spark, input_dir), target, "ventas_limpia")
            return spark.createDataFrame([("ventas_limpia", n)], "table_name string, n_rows bigint")
        props = {k: spark.conf.get(f"spark.salesflow.jdbc.{k}") for k in ("user", "password", "driver")
                 if spark.conf.get(f"spark.salesflow.jdbc.{k}", None)}
        target = JdbcTarget(url, props)
    n = replace_jdbc_table(_wide(spark, input_dir), target, "ventas_limpia")
    return spark.createDataFrame([("ventas_limpia", n)], "table_name string, n_rows bigint")


# --- analyses ----------------------------------------------------------------------------------

def family_sales_share(spark, input_dir):
    """family, total_sales and share_pct of all sales, largest first."""
    return sales.family_sales_share(_wide(spark, input_dir))


def store_sales_ranking(spark, input_dir):
    """Every store with its total sales, highest first."""
    return sales.store_sales_ranking(_wide(spark, input_dir))


def store_sales_extremes(spark, input_dir):
    """The ten highest and ten lowest stores by total sales."""
    return sales.store_sales_extremes(sales.store_sales_ranking(_wide(spark, input_dir)))


def city_state_avg_sales(spark, input_dir):
    """Mean sales per fact row for each state and city, highest first."""
    return sales.city_state_avg_sales(_wide(spark, input_dir))


def monthly_sales(spark, input_dir):
    """Total sales per calendar month, in time order."""
    return sales.monthly_sales(_wide(spark, input_dir))


def annual_sales(spark, input_dir):
    """Total sales per calendar year, in time order."""
    return sales.annual_sales(_wide(spark, input_dir))


def daily_family_totals(spark, input_dir):
    """Total sales and row counts per day and product family."""
    return sales.daily_family_totals(_wide(spark, input_dir))


def weekday_family_profile(spark, input_dir):
    """Mean sales per product family and ISO weekday."""
    return sales.weekday_family_profile(_wide(spark, input_dir))


def national_holiday_dates(spark, input_dir):
    """Holiday dates of the calendar as parsed (repeats and unparseable dates left out)."""
    return holidays.national_holiday_dates(cleaning.standardize_dates(_raw(spark, input_dir, HOLIDAY_EVENTS)))


def national_holiday_flags(spark, input_dir):
    """Every wide row with a flag: is its date a national holiday."""
    return holidays.national_holiday_flags(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def holiday_window_pairs(spark, input_dir):
    """Each sale paired with every national holiday within three days."""
    return holidays.holiday_window_pairs(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def holiday_vs_normal(spark, input_dir):
    """Total and mean sales on national holidays against other days."""
    return holidays.holiday_vs_normal(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def holiday_window_profile(spark, input_dir):
    """Mean sales per family from three days before to three days after holidays."""
    return holidays.holiday_window_profile(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def holiday_sensitivity(spark, input_dir):
    """Per family, holiday and normal means (rounded) and the change."""
    return holidays.holiday_sensitivity(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def holiday_sensitivity_exact(spark, input_dir):
    """Per family seen on both sides, exact holiday and normal means and the change."""
    return holidays.holiday_sensitivity_exact(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def holiday_family_means(spark, input_dir):
    """Exact mean sales per family on holiday and on other dates."""
    return holidays.holiday_family_means(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def promo_comparison(spark, input_dir):
    """Mean sales per family with and without items on promotion."""
    return promotions.promo_comparison(_wide(spark, input_dir))


def promo_uplift(spark, input_dir):
    """Per family with both statuses, the change of mean sales with promotion."""
    return promotions.promo_uplift(promo_comparison(spark, input_dir))


def promo_mean_uplift(spark, input_dir):
    """The unweighted mean of the families' promotion uplift."""
    return promotions.promo_mean_uplift(promo_uplift(spark, input_dir))


def promo_top_families(spark, input_dir):
    """The five families whose sales rise most with promotion."""
    return promotions.promo_top_families(promo_uplift(spark, input_dir))


def monthly_sales_oil(spark, input_dir):
    """Monthly total sales next to the month's mean oil price."""
    return indicators.monthly_sales_oil(_wide(spark, input_dir))


def oil_sales_correlation(spark, input_dir):
    """Correlation of monthly total sales with the monthly oil price."""
    return indicators.oil_sales_correlation(monthly_sales_oil(spark, input_dir))


def monthly_changes(spark, input_dir):
    """Month-over-month changes of sales and oil price in 2015 and 2016."""
    return indicators.monthly_changes(_wide(spark, input_dir))


def lagged_correlation(spark, input_dir):
    """Correlation of sales changes with oil changes one to three months earlier."""
    return indicators.lagged_correlation(monthly_changes(spark, input_dir))


def city_monthly_oil(spark, input_dir):
    """Monthly sales per city next to the oil price, 2015 and 2016."""
    return indicators.city_monthly_oil(_wide(spark, input_dir))


def city_oil_sensitivity(spark, input_dir):
    """Per city, correlation of monthly sales with the oil price, most negative first."""
    return indicators.city_oil_sensitivity(city_monthly_oil(spark, input_dir))


def store_sales_transactions(spark, input_dir):
    """Per store, total sales and transactions summed over the wide rows."""
    return baskets.store_sales_transactions(_wide(spark, input_dir))


def sales_transactions_correlation(spark, input_dir):
    """Correlation across stores of total sales and transactions."""
    return baskets.sales_transactions_correlation(store_sales_transactions(spark, input_dir))


def store_avg_ticket(spark, input_dir):
    """Average ticket per store with transactions, highest first."""
    return baskets.store_avg_ticket(store_sales_transactions(spark, input_dir))


def store_ticket_extremes(spark, input_dir):
    """The ten stores with the highest and the ten with the lowest ticket."""
    return baskets.store_ticket_extremes(store_avg_ticket(spark, input_dir))


def store_avg_ticket_once(spark, input_dir):
    """Average ticket with each store-day's count taken once."""
    return baskets.store_avg_ticket_once(_wide(spark, input_dir))


def analysis_folder(spark, input_dir) -> str:
    """Where ``analysis_suite`` publishes its results if no folder is given; the same for an input while the application runs."""
    return work_dir(spark, "analyses", f"{etl._input_signature(input_dir, 'parquet')}-{spark.sparkContext.applicationId}")


def analysis_suite(spark, input_dir, folder: str | None = None):
    """(analysis, n_rows) for the eighteen analyses.

    The results themselves are published under ``folder`` (see ``analysis_folder``); read one with
    ``read_published(spark, folder, analysis)``.
    """
    target = folder or analysis_folder(spark, input_dir)
    return _suite(_wide(spark, input_dir), _holiday_dates(spark, input_dir), target)[1]


def publish_marts(spark, input_dir, folder: str | None = None):
    """Publish the sixteen mart tables as Parquet folders; (table_name, n_rows) as written."""
    target = folder or work_dir(spark, "marts", f"{etl._input_signature(input_dir, 'parquet')}-{spark.sparkContext.applicationId}")
    return _publish(_wide(spark, input_dir), _holiday_dates(spark, input_dir), folder=target)


def holiday_scope_effects(spark, input_dir):
    """Sales on national, regional and local holidays where they apply, against ordinary days."""
    return holidays.holiday_scope_effects(_wide(spark, input_dir), etl.prepared(spark, input_dir).cleaned[HOLIDAY_EVENTS])


def store_peer_benchmark(spark, input_dir):
    """Per store and family, mean sales against the other stores of the cluster."""
    return stores.store_peer_benchmark(_wide(spark, input_dir))


def sales_dashboard_cube(spark, input_dir, folder: str | None = None):
    """Sales totals at every level of time, place and family, as written for dashboards."""
    target = folder or work_dir(spark, "cube", etl._input_signature(input_dir, "parquet"))
    return replace_table(stores.sales_cube(_wide(spark, input_dir)), target)


def restatement_impact(spark, input_dir):
    """Per month, recorded sales that a later restatement replaces."""
    return upsert.restatement_impact(_raw(spark, input_dir, DAILY_SALES))


def _keyed_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """The latest restatement of every sale with a whole key."""
    return upsert.latest_per_key(upsert.complete_sales(_raw(spark, input_dir, DAILY_SALES)))


def sales_as_known(spark, input_dir, folder: str | None = None):
    """The history of delivered sales; ``history.sales_known_at`` reads a day's state from it."""
    target = folder or work_dir(spark, "history", uuid.uuid4().hex[:12])
    return replace_table(history.sales_history(_export_lines(spark, input_dir)), target)


def quarterly_sales_profile(spark, input_dir, folder: str | None = None):
    """Quantiles and distinct families of each store's sales per quarter, from sketches written to the folder."""
    target = folder or work_dir(spark, "sketches", uuid.uuid4().hex[:12])
    quarter = F.trunc("date", "quarter").alias("quarter")
    sales_rows = replace_table(_keyed_sales(spark, input_dir), f"{target}/sales")
    stored = replace_table(sketches.daily_sketches(sales_rows), f"{target}/days")
    profile = sketches.sales_profile(stored, "store_nbr", quarter)
    return sketches.with_rank_error(profile, sales_rows.select("*", quarter), "store_nbr", "quarter")


def promo_holiday_overlap(spark, input_dir):
    """Promotions that ran into a national holiday period, with the days and sales they share."""
    return overlaps.promo_holiday_overlap(_keyed_sales(spark, input_dir), national_holiday_dates(spark, input_dir))


def coherent_forecast(spark, input_dir, folder: str | None = None):
    """Forecasts that add up at every level, for the last sixteen known days; the days ahead are written to the folder."""
    target = folder or work_dir(spark, "forecast", uuid.uuid4().hex[:12])
    sales_rows = replace_table(_keyed_sales(spark, input_dir), f"{target}/sales")
    return coherent.coherent_forecast(sales_rows, _raw(spark, input_dir, STORES), target)


def sales_driver_effects(spark, input_dir):
    """What promotions, holidays and the oil price each do to every family's sales."""
    return drivers.sales_driver_effects(_wide(spark, input_dir), _holiday_dates(spark, input_dir))


def sales_level_shifts(spark, input_dir):
    """Stretches of days on which each store's sales kept one level."""
    return levels.sales_level_shifts(_keyed_sales(spark, input_dir))


def similar_stores(spark, input_dir):
    """For each store the five others whose weekly sales rise and fall most alike."""
    return levels.similar_stores(_keyed_sales(spark, input_dir))


def sales_forecast(spark, input_dir, folder: str | None = None):
    """Forecasts for the last sixteen known days beside the actual sales; the days ahead are written to the folder."""
    target = folder or work_dir(spark, "forecast", uuid.uuid4().hex[:12])
    return backtest_and_forecast(replace_table(_keyed_sales(spark, input_dir), f"{target}/sales"), target)


# --- incremental loads ---------------------------------------------------------------------------

def sales_stream_ingest(spark, input_dir):
    """Stream the sales files of ``input_dir`` into a fresh sales table; returns the table."""
    from salesflow.streaming.ingest import ingest_sales, read_ingested_sales, stored_sales

    target = work_dir(spark, "streams", uuid.uuid4().hex[:12])
    folder, files = stored_sales(spark, input_dir)
    ingest_sales(spark, folder, target, files)
    return read_ingested_sales(spark, target)


def store_totals_stream(spark, input_dir):
    """Per-store running totals kept by the sales stream; returns the latest totals."""
    from salesflow.streaming.ingest import StreamTarget, ingest_sales, read_store_totals, stored_sales

    target = work_dir(spark, "streams", uuid.uuid4().hex[:12])
    folder, files = stored_sales(spark, input_dir)
    ingest_sales(spark, folder, target, files)
    return read_store_totals(spark, StreamTarget(target))


def wide_stream_refresh(spark, input_dir):
    """Keep a wide table current from the sales stream; returns the stored wide table."""
    from salesflow.streaming.ingest import stored_sales
    from salesflow.streaming.refresh import read_wide, refresh_wide

    target = work_dir(spark, "streams", uuid.uuid4().hex[:12])
    folder, files = stored_sales(spark, input_dir)
    refresh_wide(spark, folder, input_dir, target, files)
    return read_wide(spark, target)


def sales_upsert_by_key(spark, input_dir):
    """Merge the whole sales table into a fresh keyed table (latest restatement per key)."""
    target = work_dir(spark, "merge", uuid.uuid4().hex[:12])
    return upsert.upsert_sales(_raw(spark, input_dir, DAILY_SALES), f"{target}/sales_by_key", f"{target}/quarantine")


def csv_delivery_ledger(spark, input_dir):
    """Per delivered CSV file the new, already delivered and malformed rows, kept by a stream of lines."""
    from salesflow.streaming.deliveries import follow_deliveries, read_ledger
    from salesflow.streaming.ingest import stored_sales

    target = work_dir(spark, "streams", uuid.uuid4().hex[:12])
    folder, files = stored_sales(spark, input_dir, "csv_exports")
    follow_deliveries(spark, folder, target, files)
    return read_ledger(spark, target)


def silent_stores(spark, input_dir):
    """Runs of days on which a store sent nothing, as the alerts of a stream of sales files stand at its end."""
    from salesflow.streaming.ingest import stored_sales
    from salesflow.streaming.silence import read_silent_stores, watch_stores

    target = work_dir(spark, "streams", uuid.uuid4().hex[:12])
    folder, files = stored_sales(spark, input_dir)
    watch_stores(spark, folder, target, files)
    return read_silent_stores(spark, target)
