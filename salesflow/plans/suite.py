"""The analysis suite over one finished wide table, and publishing its results as tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.measures import rollup
from salesflow.operators.quality import union_all
from salesflow.plans import reference
from salesflow.plans.analytics import baskets, holidays, indicators, promotions, sales
from salesflow.plans.etl import run_concurrently
from salesflow.session import remove_own_folder, work_dir
from salesflow.sinks.files import replace_table
from salesflow.sinks.jdbc import JdbcTarget, replace_jdbc_table
from salesflow.sinks.releases import next_release


@dataclass
class Rollups:
    """Sales reduced to one row per day, family and promotion status, and per day and store."""

    by_family: DataFrame
    by_store: DataFrame


@contextmanager
def written_rollups(wide: DataFrame) -> Iterator[Rollups]:
    """Both rollups of ``wide`` as written tables, removed again once the results made of them are written.

    Every published analysis follows from one of the two, so the wide table is read twice and not
    once per analysis.
    """
    spark, promoted = wide.sparkSession, F.when(F.col("onpromotion") > 0, 1).otherwise(0).alias("onpromotion")
    folder = work_dir(spark, "rollups", uuid.uuid4().hex)
    tables = run_concurrently({
        "by_family": lambda: replace_table(rollup(wide, ["date", "family", promoted]), f"{folder}/by_family"),
        "by_store": lambda: replace_table(rollup(wide, ["date", "store_nbr", "state", "city"]), f"{folder}/by_store"),
    })
    try:
        yield Rollups(**tables)
    finally:
        remove_own_folder(spark, folder)


def analysis_results(rollups: Rollups, holiday_dates: DataFrame) -> dict[str, DataFrame]:
    """The eighteen analyses by name, as lazy frames over the two rollups.

    Results built on another result (uplift on the comparison, ticket on the store totals, the
    lagged correlation on the monthly changes) reuse that frame instead of restating it.
    """
    wide, by_store = rollups.by_family, rollups.by_store
    comparison = promotions.promo_comparison(wide)
    uplift = promotions.promo_uplift(comparison)
    monthly = indicators.monthly_sales_oil(wide)
    city_monthly = indicators.city_monthly_oil(by_store)
    totals = baskets.store_sales_transactions(by_store)
    return {
        "family_sales_share": sales.family_sales_share(wide),
        "store_sales_ranking": sales.store_sales_ranking(by_store),
        "city_state_avg_sales": sales.city_state_avg_sales(by_store),
        "monthly_sales": sales.monthly_sales(wide),
        "annual_sales": sales.annual_sales(wide),
        "holiday_vs_normal": holidays.holiday_vs_normal(wide, holiday_dates),
        "holiday_window_profile": holidays.holiday_window_profile(wide, holiday_dates),
        "holiday_sensitivity": holidays.holiday_sensitivity(wide, holiday_dates),
        "monthly_sales_oil": monthly,
        "oil_sales_correlation": indicators.oil_sales_correlation(monthly),
        "lagged_correlation": indicators.lagged_correlation(indicators.monthly_changes(wide)),
        "city_oil_sensitivity": indicators.city_oil_sensitivity(city_monthly),
        "promo_comparison": comparison,
        "promo_uplift": uplift,
        "promo_mean_uplift": promotions.promo_mean_uplift(uplift),
        "store_sales_transactions": totals,
        "sales_transactions_correlation": baskets.sales_transactions_correlation(totals),
        "store_avg_ticket": baskets.store_avg_ticket(totals),
    }


def row_counts(results: dict[str, DataFrame], name_col: str = "analysis") -> DataFrame:
    """One row per result: its name and row count, computed in a single job.

    The counts are read at once, so they still hold when a later run replaces the results.
    """
    counts = union_all([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias(name_col), F.col("n_rows"))
        for name, df in results.items()
    ])
    return counts.sparkSession.createDataFrame(counts.collect(), counts.schema)


def analysis_suite(
    wide: DataFrame, holiday_dates: DataFrame, folder: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every analysis result by name, published in ``folder`` in one step, and a frame of (analysis, n_rows).

    Later readers get a result with ``read_published(spark, folder, name)``.
    """
    with written_rollups(wide) as rollups:
        results = _released(analysis_results(rollups, holiday_dates), folder)
    return results, row_counts(results)


def _released(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables side by side and publish them together."""
    spark = next(iter(tables.values())).sparkSession
    release = next_release(spark, folder)
    written = run_concurrently({
        name: (lambda df=df, name=name: replace_table(df, f"{release.folder}/{name}")) for name, df in tables.items()
    })
    release.publish(spark, list(written))
    return written


def mart_tables(rollups: Rollups, holiday_dates: DataFrame) -> dict[str, DataFrame]:
    """The sixteen published tables under their published names."""
    wide, by_store = rollups.by_family, rollups.by_store
    means = holidays.holiday_family_means(wide, holiday_dates)
    totals = baskets.store_sales_transactions(by_store)
    return {
        "ventas_por_familia": sales.family_sales_share(wide),
        "ventas_por_tienda": sales.store_sales_ranking(by_store),
        "ventas_por_ciudad_provincia": sales.city_state_avg_sales(by_store),
        "ventas_mensual": sales.monthly_sales(wide),
        "ventas_anual": sales.annual_sales(wide),
        "comparacion_feriados": holidays.holiday_vs_normal(wide, holiday_dates),
        "ventas_ventana_feriado": holidays.holiday_window_profile(wide, holiday_dates),
        "venta_normal_por_familia": means.where(~F.col("is_holiday")).drop("is_holiday"),
        "venta_feriado_por_familia": means.where(F.col("is_holiday")).drop("is_holiday"),
        "sensibilidad_feriados": holidays.holiday_sensitivity_exact(wide, holiday_dates),
        "ventas_promocion": promotions.promo_comparison(wide),
        "ventas_petroleo_mensual": indicators.monthly_sales_oil(wide),
        "periodo_analisis": indicators.monthly_changes(wide),
        "ventas_ciudad_petroleo": indicators.city_monthly_oil(by_store),
        "ventas_transacciones_tienda": totals,
        "ticket_promedio": baskets.store_avg_ticket(totals),
    }


def publish_marts(
    wide: DataFrame, holiday_dates: DataFrame, folder: str | None = None, jdbc: JdbcTarget | None = None
) -> DataFrame:
    """Publish the mart tables (in ``folder`` or in a database), replacing earlier copies, and
    return (table_name, n_rows) as written.

    In a folder, readers see all tables change in one step (``read_published``).  In a database each table
    is replaced whole, one after the other, so the number of open connections stays bounded.
    """
    if (folder is None) == (jdbc is None):
        raise ValueError("give exactly one of folder or jdbc")
    with written_rollups(wide) as rollups:
        tables = mart_tables(rollups, holiday_dates)
        if jdbc is not None:
            # One table at a time: each write already uses up to ``max_connections`` connections.
            rows = [(name, replace_jdbc_table(df, jdbc, name)) for name, df in tables.items()]
            return wide.sparkSession.createDataFrame(rows, "table_name string, n_rows bigint")
        written = _released(tables, folder)
    return row_counts(written, "table_name")


def _count_sql(named: dict[str, str], name_col: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_col}, (SELECT count(*) FROM ({sql})) AS n_rows" for name, sql in named.items()
    )


# Row counts of the eighteen analyses, from each analysis's own reference SQL.
ANALYSIS_SUITE_SQL = _count_sql({
    "family_sales_share": sales.FAMILY_SALES_SHARE_SQL,
    "store_sales_ranking": sales.STORE_SALES_RANKING_SQL,
    "city_state_avg_sales": sales.CITY_STATE_AVG_SALES_SQL,
    "monthly_sales": sales.MONTHLY_SALES_SQL,
    "annual_sales": sales.ANNUAL_SALES_SQL,
    "holiday_vs_normal": holidays.HOLIDAY_VS_NORMAL_SQL,
    "holiday_window_profile": holidays.HOLIDAY_WINDOW_PROFILE_SQL,
    "holiday_sensitivity": holidays.HOLIDAY_SENSITIVITY_SQL,
    "monthly_sales_oil": indicators.MONTHLY_SALES_OIL_SQL,
    "oil_sales_correlation": indicators.OIL_SALES_CORRELATION_SQL,
    "lagged_correlation": indicators.LAGGED_CORRELATION_SQL,
    "city_oil_sensitivity": indicators.CITY_OIL_SENSITIVITY_SQL,
    "promo_comparison": promotions.PROMO_COMPARISON_SQL,
    "promo_uplift": promotions.PROMO_UPLIFT_SQL,
    "promo_mean_uplift": promotions.PROMO_MEAN_UPLIFT_SQL,
    "store_sales_transactions": baskets.STORE_SALES_TRANSACTIONS_SQL,
    "sales_transactions_correlation": baskets.SALES_TRANSACTIONS_CORRELATION_SQL,
    "store_avg_ticket": baskets.STORE_AVG_TICKET_SQL,
}, "analysis")

# Row counts of the sixteen published tables, from the reference SQL of what each holds.
PUBLISH_MARTS_SQL = _count_sql({
    "ventas_por_familia": sales.FAMILY_SALES_SHARE_SQL,
    "ventas_por_tienda": sales.STORE_SALES_RANKING_SQL,
    "ventas_por_ciudad_provincia": sales.CITY_STATE_AVG_SALES_SQL,
    "ventas_mensual": sales.MONTHLY_SALES_SQL,
    "ventas_anual": sales.ANNUAL_SALES_SQL,
    "comparacion_feriados": holidays.HOLIDAY_VS_NORMAL_SQL,
    "ventas_ventana_feriado": holidays.HOLIDAY_WINDOW_PROFILE_SQL,
    "venta_normal_por_familia": f"SELECT * FROM ({holidays.HOLIDAY_FAMILY_MEANS_SQL}) WHERE NOT is_holiday",
    "venta_feriado_por_familia": f"SELECT * FROM ({holidays.HOLIDAY_FAMILY_MEANS_SQL}) WHERE is_holiday",
    "sensibilidad_feriados": holidays.HOLIDAY_SENSITIVITY_EXACT_SQL,
    "ventas_promocion": promotions.PROMO_COMPARISON_SQL,
    "ventas_petroleo_mensual": indicators.MONTHLY_SALES_OIL_SQL,
    "periodo_analisis": indicators.MONTHLY_CHANGES_SQL,
    "ventas_ciudad_petroleo": indicators.CITY_MONTHLY_OIL_SQL,
    "ventas_transacciones_tienda": baskets.STORE_SALES_TRANSACTIONS_SQL,
    "ticket_promedio": baskets.STORE_AVG_TICKET_SQL,
}, "table_name")

# The database export reports the wide table's row count under the table's name.
EXPORT_WIDE_DATABASE_SQL = f"SELECT 'ventas_limpia' AS table_name, (SELECT count(*) FROM ({reference.WIDE_SQL})) AS n_rows"
