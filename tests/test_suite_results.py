"""Results made of shared rollups hold the same rows as the analyses over the wide table."""

from salesflow import jobs
from salesflow.plans import etl
from salesflow.plans.suite import analysis_suite, publish_marts
from salesflow.sinks.releases import published, read_published

from .helpers import assert_rows_match, data_dir

MARTS = {
    "ventas_por_familia": jobs.family_sales_share, "ventas_por_tienda": jobs.store_sales_ranking,
    "ventas_por_ciudad_provincia": jobs.city_state_avg_sales, "ventas_mensual": jobs.monthly_sales,
    "ventas_anual": jobs.annual_sales, "comparacion_feriados": jobs.holiday_vs_normal,
    "ventas_ventana_feriado": jobs.holiday_window_profile, "sensibilidad_feriados": jobs.holiday_sensitivity_exact,
    "ventas_promocion": jobs.promo_comparison, "ventas_petroleo_mensual": jobs.monthly_sales_oil,
    "periodo_analisis": jobs.monthly_changes, "ventas_ciudad_petroleo": jobs.city_monthly_oil,
    "ventas_transacciones_tienda": jobs.store_sales_transactions, "ticket_promedio": jobs.store_avg_ticket,
    "venta_normal_por_familia": lambda *at: jobs.holiday_family_means(*at).where("NOT is_holiday").drop("is_holiday"),
    "venta_feriado_por_familia": lambda *at: jobs.holiday_family_means(*at).where("is_holiday").drop("is_holiday"),
}


def test_every_suite_result_equals_its_own_job(spark, tmp_path):
    folder = data_dir("sf0.001")
    done = etl.prepared(spark, folder)
    results, counts = analysis_suite(done.wide, done.holiday_dates(), str(tmp_path))
    found = {name: df.collect() for name, df in results.items()}
    assert len(found) == 18 and {r.analysis: r.n_rows for r in counts.collect()} == {n: len(r) for n, r in found.items()}
    for name, rows in found.items():
        assert_rows_match(read_published(spark, str(tmp_path), name).collect(), rows)
        assert_rows_match(rows, getattr(jobs, name)(spark, folder).collect())


def test_every_published_table_equals_its_own_job(spark, tmp_path):
    folder = data_dir("sf0.001")
    done = etl.prepared(spark, folder)
    publish_marts(done.wide, done.holiday_dates(), folder=str(tmp_path))
    assert set(published(spark, str(tmp_path))) == set(MARTS)
    for name, job in MARTS.items():
        assert_rows_match(read_published(spark, str(tmp_path), name).collect(), job(spark, folder).collect())
