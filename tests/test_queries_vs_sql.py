"""Every job with reference SQL, run on the small and the dirty tables and compared with DuckDB."""

import pytest

from salesflow import jobs, reference_sql
from salesflow.plans import checks, reference, suite, upsert
from salesflow.plans.analytics import baskets, holidays, indicators, overlaps, promotions, sales, stores

from .helpers import assert_rows_match, data_dir, duck

CASES = {
    "standardize_dates": (jobs.standardize_dates, reference_sql.STANDARDIZE_DATES_SQL),
    "drop_duplicate_rows": (jobs.drop_duplicate_rows, reference_sql.DROP_DUPLICATE_ROWS_SQL),
    "oil_daily_calendar": (jobs.oil_daily_calendar, reference_sql.OIL_DAILY_CALENDAR_SQL),
    "oil_interpolate": (jobs.oil_interpolate, reference_sql.OIL_INTERPOLATE_SQL),
    "oil_repair": (jobs.oil_repair, reference_sql.OIL_REPAIR_SQL),
    "impute_median_sales": (jobs.impute_median_sales, reference_sql.IMPUTE_MEDIAN_SALES_SQL),
    "impute_mode_family": (jobs.impute_mode_family, reference_sql.IMPUTE_MODE_FAMILY_SQL),
    "clean_sales_table": (jobs.clean_sales_table, reference_sql.CLEAN_SALES_TABLE_SQL),
    "clean_transactions_table": (jobs.clean_transactions_table, reference_sql.CLEAN_TRANSACTIONS_TABLE_SQL),
    "clean_store_list": (jobs.clean_store_list, reference_sql.CLEAN_STORE_LIST_SQL),
    "unify_star": (jobs.unify_star, reference_sql.UNIFY_STAR_SQL),
    "fill_constants": (jobs.fill_constants, reference_sql.FILL_CONSTANTS_SQL),
    "load_raw_catalog": (jobs.load_raw_catalog_sizes, reference_sql.LOAD_RAW_CATALOG_SQL),
    "null_profile": (jobs.null_profile, reference_sql.NULL_PROFILE_SQL),
    "duplicate_stats": (jobs.duplicate_stats, reference_sql.DUPLICATE_STATS_SQL),
    "date_range_profile": (jobs.date_range_profile, reference_sql.DATE_RANGE_PROFILE_SQL),
    "sales_summary_stats": (jobs.sales_summary_stats, reference_sql.SALES_SUMMARY_STATS_SQL),
    "encode_categoricals": (jobs.encode_categoricals, reference_sql.ENCODE_CATEGORICALS_SQL),
    "first_event_per_date": (jobs.first_event_per_date, reference_sql.FIRST_EVENT_PER_DATE_SQL),
    "finalize_wide": (jobs.finalize_wide, reference.WIDE_SQL),
    "residual_nulls": (jobs.residual_nulls, reference_sql.RESIDUAL_NULLS_SQL),
    "national_holiday_dates": (jobs.national_holiday_dates, holidays.NATIONAL_HOLIDAY_DATES_SQL),
    "national_holiday_flags": (jobs.national_holiday_flags, holidays.NATIONAL_HOLIDAY_FLAGS_SQL),
    "holiday_window_pairs": (jobs.holiday_window_pairs, holidays.HOLIDAY_WINDOW_PAIRS_SQL),
    "holiday_vs_normal": (jobs.holiday_vs_normal, holidays.HOLIDAY_VS_NORMAL_SQL),
    "holiday_window_profile": (jobs.holiday_window_profile, holidays.HOLIDAY_WINDOW_PROFILE_SQL),
    "holiday_sensitivity": (jobs.holiday_sensitivity, holidays.HOLIDAY_SENSITIVITY_SQL),
    "holiday_sensitivity_exact": (jobs.holiday_sensitivity_exact, holidays.HOLIDAY_SENSITIVITY_EXACT_SQL),
    "holiday_family_means": (jobs.holiday_family_means, holidays.HOLIDAY_FAMILY_MEANS_SQL),
    "promo_comparison": (jobs.promo_comparison, promotions.PROMO_COMPARISON_SQL),
    "promo_uplift": (jobs.promo_uplift, promotions.PROMO_UPLIFT_SQL),
    "promo_mean_uplift": (jobs.promo_mean_uplift, promotions.PROMO_MEAN_UPLIFT_SQL),
    "promo_top_families": (jobs.promo_top_families, promotions.PROMO_TOP_FAMILIES_SQL),
    "monthly_sales_oil": (jobs.monthly_sales_oil, indicators.MONTHLY_SALES_OIL_SQL),
    "oil_sales_correlation": (jobs.oil_sales_correlation, indicators.OIL_SALES_CORRELATION_SQL),
    "monthly_changes": (jobs.monthly_changes, indicators.MONTHLY_CHANGES_SQL),
    "lagged_correlation": (jobs.lagged_correlation, indicators.LAGGED_CORRELATION_SQL),
    "city_monthly_oil": (jobs.city_monthly_oil, indicators.CITY_MONTHLY_OIL_SQL),
    "city_oil_sensitivity": (jobs.city_oil_sensitivity, indicators.CITY_OIL_SENSITIVITY_SQL),
    "store_sales_transactions": (jobs.store_sales_transactions, baskets.STORE_SALES_TRANSACTIONS_SQL),
    "sales_transactions_correlation": (jobs.sales_transactions_correlation, baskets.SALES_TRANSACTIONS_CORRELATION_SQL),
    "store_avg_ticket": (jobs.store_avg_ticket, baskets.STORE_AVG_TICKET_SQL),
    "store_ticket_extremes": (jobs.store_ticket_extremes, baskets.STORE_TICKET_EXTREMES_SQL),
    "store_avg_ticket_once": (jobs.store_avg_ticket_once, baskets.STORE_AVG_TICKET_ONCE_SQL),
    "daily_family_totals": (jobs.daily_family_totals, sales.DAILY_FAMILY_TOTALS_SQL),
    "family_sales_share": (jobs.family_sales_share, sales.FAMILY_SALES_SHARE_SQL),
    "store_sales_ranking": (jobs.store_sales_ranking, sales.STORE_SALES_RANKING_SQL),
    "store_sales_extremes": (jobs.store_sales_extremes, sales.STORE_SALES_EXTREMES_SQL),
    "city_state_avg_sales": (jobs.city_state_avg_sales, sales.CITY_STATE_AVG_SALES_SQL),
    "monthly_sales": (jobs.monthly_sales, sales.MONTHLY_SALES_SQL),
    "annual_sales": (jobs.annual_sales, sales.ANNUAL_SALES_SQL),
    "table_shape": (jobs.table_shape, reference_sql.TABLE_SHAPE_SQL),
    "cleaning_audit": (jobs.cleaning_audit, reference_sql.CLEANING_AUDIT_SQL),
    "validate_wide": (jobs.validate_wide, reference_sql.VALIDATE_WIDE_SQL),
    "weekday_family_profile": (jobs.weekday_family_profile, sales.WEEKDAY_FAMILY_PROFILE_SQL),
    "analysis_suite": (jobs.analysis_suite, suite.ANALYSIS_SUITE_SQL),
    "publish_marts": (jobs.publish_marts, suite.PUBLISH_MARTS_SQL),
    "sales_stream_ingest": (jobs.sales_stream_ingest, reference_sql.SALES_STREAM_INGEST_SQL),
    "store_totals_stream": (jobs.store_totals_stream, reference_sql.STORE_TOTALS_STREAM_SQL),
    "holiday_scope_effects": (jobs.holiday_scope_effects, holidays.HOLIDAY_SCOPE_EFFECTS_SQL),
    "store_peer_benchmark": (jobs.store_peer_benchmark, stores.STORE_PEER_BENCHMARK_SQL),
    "sales_dashboard_cube": (jobs.sales_dashboard_cube, stores.SALES_CUBE_SQL),
    "restatement_impact": (jobs.restatement_impact, upsert.RESTATEMENT_IMPACT_SQL),
    "promo_holiday_overlap": (jobs.promo_holiday_overlap, overlaps.PROMO_HOLIDAY_OVERLAP_SQL),
    "cross_table_check": (jobs.cross_table_check, checks.CROSS_TABLE_CHECK_SQL),
    "sales_upsert_by_key": (jobs.sales_upsert_by_key, reference_sql.SALES_UPSERT_BY_KEY_SQL),
}

# Results whose row order is part of the answer.
ORDERED = {
    "family_sales_share", "store_sales_ranking", "city_state_avg_sales", "monthly_sales", "annual_sales",
    "holiday_window_profile", "holiday_sensitivity", "holiday_sensitivity_exact", "promo_comparison",
    "promo_uplift", "promo_top_families", "monthly_sales_oil", "monthly_changes", "city_oil_sensitivity",
    "store_avg_ticket", "store_avg_ticket_once", "lagged_correlation", "weekday_family_profile",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    expected = con.execute(sql).fetchall()
    assert_rows_match(got, expected, ordered=name in ORDERED)
