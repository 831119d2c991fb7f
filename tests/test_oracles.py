"""Every report job against an independent DuckDB query over the same tables."""

import os

import pytest

from shelfscope.operators import model, profiling, reports, summaries
from shelfscope.plans import runners

from oracle import assert_same

CASES = {
    "transaction_nulls": (runners.transaction_nulls, profiling.TRANSACTION_NULLS_SQL),
    "product_blanks": (runners.product_blanks, profiling.PRODUCT_BLANKS_SQL),
    "household_blanks": (runners.household_blanks, profiling.HOUSEHOLD_BLANKS_SQL),
    "key_uniqueness": (runners.key_uniqueness, profiling.KEY_UNIQUENESS_SQL),
    "duplicate_product_keys": (runners.duplicate_product_keys, profiling.DUPLICATE_PRODUCT_KEYS_SQL),
    "duplicate_household_keys": (runners.duplicate_household_keys, profiling.DUPLICATE_HOUSEHOLD_KEYS_SQL),
    "duplicate_transaction_rows": (runners.duplicate_transaction_rows, profiling.DUPLICATE_TRANSACTION_ROWS_SQL),
    "value_ranges": (runners.value_ranges, profiling.VALUE_RANGES_SQL),
    "unusual_lines": (runners.unusual_lines, profiling.UNUSUAL_LINES_SQL),
    "discount_signs": (runners.discount_signs, profiling.DISCOUNT_SIGNS_SQL),
    "gross_value_check": (runners.gross_value_check, profiling.GROSS_VALUE_CHECK_SQL),
    "orphan_product_rows": (runners.orphan_product_rows, profiling.ORPHAN_PRODUCT_ROWS_SQL),
    "orphan_product_keys": (runners.orphan_product_keys, profiling.ORPHAN_PRODUCT_KEYS_SQL),
    "household_coverage": (runners.household_coverage, profiling.HOUSEHOLD_COVERAGE_SQL),
    "demographic_match_rows": (runners.demographic_match_rows, profiling.DEMOGRAPHIC_MATCH_ROWS_SQL),
    "store_reconciliation": (runners.store_reconciliation, profiling.STORE_RECONCILIATION_SQL),
    "orphan_store_keys": (runners.orphan_store_keys, profiling.ORPHAN_STORE_KEYS_SQL),
    "time_range": (runners.time_range, profiling.TIME_RANGE_SQL),
    "week_day_spans": (runners.week_day_spans, profiling.WEEK_DAY_SPANS_SQL),
    "hierarchy_cardinality": (runners.hierarchy_cardinality, profiling.HIERARCHY_CARDINALITY_SQL),
    "products_per_department": (runners.products_per_department, profiling.PRODUCTS_PER_DEPARTMENT_SQL),
    "raw_department_sales": (runners.raw_department_sales, profiling.RAW_DEPARTMENT_SALES_SQL),
    "table_inventory": (runners.table_inventory, profiling.TABLE_INVENTORY_SQL),
    "quality_summary": (runners.quality_summary, profiling.QUALITY_SUMMARY_SQL),
    "store_lookup_quality": (runners.store_lookup_quality, profiling.STORE_LOOKUP_QUALITY_SQL),
    "fact_sales": (runners.fact_sales, model.FACT_SALES_SQL),
    "dim_product": (runners.dim_product, model.DIM_PRODUCT_SQL),
    "dim_demographics": (runners.dim_demographics, model.DIM_DEMOGRAPHICS_SQL),
    "dim_household": (runners.dim_household, model.DIM_HOUSEHOLD_SQL),
    "dim_store": (runners.dim_store, model.DIM_STORE_SQL),
    "dim_calendar": (runners.dim_calendar, model.DIM_CALENDAR_SQL),
    "department_performance": (runners.department_performance, summaries.DEPARTMENT_PERFORMANCE_SQL),
    "product_performance": (runners.product_performance, summaries.PRODUCT_PERFORMANCE_SQL),
    "weekly_sales": (runners.weekly_sales, summaries.WEEKLY_SALES_SQL),
    "customer_summary": (runners.customer_summary, summaries.CUSTOMER_SUMMARY_SQL),
    "kpi_baseline": (runners.kpi_baseline, summaries.KPI_BASELINE_SQL),
    "executive_kpis": (runners.executive_kpis, summaries.EXECUTIVE_KPIS_SQL),
    "top_departments": (runners.top_departments, summaries.TOP_DEPARTMENTS_SQL),
    "first_weeks": (runners.first_weeks, summaries.FIRST_WEEKS_SQL),
    "top_products": (runners.top_products, summaries.TOP_PRODUCTS_SQL),
    "top_households": (runners.top_households, summaries.TOP_HOUSEHOLDS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)


REPORT_CASES = {
    name: (getattr(runners, name), getattr(reports, name.upper() + "_SQL"))
    for name in [
        "measures_by_department_year",
        "report_measure_levels",
        "sales_contribution",
        "brand_contribution",
        "manufacturer_contribution",
        "store_performance",
        "time_performance",
        "weekday_sales",
        "daypart_sales",
        "discount_analysis",
        "promotion_review",
        "household_segments",
        "household_value_bands",
        "quality_scorecard",
        "store_week_sales",
        "department_week_trend",
        "basket_summary",
        "repeat_purchase_rate",
        "year_over_year_department",
        "household_department_share",
        "calendar_conflicts",
        "flag_breakdown",
        "basket_size_distribution",
        "household_purchase_cycle",
        "department_mix_shift",
        "store_hour_sales",
    ]
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_reports_match_oracle(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = REPORT_CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)
