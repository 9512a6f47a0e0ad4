"""Every library query with a reference statement matches it on the test tables."""

from __future__ import annotations

import os

import pytest

from shopfloor.plans import affinity, analytics, curated, customers, jobs, raw_zone, reports
from tests.compare import assert_same

CASES = {
    "order_lines": (reports.order_lines_at, reports.ORDER_LINES_SQL),
    "lines_with_category": (reports.lines_with_category_at, reports.LINES_WITH_CATEGORY_SQL),
    "daily_product_sales": (reports.daily_product_sales_at, reports.DAILY_PRODUCT_SALES_SQL),
    "monthly_category_sales": (reports.monthly_category_sales_at, reports.MONTHLY_CATEGORY_SALES_SQL),
    "daily_store_sales": (reports.daily_store_sales_at, reports.DAILY_STORE_SALES_SQL),
    "product_rank": (reports.product_rank_at, reports.PRODUCT_RANK_SQL),
    "top_n_with_ties": (reports.top_n_with_ties_at, reports.TOP_N_WITH_TIES_SQL),
    "trailing_stats": (reports.trailing_stats_at, reports.TRAILING_STATS_SQL),
    "run_reports": (jobs.run_reports_at, jobs.RUN_REPORTS_SQL),
    "csv_roundtrip": (jobs.csv_roundtrip_at, jobs.CSV_ROUNDTRIP_SQL),
    "store_city_monthly": (analytics.store_city_monthly_at, analytics.STORE_CITY_MONTHLY_SQL),
    "customer_totals": (analytics.customer_totals_at, analytics.CUSTOMER_TOTALS_SQL),
    "late_line_revenue_by_store": (analytics.late_line_revenue_by_store_at, analytics.LATE_LINE_REVENUE_BY_STORE_SQL),
    "store_weekday_profile": (analytics.store_weekday_profile_at, analytics.STORE_WEEKDAY_PROFILE_SQL),
    "signup_cohorts": (analytics.signup_cohorts_at, analytics.SIGNUP_COHORTS_SQL),
    "basket_sizes": (analytics.basket_sizes_at, analytics.BASKET_SIZES_SQL),
    "order_summary": (analytics.order_summary_at, analytics.ORDER_SUMMARY_SQL),
    "discount_given_monthly": (analytics.discount_given_monthly_at, analytics.DISCOUNT_GIVEN_MONTHLY_SQL),
    "new_customers_monthly": (analytics.new_customers_monthly_at, analytics.NEW_CUSTOMERS_MONTHLY_SQL),
    "category_monthly_normalized": (
        analytics.category_monthly_normalized_at,
        analytics.CATEGORY_MONTHLY_NORMALIZED_SQL,
    ),
    "product_daily_outliers": (analytics.product_daily_outliers_at, analytics.PRODUCT_DAILY_OUTLIERS_SQL),
    "payment_mix_by_store": (analytics.payment_mix_by_store_at, analytics.PAYMENT_MIX_BY_STORE_SQL),
    "store_rank_monthly": (analytics.store_rank_monthly_at, analytics.STORE_RANK_MONTHLY_SQL),
    "revenue_reconciliation": (analytics.revenue_reconciliation_at, analytics.REVENUE_RECONCILIATION_SQL),
    "outlier_summary": (analytics.outlier_summary_at, analytics.OUTLIER_SUMMARY_SQL),
    "payment_method_monthly": (analytics.payment_method_monthly_at, analytics.PAYMENT_METHOD_MONTHLY_SQL),
    "store_outliers_calendar_30d": (
        analytics.store_outliers_calendar_30d_at,
        analytics.STORE_OUTLIERS_CALENDAR_30D_SQL,
    ),
    "category_daily_top_products": (
        analytics.category_daily_top_products_at,
        analytics.CATEGORY_DAILY_TOP_PRODUCTS_SQL,
    ),
    "daily_store_sales_as_of": (analytics.daily_store_sales_as_of_at, analytics.DAILY_STORE_SALES_AS_OF_SQL),
    "curated_top_products_daily": (
        analytics.curated_top_products_daily_at,
        analytics.CURATED_TOP_PRODUCTS_DAILY_SQL,
    ),
    "category_outliers_daily": (analytics.category_outliers_daily_at, analytics.CATEGORY_OUTLIERS_DAILY_SQL),
    "store_day_gaps": (analytics.store_day_gaps_at, analytics.STORE_DAY_GAPS_SQL),
    "payment_method_monthly_normalized": (
        analytics.payment_method_monthly_normalized_at,
        analytics.PAYMENT_METHOD_MONTHLY_NORMALIZED_SQL,
    ),
    "customer_repeat_rate_monthly": (
        analytics.customer_repeat_rate_monthly_at,
        analytics.CUSTOMER_REPEAT_RATE_MONTHLY_SQL,
    ),
    "export_raw_zone": (raw_zone.export_raw_zone_at, raw_zone.EXPORT_RAW_ZONE_SQL),
    "product_affinity": (affinity.product_affinity_at, affinity.PRODUCT_AFFINITY_SQL),
    "customer_rfm_scores": (customers.customer_rfm_scores_at, customers.CUSTOMER_RFM_SCORES_SQL),
    "latest_order_headers": (curated.latest_order_headers_at, curated.LATEST_ORDER_HEADERS_SQL),
    "dedupe_order_items": (curated.dedupe_order_items_at, curated.DEDUPE_ORDER_ITEMS_SQL),
    "dedupe_customers": (curated.dedupe_customers_at, curated.DEDUPE_CUSTOMERS_SQL),
    "duplicate_order_items": (curated.duplicate_order_items_at, curated.DUPLICATE_ORDER_ITEMS_SQL),
    "gapless_line_numbers": (curated.gapless_line_numbers_at, curated.GAPLESS_LINE_NUMBERS_SQL),
    "invalid_order_items": (curated.invalid_order_items_at, curated.INVALID_ORDER_ITEMS_SQL),
    "unit_price_mismatches": (curated.unit_price_mismatches_at, curated.UNIT_PRICE_MISMATCHES_SQL),
    "late_arrivals": (curated.late_arrivals_at, curated.LATE_ARRIVALS_SQL),
    "orphan_audit": (curated.orphan_audit_at, curated.ORPHAN_AUDIT_SQL),
    "table_null_profile": (curated.table_null_profile_at, curated.TABLE_NULL_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The small copy of the tables with extra nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    query, sql = CASES[name]
    assert_same(query(spark, odd), sql, odd)
