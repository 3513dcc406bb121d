"""Dashboard, analytic and check datasets against independent DuckDB statements."""

import pytest

from ordermart import jobs
from ordermart.plans import analytics, dashboards, quality
from tests.compare import assert_same_rows
from tests.conftest import raw_folders

CASES = [
    (jobs.dash_revenue, dashboards.DASH_REVENUE_SQL),
    (jobs.dash_order_trends, dashboards.DASH_ORDER_TRENDS_SQL),
    (jobs.dash_customers, dashboards.DASH_CUSTOMERS_SQL),
    (jobs.dash_sellers, dashboards.DASH_SELLERS_SQL),
    (jobs.dash_products, dashboards.DASH_PRODUCTS_SQL),
    (jobs.dash_delivery, dashboards.DASH_DELIVERY_SQL),
    (jobs.monthly_kpis_by_state, analytics.MONTHLY_KPIS_BY_STATE_SQL),
    (jobs.category_monthly_revenue, analytics.CATEGORY_MONTHLY_REVENUE_SQL),
    (jobs.revenue_reconciliation, analytics.REVENUE_RECONCILIATION_SQL),
    (jobs.orders_without_payments, analytics.ORDERS_WITHOUT_PAYMENTS_SQL),
    (jobs.review_score_by_lateness, analytics.REVIEW_SCORE_BY_LATENESS_SQL),
    (jobs.delivery_days_histogram, analytics.DELIVERY_DAYS_HISTOGRAM_SQL),
    (jobs.customer_summary, analytics.CUSTOMER_SUMMARY_SQL),
    (jobs.seller_monthly_delivery, analytics.SELLER_MONTHLY_DELIVERY_SQL),
    (jobs.geolocation_spelling_variants, analytics.GEOLOCATION_SPELLING_VARIANTS_SQL),
    (jobs.purchase_cohorts, analytics.PURCHASE_COHORTS_SQL),
    (jobs.orders_by_weekday_hour, analytics.ORDERS_BY_WEEKDAY_HOUR_SQL),
    (jobs.delivery_routes, analytics.DELIVERY_ROUTES_SQL),
    (jobs.delivery_stage_days, analytics.DELIVERY_STAGE_DAYS_SQL),
    (jobs.seller_review_scores, analytics.SELLER_REVIEW_SCORES_SQL),
    (jobs.freight_share_by_state, analytics.FREIGHT_SHARE_BY_STATE_SQL),
    (jobs.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (jobs.check_column_types, quality.CHECK_COLUMN_TYPES_SQL),
]


@pytest.mark.parametrize("folder", raw_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)
