"""Star schema, marts and reports against independent DuckDB statements."""

import pytest

from ordermart import jobs
from ordermart.plans import marts, reports, star
from tests.compare import assert_same_rows
from tests.conftest import raw_folders

CASES = [
    (jobs.id_lookups, star.ID_LOOKUPS_SQL, ()),
    (jobs.dim_customer, star.DIM_CUSTOMER_SQL, ()),
    (jobs.dim_product, star.DIM_PRODUCT_SQL, ()),
    (jobs.dim_seller, star.DIM_SELLER_SQL, ()),
    (jobs.dim_geolocation, star.DIM_GEOLOCATION_SQL, ()),
    (jobs.dim_date, star.DIM_DATE_SQL, ()),
    (jobs.fact_orders, star.FACT_ORDERS_SQL, ()),
    (jobs.fact_order_items, star.FACT_ORDER_ITEMS_SQL, ()),
    (jobs.fact_payments, star.FACT_PAYMENTS_SQL, ()),
    (jobs.fact_reviews, star.FACT_REVIEWS_SQL, ()),
    (jobs.order_report_base, marts.ORDER_REPORT_BASE_SQL, ()),
    (jobs.monthly_kpis, marts.MONTHLY_KPIS_SQL, ()),
    (jobs.top_sellers_monthly, marts.TOP_SELLERS_MONTHLY_SQL, ()),
    (jobs.top_products_monthly, marts.TOP_PRODUCTS_MONTHLY_SQL, ()),
    (jobs.report_latest_period, reports.REPORT_LATEST_PERIOD_SQL, ()),
    (jobs.report_kpi_trend, reports.REPORT_KPI_TREND_SQL, ()),
    (jobs.report_top_sellers, reports.REPORT_TOP_SELLERS_SQL, ()),
    (jobs.report_top_products, reports.REPORT_TOP_PRODUCTS_SQL, ()),
    (jobs.top_sellers_every_month, reports.TOP_SELLERS_EVERY_MONTH_SQL, ()),
    (jobs.top_products_every_month, reports.TOP_PRODUCTS_EVERY_MONTH_SQL, ()),
    (jobs.report_management_pack, reports.REPORT_MANAGEMENT_PACK_SQL, ()),
]


@pytest.mark.parametrize("folder", raw_folders())
@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, ignore):
    assert_same_rows(job(spark, folder), folder, sql, ignore=ignore)
