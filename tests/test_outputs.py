"""Row counts of the build and month layout, and stream results, against DuckDB statements."""

import pytest

from ordermart import jobs
from ordermart.plans import pipeline
from ordermart.streaming import clean_orders
from ordermart.streaming import marts as streaming_marts
from tests.compare import assert_same_rows
from tests.conftest import raw_folders

CASES = [
    (jobs.table_row_counts, pipeline.TABLE_ROW_COUNTS_SQL),
    (jobs.build_processed_tables, pipeline.TABLE_ROW_COUNTS_SQL),
    (jobs.publish_month_layout, pipeline.PUBLISH_MONTH_LAYOUT_SQL),
    (jobs.stream_clean_orders, clean_orders.STREAM_CLEAN_ORDERS_SQL),
    (jobs.stream_monthly_kpis, streaming_marts.STREAM_MONTHLY_KPIS_SQL),
    (jobs.stream_seller_monthly_revenue, streaming_marts.STREAM_SELLER_MONTHLY_REVENUE_SQL),
]


@pytest.mark.parametrize("folder", raw_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)
