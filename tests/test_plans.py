"""Physical plans: no Python evaluation, bounded windows only, pruned scans."""

import os

import pytest

from ordermart import jobs
from tests.conftest import data_root

DATASET_JOBS = [
    "id_lookups", "dim_customer", "dim_product", "dim_seller", "dim_geolocation", "dim_date",
    "fact_orders", "fact_order_items", "fact_payments", "fact_reviews", "order_report_base",
    "monthly_kpis", "top_sellers_monthly", "top_products_monthly", "report_latest_period",
    "report_kpi_trend", "report_top_sellers", "report_top_products", "report_management_pack",
    "top_sellers_every_month", "top_products_every_month", "dash_revenue", "dash_order_trends",
    "dash_customers", "dash_sellers", "dash_products", "dash_delivery", "monthly_kpis_by_state",
    "category_monthly_revenue", "revenue_reconciliation", "orders_without_payments",
    "review_score_by_lateness", "delivery_days_histogram", "approx_monthly_unique_customers",
    "approx_delivery_days_quantiles", "customer_summary", "seller_monthly_delivery",
    "geolocation_spelling_variants", "purchase_cohorts", "orders_by_weekday_hour",
    "delivery_routes", "delivery_stage_days", "seller_review_scores", "freight_share_by_state",
    "check_primary_keys", "check_foreign_keys",
    "check_column_types",
]
# Windows that only ever see a bounded number of rows (after a top-k limit).
BOUNDED_WINDOWS = {"report_top_sellers", "report_top_products", "report_management_pack"}
PER_MONTH_WINDOWS = {"top_sellers_every_month", "top_products_every_month"}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", DATASET_JOBS)
def test_plan_shape(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for node in PYTHON_NODES:
        assert node not in plan
    if name in PER_MONTH_WINDOWS:
        assert "WindowGroupLimit" in plan
        assert "Window" in plan
    elif name in BOUNDED_WINDOWS:
        assert "TakeOrderedAndProject" in plan
    else:
        assert "Window" not in plan


def test_kpi_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(jobs.monthly_kpis(spark, folder))
    orders_scan = [line for line in plan.splitlines() if "raw_orders" in line and "ReadSchema" in line]
    assert orders_scan
    for unused in ("order_status", "order_approved_at", "order_delivered_carrier_date"):
        assert unused not in orders_scan[0]


def test_month_filter_reaches_the_month_layout_scan(spark, folder, scratch_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="layout-plan-", dir=scratch_dir)
    jobs.publish_month_layout(spark, folder, out)
    df = spark.read.parquet(f"{out}/fact_orders")
    df = df.where("purchase_year_month = '2020-06' AND purchase_date = '2020-06-03'")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(purchase_year_month" in plan
    assert "PushedFilters: [IsNotNull(purchase_date), EqualTo(purchase_date" in plan


def test_hot_key_join_is_split_when_lookup_is_not_broadcast(spark):
    from pyspark.sql import functions as F

    from ordermart.operators.joins import attach_by_key

    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "ordermart.broadcast.maxRows": "0",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # One key holds a third of the fact rows.
        facts = spark.range(0, 60000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 2000).cast("string")).alias("k")
        )
        lookup = spark.range(0, 2000).select(
            F.col("id").cast("string").alias("original_id"), F.col("id").cast("string").alias("display_id")
        ).unionByName(spark.createDataFrame([("hot", "H")], "original_id string, display_id string"))
        joined = attach_by_key(facts, "k", lookup, "original_id", {"display_id": "d"}, 2001)
        rows = joined.collect()
        assert len(rows) == 60000 and sum(1 for r in rows if r["d"] == "H") == 20000
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
