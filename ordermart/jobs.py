"""Entry points: one function per job, taking a session and the raw-export folder.

Each returns the job's result as a DataFrame over the nine raw exports in
`raw_dir` (Parquet tables named raw_orders.parquet and so on). Reports take
their month as an optional parameter and default to the latest month with
orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import (
    analytics,
    baskets,
    dashboards,
    depots,
    distances,
    forecast,
    late_delivery,
    marts,
    money_and_backlog,
    person_history,
    quality,
    reports,
    star,
)
from ordermart.plans.build import Build


def _build(spark: SparkSession, raw_dir: str) -> Build:
    return Build.from_folder(spark, raw_dir)


# -- star schema -----------------------------------------------------------
def id_lookups(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.id_lookups(_build(spark, raw_dir))


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_customer(_build(spark, raw_dir))


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_product(_build(spark, raw_dir))


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_seller(_build(spark, raw_dir))


def dim_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_geolocation(_build(spark, raw_dir))


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.dim_date(_build(spark, raw_dir))


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.fact_orders(_build(spark, raw_dir))


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.fact_order_items(_build(spark, raw_dir))


def fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.fact_payments(_build(spark, raw_dir))


def fact_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.fact_reviews(_build(spark, raw_dir))


# -- marts -----------------------------------------------------------------
def order_report_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.order_report_base(_build(spark, raw_dir))


def monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.monthly_kpis(_build(spark, raw_dir)).orderBy("purchase_year_month")


def top_sellers_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.sorted_mart(marts.top_sellers_monthly(_build(spark, raw_dir)), "seller_display_id")


def top_products_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.sorted_mart(marts.top_products_monthly(_build(spark, raw_dir)), "product_display_id")


# -- management report -----------------------------------------------------
def report_latest_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.report_latest_period(_build(spark, raw_dir))


def report_kpi_trend(spark: SparkSession, raw_dir: str, end_month: str | None = None, n: int = 6) -> DataFrame:
    return reports.report_kpi_trend(_build(spark, raw_dir), end_month, n)


def report_top_sellers(spark: SparkSession, raw_dir: str, month: str | None = None, k: int = 10) -> DataFrame:
    return reports.report_top_sellers(_build(spark, raw_dir), month, k)


def report_top_products(spark: SparkSession, raw_dir: str, month: str | None = None, k: int = 10) -> DataFrame:
    return reports.report_top_products(_build(spark, raw_dir), month, k)


def report_management_pack(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    return reports.report_management_pack(_build(spark, raw_dir), month)


def top_sellers_every_month(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return reports.top_sellers_every_month(_build(spark, raw_dir), k)


def top_products_every_month(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products_every_month(_build(spark, raw_dir), k)


# -- dashboard datasets ----------------------------------------------------
def dash_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.dash_revenue(_build(spark, raw_dir))


def dash_order_trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.dash_order_trends(_build(spark, raw_dir))


def dash_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.dash_customers(_build(spark, raw_dir))


def dash_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.dash_sellers(_build(spark, raw_dir))


def dash_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.dash_products(_build(spark, raw_dir))


def dash_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.dash_delivery(_build(spark, raw_dir))




# -- analytic datasets -----------------------------------------------------
def monthly_kpis_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_kpis_by_state(_build(spark, raw_dir))


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.category_monthly_revenue(_build(spark, raw_dir))


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_reconciliation(_build(spark, raw_dir))


def orders_without_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.orders_without_payments(_build(spark, raw_dir))


def review_score_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_score_by_lateness(_build(spark, raw_dir))


def delivery_days_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.delivery_days_histogram(_build(spark, raw_dir))


def approx_monthly_unique_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approx_monthly_unique_customers(_build(spark, raw_dir))


def approx_delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approx_delivery_days_quantiles(_build(spark, raw_dir))


def customer_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_summary(_build(spark, raw_dir))


def seller_monthly_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_monthly_delivery(_build(spark, raw_dir))


def geolocation_spelling_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.geolocation_spelling_variants(_build(spark, raw_dir))


def purchase_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.purchase_cohorts(_build(spark, raw_dir))


def orders_by_weekday_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.orders_by_weekday_hour(_build(spark, raw_dir))




# -- checks before publishing ----------------------------------------------
def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.products_bought_together(_build(spark, raw_dir))


def freight_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distances.freight_by_distance(_build(spark, raw_dir))


def plan_depots(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return depots.plan_depots(_build(spark, raw_dir), k)


def dim_person_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return person_history.dim_person_history(_build(spark, raw_dir))


def forecast_category_revenue(spark: SparkSession, raw_dir: str, end_month: str = "2021-05") -> DataFrame:
    return forecast.forecast_category_revenue(_build(spark, raw_dir), end_month)


def predict_late_delivery(spark: SparkSession, raw_dir: str, since: str = "2021-05-01 00:00:00") -> DataFrame:
    return late_delivery.predict_late_delivery(_build(spark, raw_dir), since)


def active_buyers(spark: SparkSession, raw_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Stores one summary of buyers per purchase day, then answers all periods from those."""
    from ordermart.plans import active_buyers as buyers
    from ordermart.session import new_run_dir
    from ordermart.sources.tables import write_parquet_table

    summaries_dir = summaries_dir or new_run_dir(spark, "daily_buyers")
    write_parquet_table(buyers.daily_buyers(_build(spark, raw_dir)), summaries_dir)
    return buyers.active_buyers(spark.read.parquet(summaries_dir))


def allocate_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return money_and_backlog.allocate_payments(_build(spark, raw_dir))


def daily_order_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    return money_and_backlog.daily_order_backlog(_build(spark, raw_dir))


def order_records(spark: SparkSession, raw_dir: str, table: str = "order_records", path: str | None = None) -> DataFrame:
    """Stores each order with all that belongs to it as catalog table `table`, and returns that table."""
    from ordermart.plans.order_store import store_order_records
    from ordermart.session import new_run_dir

    return store_order_records(_build(spark, raw_dir), table, path or new_run_dir(spark, "order_records"))


def review_response_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_response_days(_build(spark, raw_dir))


def seller_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_concentration(_build(spark, raw_dir))


def review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_words(_build(spark, raw_dir))


def delivery_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.delivery_routes(_build(spark, raw_dir))


def delivery_stage_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.delivery_stage_days(_build(spark, raw_dir))


def seller_review_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_review_scores(_build(spark, raw_dir))


def freight_share_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.freight_share_by_state(_build(spark, raw_dir))


def check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_primary_keys(_build(spark, raw_dir))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_build(spark, raw_dir))


def check_column_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_column_types(_build(spark, raw_dir))


# -- nightly build and publishing -------------------------------------------
def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of the eighteen processed tables, computed without writing them."""
    from ordermart.plans import pipeline

    return pipeline.table_row_counts(_build(spark, raw_dir))


def build_processed_tables(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the eighteen processed tables (to a fresh run folder unless out_dir is given)."""
    from ordermart.operators.numbering import working_tables_removed
    from ordermart.plans import pipeline
    from ordermart.session import new_run_dir

    with working_tables_removed(spark):
        return pipeline.build_processed_tables(_build(spark, raw_dir), out_dir or new_run_dir(spark, "processed"))


def export_processed_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the eighteen processed tables as CSV folders."""
    from ordermart.plans import pipeline
    from ordermart.session import new_run_dir

    return pipeline.export_processed_csv(_build(spark, raw_dir), out_dir or new_run_dir(spark, "processed_csv"))


def publish_month_layout(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the order, line and payment facts split by purchase month."""
    from ordermart.plans import pipeline
    from ordermart.session import new_run_dir

    return pipeline.publish_month_layout(_build(spark, raw_dir), out_dir or new_run_dir(spark, "month_layout"))


def publish_warehouse(
    spark: SparkSession, raw_dir: str, location: str | None = None, database: str | None = None
) -> DataFrame:
    """The nightly run: builds the processed tables, then publishes that build to the catalog."""
    from ordermart.plans.publish import publish_build
    from ordermart.session import new_run_dir, work_dir

    built = new_run_dir(spark, "processed")
    build_processed_tables(spark, raw_dir, built)
    return publish_build(spark, built, location or f"{work_dir(spark)}/warehouse", database)


def erase_inactive_people(spark: SparkSession, raw_dir: str, cutoff: str = "2020-07-01") -> DataFrame:
    """Builds the processed tables, then removes what identifies people without orders since `cutoff`."""
    from ordermart.plans import erasure
    from ordermart.session import new_run_dir

    built = new_run_dir(spark, "processed")
    build_processed_tables(spark, raw_dir, built)
    return erasure.erase_inactive_people(spark, built, cutoff)


# -- streams ---------------------------------------------------------------
def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    from ordermart.session import new_run_dir

    run = new_run_dir(spark, job)
    return f"{run}/state", f"{run}/checkpoint"


def stream_clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the order-cleaning stream over raw_orders in raw_dir until caught up."""
    from ordermart.streaming import clean_orders

    state, checkpoint = _stream_dirs(spark, "stream_clean_orders")
    return clean_orders.stream_clean_orders(spark, raw_dir, state, checkpoint)


def stream_monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the monthly KPI stream over the raw tables in raw_dir until caught up."""
    from ordermart.streaming import marts as streaming_marts

    state, checkpoint = _stream_dirs(spark, "stream_monthly_kpis")
    return streaming_marts.stream_monthly_kpis(spark, raw_dir, state, checkpoint)


def stream_seller_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the seller mart stream over the raw tables in raw_dir until caught up."""
    from ordermart.streaming import marts as streaming_marts

    state, checkpoint = _stream_dirs(spark, "stream_seller_monthly_revenue")
    return streaming_marts.stream_seller_monthly_revenue(spark, raw_dir, state, checkpoint)
