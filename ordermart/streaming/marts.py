"""Monthly KPIs and the seller mart, kept current from streams of raw rows.

Several raw tables share one streaming query: their rows are tagged with
their table and unioned, so one checkpoint orders all of them and one
`foreachBatch` call sees every row of a micro-batch together. That call
appends the rows to stores, finds the purchase months they touch (an order's
own month, or the month of the order a payment, line or customer record
belongs to), and recomputes just those months from the stores with the same
measures as the batch marts. Payments and lines are stored under the month of
their order, so those of other months are never read again. Months are a
calendar-sized set, so the touched list is collected to drive partition pruning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.plans.clean import (
    CLEAN_ORDER_COLUMNS,
    CLEAN_TABLES_SQL,
    clean_customers,
    clean_items,
    clean_orders,
    clean_payments,
)
from ordermart.plans.marts import MONTHLY_KPIS_SQL, kpi_measures, line_measures
from ordermart.schemas import RAW_COLUMNS
from ordermart.streaming.clean_orders import CLEAN_ORDERS_DDL
from ordermart.streaming.landing import append_batch, append_to_months, raw_stream, read_store, replace_months

ORDERS_STORE_DDL = CLEAN_ORDERS_DDL + ", batch_id bigint"
PAYMENT_DDL = "original_order_id string, payment_value double"
CUSTOMERS_STORE_DDL = "original_customer_id string, original_customer_unique_id string, batch_id bigint"
LINE_DDL = "original_order_id string, order_item_id int, original_seller_id string, item_revenue double"
# Columns by which the stores of payments and lines are split.
MONTH_STORE_DDL = ", purchase_year_month string, batch_id bigint"
KPI_COLUMNS = [
    "purchase_year_month",
    "revenue",
    "orders",
    "unique_customers",
    "late_deliveries",
    "delivered_orders",
    "avg_delivery_days",
    "late_delivery_pct",
]
KPI_DDL = (
    "revenue double, orders bigint, unique_customers bigint, late_deliveries bigint, "
    "delivered_orders bigint, avg_delivery_days double, late_delivery_pct double, purchase_year_month string"
)
SELLER_COLUMNS = ["purchase_year_month", "seller_id", "revenue", "orders", "units_sold"]
SELLER_DDL = "seller_id string, revenue double, orders bigint, units_sold bigint, purchase_year_month string"


def tagged_raw_streams(
    spark: SparkSession, landing: str, tables: list[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of the named raw tables: a `source` tag plus the union of their columns."""
    streams = [
        raw_stream(spark, landing, t, max_files_per_trigger).withColumn("source", F.lit(t)) for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def _rows_of(batch: DataFrame, table: str) -> DataFrame:
    """The batch's rows of one raw table; columns no source carried are null."""
    cols = [
        F.col(c) if c in batch.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS[table]
    ]
    return batch.where(F.col("source") == table).select(*cols)


def _months(df: DataFrame) -> list[str]:
    return [r[0] for r in df.where(F.col("purchase_year_month").isNotNull()).distinct().collect()]


def _start(unioned: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = unioned.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- monthly KPIs ------------------------------------------------------------
def kpi_batch_handler(state: str):
    """The foreachBatch function of the monthly KPI stream, storing under `state`."""
    state = state.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_orders = clean_orders(_rows_of(batch, "raw_orders")).select(*CLEAN_ORDER_COLUMNS)
        new_pay = clean_payments(_rows_of(batch, "raw_order_payments")).select("original_order_id", "payment_value")
        new_cust = clean_customers(_rows_of(batch, "raw_customers")).select(
            "original_customer_id", "original_customer_unique_id"
        )
        append_batch(new_orders, f"{state}/orders", batch_id, ["purchase_year_month"])
        append_batch(new_cust, f"{state}/customers", batch_id)
        orders = read_store(spark, f"{state}/orders", ORDERS_STORE_DDL).drop("batch_id")
        append_to_months(new_pay, new_orders, orders, f"{state}/payments", PAYMENT_DDL, batch_id)

        payments = read_store(spark, f"{state}/payments", PAYMENT_DDL + MONTH_STORE_DDL)
        customers = read_store(spark, f"{state}/customers", CUSTOMERS_STORE_DDL).drop("batch_id")
        paid = payments.where(F.col("batch_id") == batch_id)
        recorded = orders.join(new_cust.select("original_customer_id"), "original_customer_id", "left_semi")
        touched = _months(
            new_orders.select("purchase_year_month")
            .unionByName(paid.select("purchase_year_month"))
            .unionByName(recorded.select("purchase_year_month"))
        )
        if not touched:
            return
        month_orders = orders.where(F.col("purchase_year_month").isin(touched))
        totals = (
            payments.where(F.col("purchase_year_month").isin(touched))
            .groupBy("original_order_id")
            .agg(F.sum("payment_value").alias("total_revenue"))
        )
        people = customers.join(month_orders.select("original_customer_id"), "original_customer_id", "left_semi")
        rows = (
            month_orders.join(totals, "original_order_id", "left")
            .withColumn("total_revenue", F.coalesce(F.col("total_revenue"), F.lit(0.0)))
            .join(people, "original_customer_id", "left")
        )
        replace_months(rows.groupBy("purchase_year_month").agg(*kpi_measures()), f"{state}/kpis")

    return handle


def start_monthly_kpis(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the KPI stream over raw_orders, raw_order_payments and raw_customers."""
    unioned = tagged_raw_streams(
        spark, landing, ["raw_orders", "raw_order_payments", "raw_customers"], max_files_per_trigger
    )
    return _start(unioned, kpi_batch_handler(state), checkpoint, available_now)


def read_monthly_kpis(spark: SparkSession, state: str) -> DataFrame:
    return read_store(spark, f"{state.rstrip('/')}/kpis", KPI_DDL).select(*KPI_COLUMNS)


def stream_monthly_kpis(
    spark: SparkSession, landing: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Processes everything that has landed, then returns the monthly KPIs."""
    start_monthly_kpis(spark, landing, state, checkpoint, max_files_per_trigger).awaitTermination()
    return read_monthly_kpis(spark, state)


# -- seller mart ---------------------------------------------------------------
def seller_batch_handler(state: str):
    """The foreachBatch function of the seller mart stream, storing under `state`."""
    state = state.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_orders = clean_orders(_rows_of(batch, "raw_orders")).select(*CLEAN_ORDER_COLUMNS)
        new_items = clean_items(_rows_of(batch, "raw_order_items")).select(
            "original_order_id", "order_item_id", "original_seller_id", "item_revenue"
        )
        append_batch(new_orders, f"{state}/orders", batch_id, ["purchase_year_month"])
        orders = read_store(spark, f"{state}/orders", ORDERS_STORE_DDL)
        append_to_months(new_items, new_orders, orders, f"{state}/items", LINE_DDL, batch_id)

        items = read_store(spark, f"{state}/items", LINE_DDL + MONTH_STORE_DDL)
        touched = _months(items.where(F.col("batch_id") == batch_id).select("purchase_year_month"))
        if not touched:
            return
        lines = items.where(F.col("purchase_year_month").isin(touched))
        agg = lines.groupBy("purchase_year_month", F.col("original_seller_id").alias("seller_id")).agg(
            *line_measures()
        )
        replace_months(agg, f"{state}/sellers")

    return handle


def start_seller_monthly_revenue(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the seller mart stream over raw_order_items and raw_orders."""
    unioned = tagged_raw_streams(spark, landing, ["raw_order_items", "raw_orders"], max_files_per_trigger)
    return _start(unioned, seller_batch_handler(state), checkpoint, available_now)


def read_seller_monthly_revenue(spark: SparkSession, state: str) -> DataFrame:
    return read_store(spark, f"{state.rstrip('/')}/sellers", SELLER_DDL).select(*SELLER_COLUMNS)


def stream_seller_monthly_revenue(
    spark: SparkSession, landing: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Processes everything that has landed, then returns the seller mart by raw seller ID."""
    start_seller_monthly_revenue(spark, landing, state, checkpoint, max_files_per_trigger).awaitTermination()
    return read_seller_monthly_revenue(spark, state)


# DuckDB statements of the stream results once every raw row has arrived:
# the batch marts, the seller mart keyed by the raw seller ID.
STREAM_MONTHLY_KPIS_SQL = MONTHLY_KPIS_SQL

STREAM_SELLER_MONTHLY_REVENUE_SQL = CLEAN_TABLES_SQL + """
SELECT purchase_year_month, original_seller_id AS seller_id,
  round_even(coalesce(sum(item_revenue), 0) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT original_order_id) AS BIGINT) AS orders,
  CAST(count(order_item_id) AS BIGINT) AS units_sold
FROM line_month GROUP BY ALL
"""
