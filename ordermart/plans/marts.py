"""Monthly marts: KPIs, seller revenue and product revenue per purchase month.

Measures are aggregated on original IDs and only the aggregated rows are
given display IDs, so the large lookups never meet the large facts here.
There are two revenues: the KPIs count payments, the seller and product
marts count line price plus freight. Neither filters on order status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.measures import guarded_percent, round_cents, sum_or_zero
from ordermart.plans import star
from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL


def order_report_rows(b: Build) -> DataFrame:
    """Orders with payment total (0 when unpaid) and each matching customer record.

    One row per (order, matching customer record): an order whose customer ID
    has k records appears k times; an unknown customer gives one row with a
    null person and state. Keyed by original IDs.
    """

    def make() -> DataFrame:
        o = b.orders().join(b.payment_totals(), "original_order_id", "left")
        o = o.withColumn("total_revenue", F.coalesce(F.col("total_revenue"), F.lit(0.0)))
        people = b.customers().select("original_customer_id", "original_customer_unique_id", "state")
        return o.join(people, "original_customer_id", "left")

    return b._keep("order_report_rows", make)


def order_report_base(b: Build) -> DataFrame:
    """fact_orders columns plus total_revenue and the person's display ID."""
    b.prepare_lookups(["lookup_order_ids", "lookup_customer_ids", "lookup_customer_unique_ids"])
    rows = order_report_rows(b)
    rows = b.with_display_id(rows, "original_order_id", "lookup_order_ids", "order_display_id")
    rows = b.with_display_id(rows, "original_customer_id", "lookup_customer_ids", "customer_display_id")
    # Customer display IDs exist only for customers present in raw_customers.
    rows = b.with_display_id(
        rows, "original_customer_unique_id", "lookup_customer_unique_ids", "customer_unique_display_id"
    )
    return rows.select(*star.FACT_ORDER_COLUMNS, "total_revenue", "customer_unique_display_id")


def kpi_measures(person: str = "original_customer_unique_id", order: str = "original_order_id") -> list[Column]:
    """The monthly KPI aggregates over order-report rows, rounded once."""
    late = F.sum("is_late_delivery").cast("long")
    delivered = F.count("order_delivered_customer_date")
    return [
        round_cents(sum_or_zero(F.col("total_revenue"))).alias("revenue"),
        F.count_distinct(order).alias("orders"),
        F.count_distinct(person).alias("unique_customers"),
        late.alias("late_deliveries"),
        delivered.alias("delivered_orders"),
        round_cents(F.avg("delivery_days")).alias("avg_delivery_days"),
        round_cents(guarded_percent(late, delivered)).alias("late_delivery_pct"),
    ]


def monthly_kpis(b: Build) -> DataFrame:
    """Per purchase month: payment revenue, orders, people, late and delivered orders."""
    return b._keep(
        "monthly_kpis",
        lambda: order_report_rows(b)
        .where(F.col("purchase_year_month").isNotNull())
        .groupBy("purchase_year_month")
        .agg(*kpi_measures()),
    )


def dated_lines(b: Build) -> DataFrame:
    """Order lines with their order's purchase month and delivery facts.

    Lines whose order is absent or has no valid purchase time drop out.
    """

    def make() -> DataFrame:
        months = b.orders().where(F.col("purchase_year_month").isNotNull()).select(
            "original_order_id",
            "purchase_year_month",
            "order_delivered_customer_date",
            "is_late_delivery",
        )
        return b.items().join(months, "original_order_id")

    return b._keep("dated_lines", make)


def line_measures() -> list[Column]:
    return [
        round_cents(sum_or_zero(F.col("item_revenue"))).alias("revenue"),
        F.count_distinct("original_order_id").alias("orders"),
        F.count("order_item_id").alias("units_sold"),
    ]


def sellers_by_month(b: Build) -> DataFrame:
    """The seller mart by original ID."""
    return dated_lines(b).groupBy("purchase_year_month", "original_seller_id").agg(*line_measures())


def top_sellers_monthly(b: Build) -> DataFrame:
    """Line revenue, orders and units of every seller in every purchase month."""

    def make() -> DataFrame:
        agg = sellers_by_month(b)
        named = b.with_display_id(agg, "original_seller_id", "lookup_seller_ids", "seller_display_id")
        return named.select("purchase_year_month", "seller_display_id", "revenue", "orders", "units_sold")

    return b._keep("top_sellers_monthly", make)


def product_categories(b: Build) -> DataFrame:
    """original_product_id, product_category_name_english: one row per product record."""
    return b.products().select("original_product_id", "product_category_name_english")


def categorised_lines(b: Build) -> DataFrame:
    """Dated lines matched to every product record of their product.

    A product with k records counts its lines k times; lines of unknown
    products drop out. Product records are far fewer than lines, and the
    join lets adaptive execution broadcast them or split a hot product.
    """
    return b._keep(
        "categorised_lines",
        lambda: dated_lines(b).join(product_categories(b), "original_product_id"),
    )


def products_by_month(b: Build) -> DataFrame:
    """The product mart by original ID."""
    keys = ["purchase_year_month", "original_product_id", "product_category_name_english"]
    return categorised_lines(b).groupBy(*keys).agg(*line_measures())


def top_products_monthly(b: Build) -> DataFrame:
    """Line revenue, orders and units of every product and category in every month."""

    def make() -> DataFrame:
        agg = products_by_month(b)
        named = b.with_display_id(agg, "original_product_id", "lookup_product_ids", "product_display_id")
        return named.select(
            "purchase_year_month",
            "product_display_id",
            "product_category_name_english",
            "revenue",
            "orders",
            "units_sold",
        )

    return b._keep("top_products_monthly", make)


def sorted_mart(df: DataFrame, id_col: str) -> DataFrame:
    """Presentation order of the seller and product marts: month, then revenue descending."""
    return df.orderBy(F.col("purchase_year_month"), F.desc("revenue"), F.col(id_col))


# ---------------------------------------------------------------------------
# DuckDB statements of the same marts, used to test the jobs above.

ORDER_REPORT_BASE_SQL = CLEAN_TABLES_SQL + """
SELECT order_display_id, customer_display_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
  original_order_id, original_customer_id, purchase_date, purchase_year_month, delivery_days,
  late_delivery_days, is_late_delivery, total_revenue, customer_unique_display_id
FROM base
"""

MONTHLY_KPIS_SQL = CLEAN_TABLES_SQL + """
SELECT purchase_year_month,
  round_even(sum(total_revenue) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT order_display_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_unique_display_id) AS BIGINT) AS unique_customers,
  CAST(sum(is_late_delivery) AS BIGINT) AS late_deliveries,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered_orders,
  round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days,
  round_even(CASE WHEN count(order_delivered_customer_date) = 0 THEN 0.0
    ELSE sum(is_late_delivery) / count(order_delivered_customer_date) * 100 END * 100, 0) / 100
    AS late_delivery_pct
FROM base WHERE purchase_year_month IS NOT NULL GROUP BY purchase_year_month
"""

TOP_SELLERS_MONTHLY_SQL = CLEAN_TABLES_SQL + """
SELECT purchase_year_month, seller_display_id,
  round_even(coalesce(sum(item_revenue), 0) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT order_display_id) AS BIGINT) AS orders,
  CAST(count(order_item_id) AS BIGINT) AS units_sold
FROM line_month GROUP BY ALL
"""

TOP_PRODUCTS_MONTHLY_SQL = CLEAN_TABLES_SQL + """
SELECT lm.purchase_year_month, lm.product_display_id, dp.product_category_name_english,
  round_even(coalesce(sum(lm.item_revenue), 0) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT lm.order_display_id) AS BIGINT) AS orders,
  CAST(count(lm.order_item_id) AS BIGINT) AS units_sold
FROM line_month lm JOIN dp ON lm.product_display_id = dp.product_display_id
GROUP BY ALL
"""
