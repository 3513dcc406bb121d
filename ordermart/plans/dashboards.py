"""Dashboard datasets: revenue, order trends, customers, sellers, products, delivery.

Each is one aggregation job over the cleaned tables. Measures are computed on
original IDs; display IDs are attached to the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.measures import guarded_percent, round_cents, sum_or_zero
from ordermart.plans import star
from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on `key` where null matches null (null is a group of its own)."""
    r = right.withColumnRenamed(key, "__k")
    return left.join(r, left[key].eqNullSafe(r["__k"]), how).drop("__k")


def dash_revenue(b: Build) -> DataFrame:
    """Payment revenue and orders per purchase month and payment type."""
    months = b.orders().where(F.col("purchase_year_month").isNotNull()).select(
        "original_order_id", "purchase_year_month"
    )
    paid = b.payments().join(months, "original_order_id")
    return paid.groupBy("purchase_year_month", "payment_type").agg(
        round_cents(sum_or_zero(F.col("payment_value"))).alias("revenue"),
        F.count_distinct("original_order_id").alias("orders"),
    )


def dash_order_trends(b: Build) -> DataFrame:
    """Orders and payment revenue per calendar day, zero on days without orders."""
    daily = (
        b.orders()
        .where(F.col("purchase_date").isNotNull())
        .select("original_order_id", "purchase_date")
        .join(b.payment_totals(), "original_order_id", "left")
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_revenue").alias("revenue"))
    )
    days = star.dim_date(b).select("date")
    joined = days.join(daily, days["date"] == daily["purchase_date"], "left")
    return joined.select(
        "date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        round_cents(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("revenue"),
    )


def dash_customers(b: Build) -> DataFrame:
    """Per customer state: people, repeat buyers, orders and payment revenue."""
    triples = b.order_people().select(
        "original_order_id", "original_customer_unique_id", "state"
    ).distinct()
    per_person = triples.groupBy("state", "original_customer_unique_id").agg(
        F.count(F.lit(1)).alias("__orders")
    )
    people = per_person.groupBy("state").agg(
        F.count("original_customer_unique_id").alias("customers"),
        F.count(
            F.when(F.col("original_customer_unique_id").isNotNull() & (F.col("__orders") >= 2), F.lit(1))
        ).alias("repeat_customers"),
    )
    state_orders = (
        triples.select("state", "original_order_id")
        .distinct()
        .join(b.payment_totals(), "original_order_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_cents(sum_or_zero(F.col("total_revenue"))).alias("revenue"),
        )
    )
    return _null_safe_join(people, state_orders, "state").select(
        "state", "customers", "repeat_customers", "orders", "revenue"
    )


def dash_sellers(b: Build) -> DataFrame:
    """Per seller over all months: line revenue, orders, units and late share."""
    lines = b.items()
    sales = lines.groupBy("original_seller_id").agg(
        round_cents(sum_or_zero(F.col("item_revenue"))).alias("revenue"),
        F.count_distinct("original_order_id").alias("orders"),
        F.count("order_item_id").alias("units_sold"),
    )
    outcomes = b.orders().select("original_order_id", "order_delivered_customer_date", "is_late_delivery")
    delivery = (
        lines.select("original_seller_id", "original_order_id")
        .distinct()
        .join(outcomes, "original_order_id")
        .groupBy("original_seller_id")
        .agg(
            F.count("order_delivered_customer_date").alias("delivered_orders"),
            F.sum("is_late_delivery").cast("long").alias("late_deliveries"),
        )
    )
    joined = sales.join(delivery, "original_seller_id", "left")
    delivered = F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("long")
    late = F.coalesce(F.col("late_deliveries"), F.lit(0)).cast("long")
    named = b.with_display_id(joined, "original_seller_id", "lookup_seller_ids", "seller_display_id")
    return named.select(
        "seller_display_id",
        "revenue",
        "orders",
        "units_sold",
        delivered.alias("delivered_orders"),
        late.alias("late_deliveries"),
        round_cents(guarded_percent(late, delivered)).alias("late_delivery_pct"),
    )


def dash_products(b: Build) -> DataFrame:
    """Per English category: line revenue, orders, units and mean review score."""
    pairs = b.products().select("original_product_id", "product_category_name_english").distinct()
    lines = b.items().join(pairs, "original_product_id", "left")
    sales = lines.groupBy("product_category_name_english").agg(
        round_cents(sum_or_zero(F.col("item_revenue"))).alias("revenue"),
        F.count_distinct("original_order_id").alias("orders"),
        F.count("order_item_id").alias("units_sold"),
    )
    order_scores = (
        b.reviews()
        .where(F.col("review_score").isNotNull())
        .groupBy("original_order_id")
        .agg(F.avg("review_score").alias("__score"))
    )
    scores = (
        lines.select("product_category_name_english", "original_order_id")
        .distinct()
        .join(order_scores, "original_order_id")
        .groupBy("product_category_name_english")
        .agg(round_cents(F.avg("__score")).alias("avg_review_score"))
    )
    return _null_safe_join(sales, scores, "product_category_name_english", "left").select(
        "product_category_name_english", "revenue", "orders", "units_sold", "avg_review_score"
    )


def dash_delivery(b: Build) -> DataFrame:
    """Per customer state: delivered and late orders, late percentage, mean days."""
    pairs = b.order_people().select("original_order_id", "state").distinct()
    outcomes = b.orders().select(
        "original_order_id", "order_delivered_customer_date", "is_late_delivery", "delivery_days"
    )
    delivered = F.count("order_delivered_customer_date")
    late = F.sum("is_late_delivery").cast("long")
    return (
        pairs.join(outcomes, "original_order_id")
        .groupBy("state")
        .agg(
            delivered.alias("delivered_orders"),
            late.alias("late_deliveries"),
            round_cents(guarded_percent(late, delivered)).alias("late_delivery_pct"),
            round_cents(F.avg("delivery_days")).alias("avg_delivery_days"),
        )
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same datasets, used to test the jobs above.

DASH_REVENUE_SQL = CLEAN_TABLES_SQL + """
SELECT fo.purchase_year_month, fp.payment_type,
  round_even(coalesce(sum(fp.payment_value), 0) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT fp.order_display_id) AS BIGINT) AS orders
FROM fp JOIN fo ON fp.order_display_id = fo.order_display_id
WHERE fo.purchase_year_month IS NOT NULL GROUP BY ALL
"""

DASH_ORDER_TRENDS_SQL = CLEAN_TABLES_SQL + """,
stamps AS (
  SELECT order_purchase_timestamp AS t FROM o UNION ALL SELECT order_approved_at FROM o
  UNION ALL SELECT order_delivered_carrier_date FROM o UNION ALL SELECT order_delivered_customer_date FROM o
  UNION ALL SELECT order_estimated_delivery_date FROM o UNION ALL SELECT shipping_limit_date FROM i
  UNION ALL SELECT review_creation_date FROM r UNION ALL SELECT review_answer_timestamp FROM r),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(t AS DATE)), max(CAST(t AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
  FROM stamps HAVING min(t) IS NOT NULL),
daily AS (
  SELECT fo.purchase_date, count(*) AS orders, sum(pt.total) AS revenue
  FROM fo LEFT JOIN pay_tot pt ON fo.order_display_id = pt.order_display_id
  WHERE fo.purchase_date IS NOT NULL GROUP BY fo.purchase_date)
SELECT d.date, CAST(coalesce(daily.orders, 0) AS BIGINT) AS orders,
  round_even(coalesce(daily.revenue, 0.0) * 100, 0) / 100 AS revenue
FROM days d LEFT JOIN daily ON d.date = daily.purchase_date
"""

DASH_CUSTOMERS_SQL = CLEAN_TABLES_SQL + """,
t AS (
  SELECT DISTINCT fo.order_display_id, dc.customer_unique_display_id, dc.state
  FROM fo JOIN dc ON fo.customer_display_id = dc.customer_display_id),
pp AS (SELECT state, customer_unique_display_id, count(DISTINCT order_display_id) AS n FROM t GROUP BY ALL),
so AS (
  SELECT x.state, count(*) AS orders, coalesce(sum(pt.total), 0) AS revenue
  FROM (SELECT DISTINCT state, order_display_id FROM t) x
  LEFT JOIN pay_tot pt ON x.order_display_id = pt.order_display_id GROUP BY x.state)
SELECT so.state,
  CAST((SELECT count(DISTINCT customer_unique_display_id) FROM t WHERE t.state IS NOT DISTINCT FROM so.state)
    AS BIGINT) AS customers,
  CAST((SELECT count(*) FROM pp WHERE pp.state IS NOT DISTINCT FROM so.state AND n >= 2
    AND customer_unique_display_id IS NOT NULL) AS BIGINT) AS repeat_customers,
  CAST(so.orders AS BIGINT) AS orders,
  round_even(so.revenue * 100, 0) / 100 AS revenue
FROM so
"""

DASH_SELLERS_SQL = CLEAN_TABLES_SQL + """,
sales AS (
  SELECT seller_display_id, round_even(coalesce(sum(item_revenue), 0) * 100, 0) / 100 AS revenue,
    count(DISTINCT order_display_id) AS orders, count(order_item_id) AS units_sold
  FROM fi GROUP BY seller_display_id),
dl AS (
  SELECT x.seller_display_id, count(fo.order_delivered_customer_date) AS delivered,
    sum(fo.is_late_delivery) AS late
  FROM (SELECT DISTINCT seller_display_id, order_display_id FROM fi) x
  JOIN fo ON x.order_display_id = fo.order_display_id GROUP BY x.seller_display_id)
SELECT s.seller_display_id, s.revenue, CAST(s.orders AS BIGINT) AS orders,
  CAST(s.units_sold AS BIGINT) AS units_sold,
  CAST(coalesce(dl.delivered, 0) AS BIGINT) AS delivered_orders,
  CAST(coalesce(dl.late, 0) AS BIGINT) AS late_deliveries,
  round_even(CASE WHEN coalesce(dl.delivered, 0) = 0 THEN 0.0 ELSE dl.late / dl.delivered * 100 END * 100, 0) / 100
    AS late_delivery_pct
FROM sales s LEFT JOIN dl ON s.seller_display_id = dl.seller_display_id
"""

DASH_PRODUCTS_SQL = CLEAN_TABLES_SQL + """,
pairs AS (SELECT DISTINCT product_display_id, product_category_name_english FROM dp),
l AS (SELECT fi.*, pairs.product_category_name_english FROM fi
      LEFT JOIN pairs ON fi.product_display_id = pairs.product_display_id),
os AS (SELECT order_display_id, avg(review_score) AS s FROM fr WHERE review_score IS NOT NULL GROUP BY ALL),
cs AS (
  SELECT x.product_category_name_english AS cat, avg(os.s) AS score
  FROM (SELECT DISTINCT product_category_name_english, order_display_id FROM l) x
  JOIN os ON x.order_display_id = os.order_display_id GROUP BY x.product_category_name_english)
SELECT l.product_category_name_english,
  round_even(coalesce(sum(l.item_revenue), 0) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT l.order_display_id) AS BIGINT) AS orders,
  CAST(count(l.order_item_id) AS BIGINT) AS units_sold,
  round_even(any_value(cs.score) * 100, 0) / 100 AS avg_review_score
FROM l LEFT JOIN cs ON l.product_category_name_english IS NOT DISTINCT FROM cs.cat
GROUP BY l.product_category_name_english
"""

DASH_DELIVERY_SQL = CLEAN_TABLES_SQL + """,
pairs AS (
  SELECT DISTINCT fo.order_display_id, dc.state
  FROM fo JOIN dc ON fo.customer_display_id = dc.customer_display_id)
SELECT pairs.state,
  CAST(count(fo.order_delivered_customer_date) AS BIGINT) AS delivered_orders,
  CAST(sum(fo.is_late_delivery) AS BIGINT) AS late_deliveries,
  round_even(CASE WHEN count(fo.order_delivered_customer_date) = 0 THEN 0.0
    ELSE sum(fo.is_late_delivery) / count(fo.order_delivered_customer_date) * 100 END * 100, 0) / 100
    AS late_delivery_pct,
  round_even(avg(fo.delivery_days) * 100, 0) / 100 AS avg_delivery_days
FROM pairs JOIN fo ON pairs.order_display_id = fo.order_display_id
GROUP BY pairs.state
"""
