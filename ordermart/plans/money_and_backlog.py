"""Payments split among products and sellers to the cent, and the delivery backlog of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL

# Statuses of orders that no delivery will follow, if none is recorded.
CLOSED = ["delivered", "canceled", "unavailable"]


def _cents(value: Column) -> Column:
    return F.rint(value * 100).cast("long")


def allocate_payments(b: Build) -> DataFrame:
    """What was paid for each order, split among its pairs of product and seller by their line revenue.

    All sums are whole cents, and an order's amounts add up to what was paid: the
    cents that rounding down leaves go to the pairs that lost most by it. Orders
    without lines have one row; pairs without positive revenue share alike.
    """
    paid = b.payments().groupBy("original_order_id").agg(F.sum(_cents(F.col("payment_value"))).alias("paid"))
    pairs = ["original_order_id", "original_product_id", "original_seller_id"]
    weights = b.items().groupBy(*pairs).agg(F.greatest(F.lit(0), F.sum(_cents(F.col("item_revenue")))).alias("weight"))
    rows = b.orders().select("original_order_id", "purchase_year_month").join(weights, "original_order_id", "left")
    rows = rows.join(paid, "original_order_id", "left").fillna(0, ["paid", "weight"])
    order = Window.partitionBy("original_order_id")
    rows = rows.withColumn("weight", F.when(F.max("weight").over(order) == 0, 1).otherwise(F.col("weight")))
    rows = rows.withColumn("total", F.sum("weight").over(order).cast("decimal(18,0)"))
    share = F.col("paid").cast("decimal(19,0)") * F.col("weight").cast("decimal(18,0)")
    rows = rows.withColumn("share", share).withColumn("lost", F.pmod("share", "total"))
    rows = rows.withColumn("amount", F.expr("(share - lost) div total"))
    left = F.col("paid") - F.sum("amount").over(order)
    place = F.row_number().over(order.orderBy(F.desc("lost"), "original_product_id", "original_seller_id"))
    return rows.select(
        F.col("original_order_id").alias("order_id"),
        F.col("original_product_id").alias("product_id"),
        F.col("original_seller_id").alias("seller_id"),
        "purchase_year_month",
        (F.col("amount") + (place <= left).cast("long")).alias("amount_cents"),
    )


def daily_order_backlog(b: Build) -> DataFrame:
    """Per day from the first to the last purchase: orders not yet delivered, how many overdue, their mean age.

    An order opens on one day and closes on another, so only those changes are
    counted and summed up along the calendar; no order is spread over its days.
    """
    delivered = F.col("order_delivered_customer_date").cast("date")
    orders = b.orders().where("purchase_date is not null")
    closed = delivered.isNull() & F.lower(F.trim("order_status")).isin(CLOSED)
    end = F.when(closed, F.col("purchase_date")).otherwise(F.coalesce(delivered, F.lit("9999-12-31").cast("date")))
    late_from = F.greatest("purchase_date", F.date_add(F.col("order_estimated_delivery_date").cast("date"), 1))
    bought = F.unix_date("purchase_date").cast("long")
    change = lambda day, orders, overdue, bought: F.struct(
        day.alias("date"), F.lit(orders).alias("orders"), F.lit(overdue).alias("overdue"), bought.alias("bought")
    )
    none = F.lit(0).cast("long")
    opened = F.array(change(F.col("purchase_date"), 1, 0, bought), change(F.col("end"), -1, 0, -bought))
    overdue = F.array(change(F.col("late_from"), 0, 1, none), change(F.col("end"), 0, -1, none))
    is_overdue = F.coalesce(F.col("late_from") < F.col("end"), F.lit(False)) & F.col("order_estimated_delivery_date").isNotNull()
    changes = (
        orders.withColumns({"end": end, "late_from": late_from})
        .where(F.col("end") > F.col("purchase_date"))
        .select(F.inline(F.when(is_overdue, F.concat(opened, overdue)).otherwise(opened)))
        .groupBy("date")
        .agg(*[F.sum(c).alias(c) for c in ("orders", "overdue", "bought")])
    )
    bounds = orders.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")).where("first is not null")
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("date")).join(changes, "date", "left")
    so_far = Window.orderBy("date")  # over the days of the calendar
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long")
    found = days.select("date", total("orders").alias("open_orders"), total("overdue").alias("overdue_orders"), total("bought").alias("bought"))
    age = F.unix_date("date") - F.try_divide("bought", "open_orders")
    return found.select("date", "open_orders", "overdue_orders", age.alias("avg_open_days"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules, used to test the jobs above.

ALLOCATE_PAYMENTS_SQL = CLEAN_TABLES_SQL + """,
pairs AS (
  SELECT original_order_id, original_product_id, original_seller_id,
    greatest(0, coalesce(sum(CAST(round_even(item_revenue * 100, 0) AS HUGEINT)), 0)) AS w FROM i GROUP BY ALL),
paid AS (SELECT original_order_id, sum(CAST(round_even(payment_value * 100, 0) AS HUGEINT)) AS paid FROM p GROUP BY ALL),
parts AS (
  SELECT o.original_order_id, original_product_id, original_seller_id, purchase_year_month, coalesce(paid, 0) AS paid,
    CASE WHEN max(coalesce(w, 0)) OVER orders = 0 THEN 1 ELSE w END AS w
  FROM o LEFT JOIN pairs USING (original_order_id) LEFT JOIN paid USING (original_order_id)
  WINDOW orders AS (PARTITION BY o.original_order_id)),
shares AS (SELECT *, paid * w // sum(w) OVER orders AS amount, paid * w % sum(w) OVER orders AS lost
  FROM parts WINDOW orders AS (PARTITION BY original_order_id))
SELECT original_order_id AS order_id, original_product_id AS product_id, original_seller_id AS seller_id, purchase_year_month,
  CAST(amount + CASE WHEN row_number() OVER (PARTITION BY original_order_id ORDER BY lost DESC, original_product_id, original_seller_id)
    <= paid - sum(amount) OVER (PARTITION BY original_order_id) THEN 1 ELSE 0 END AS BIGINT) AS amount_cents
FROM shares
"""

DAILY_ORDER_BACKLOG_SQL = CLEAN_TABLES_SQL + """,
days AS (SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS date FROM o)
SELECT date, count(purchase_date) AS open_orders,
  count(*) FILTER (CAST(order_estimated_delivery_date AS DATE) < date) AS overdue_orders, avg(date - purchase_date) AS avg_open_days
FROM days LEFT JOIN o ON purchase_date <= date AND CASE WHEN order_delivered_customer_date IS NULL
  THEN lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable')
  ELSE CAST(order_delivered_customer_date AS DATE) > date END
GROUP BY date
"""
