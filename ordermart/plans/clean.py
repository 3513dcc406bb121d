"""Raw exports parsed into typed rows, still keyed by their original IDs.

Display IDs are a one-to-one renaming of original IDs, so every measure can
be computed on original IDs and renamed afterwards, on the aggregated rows.
These cleaned tables are the common input of the facts, marts and
dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import whole_days_between, year_month
from ordermart.functions.measures import late_flag
from ordermart.functions.parsing import parse_number, parse_timestamp, parse_whole_number

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

CLEAN_ORDER_COLUMNS = [
    "original_order_id",
    "original_customer_id",
    "order_status",
    *ORDER_TIMESTAMPS,
    "purchase_date",
    "purchase_year_month",
    "delivery_days",
    "late_delivery_days",
    "is_late_delivery",
]


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """One typed row per raw order, with purchase day and month, day counts and late flag.

    Works on a batch or a streaming DataFrame alike: every column is a
    row-local expression.
    """
    parsed = raw_orders.select(
        F.col("order_id").alias("original_order_id"),
        F.col("customer_id").alias("original_customer_id"),
        F.col("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )
    return with_order_days(parsed)


def with_order_days(parsed: DataFrame) -> DataFrame:
    """Adds the columns that follow from an order's timestamps."""
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    late_days = whole_days_between(F.col("order_estimated_delivery_date"), delivered)
    return parsed.select(
        *[F.col(c) for c in parsed.columns],
        purchase.cast("date").alias("purchase_date"),
        year_month(purchase).alias("purchase_year_month"),
        whole_days_between(purchase, delivered).alias("delivery_days"),
        late_days.alias("late_delivery_days"),
        late_flag(late_days).alias("is_late_delivery"),
    )


def clean_items(raw_items: DataFrame) -> DataFrame:
    """One typed row per raw order line, with its revenue."""
    parsed = raw_items.select(
        F.col("order_id").alias("original_order_id"),
        parse_whole_number("order_item_id").alias("order_item_id"),
        F.col("product_id").alias("original_product_id"),
        F.col("seller_id").alias("original_seller_id"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        parse_number("price").alias("price"),
        parse_number("freight_value").alias("freight_value"),
    )
    return with_item_revenue(parsed)


def with_item_revenue(parsed: DataFrame) -> DataFrame:
    """Adds item_revenue: price plus freight."""
    return parsed.withColumn("item_revenue", F.col("price") + F.col("freight_value"))


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    return raw_payments.select(
        F.col("order_id").alias("original_order_id"),
        parse_whole_number("payment_sequential").alias("payment_sequential"),
        F.col("payment_type"),
        parse_whole_number("payment_installments").alias("payment_installments"),
        parse_number("payment_value").alias("payment_value"),
    )


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    return raw_reviews.select(
        F.col("review_id").alias("original_review_id"),
        F.col("order_id").alias("original_order_id"),
        parse_whole_number("review_score").alias("review_score"),
        F.col("review_comment_title"),
        F.col("review_comment_message"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer record; city and state exactly as exported."""
    return raw_customers.select(
        F.col("customer_id").alias("original_customer_id"),
        F.col("customer_unique_id").alias("original_customer_unique_id"),
        parse_whole_number("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def clean_sellers(raw_sellers: DataFrame) -> DataFrame:
    return raw_sellers.select(
        F.col("seller_id").alias("original_seller_id"),
        parse_whole_number("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


PRODUCT_MEASURES = [
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
]


def clean_products(raw_products: DataFrame, translation: DataFrame, translation_rows: int | None) -> DataFrame:
    """One row per raw product with its English category, 'unknown' when none.

    The translation matches the category text exactly. It holds one row per
    category, so it is broadcast when its counted size allows.
    """
    from ordermart.operators.joins import attach_by_key

    products = raw_products.select(
        F.col("product_id").alias("original_product_id"),
        F.col("product_category_name"),
        *[parse_number(src).alias(dst) for src, dst in PRODUCT_MEASURES],
    )
    joined = attach_by_key(
        products,
        "product_category_name",
        translation,
        "product_category_name",
        {"product_category_name_english": "__english"},
        translation_rows,
    )
    return joined.select(
        "original_product_id",
        "product_category_name",
        F.coalesce(F.col("__english"), F.lit("unknown")).alias("product_category_name_english"),
        *[dst for _, dst in PRODUCT_MEASURES],
    )


# ---------------------------------------------------------------------------
# The same cleaning in DuckDB SQL, an independent statement of the rules used
# to test the Spark jobs. It defines common table expressions over the raw
# tables (registered as views under their names); query SQL continues it.


def sql_number(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN CAST({t} AS DOUBLE) END)"
    )


def sql_whole_number(c: str) -> str:
    return f"TRY_CAST(round_even({sql_number(c)}, 0) AS INTEGER)"


def sql_timestamp(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"
    )


def sql_lookup(name: str, prefix: str, sources: list[tuple[str, str]]) -> str:
    union = " UNION ALL ".join(f"SELECT {col} AS original_id FROM {table}" for table, col in sources)
    return (
        f"{name} AS (SELECT original_id, printf('{prefix}-%06d', row_number() OVER (ORDER BY original_id)) "
        f"AS display_id FROM (SELECT DISTINCT original_id FROM ({union}) WHERE original_id IS NOT NULL))"
    )


CLEAN_TABLES_SQL = f"""
WITH
c_orders AS (
  SELECT order_id AS original_order_id, customer_id AS original_customer_id, order_status,
    {sql_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
    {sql_timestamp('order_approved_at')} AS order_approved_at,
    {sql_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {sql_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
    {sql_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM raw_orders),
o AS (
  SELECT *, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_year_month,
    CAST(floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400) AS DOUBLE)
      AS delivery_days,
    CAST(floor((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400) AS DOUBLE)
      AS late_delivery_days,
    CASE WHEN floor((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400) > 0
      THEN 1 ELSE 0 END AS is_late_delivery
  FROM c_orders),
i AS (
  SELECT order_id AS original_order_id, {sql_whole_number('order_item_id')} AS order_item_id,
    product_id AS original_product_id, seller_id AS original_seller_id,
    {sql_timestamp('shipping_limit_date')} AS shipping_limit_date,
    {sql_number('price')} AS price, {sql_number('freight_value')} AS freight_value,
    {sql_number('price')} + {sql_number('freight_value')} AS item_revenue
  FROM raw_order_items),
p AS (
  SELECT order_id AS original_order_id, {sql_whole_number('payment_sequential')} AS payment_sequential,
    payment_type, {sql_whole_number('payment_installments')} AS payment_installments,
    {sql_number('payment_value')} AS payment_value
  FROM raw_order_payments),
r AS (
  SELECT review_id AS original_review_id, order_id AS original_order_id,
    {sql_whole_number('review_score')} AS review_score, review_comment_title, review_comment_message,
    {sql_timestamp('review_creation_date')} AS review_creation_date,
    {sql_timestamp('review_answer_timestamp')} AS review_answer_timestamp
  FROM raw_order_reviews),
c AS (
  SELECT customer_id AS original_customer_id, customer_unique_id AS original_customer_unique_id,
    {sql_whole_number('customer_zip_code_prefix')} AS zip_code_prefix, customer_city AS city, customer_state AS state
  FROM raw_customers),
s AS (
  SELECT seller_id AS original_seller_id, {sql_whole_number('seller_zip_code_prefix')} AS zip_code_prefix,
    seller_city AS city, seller_state AS state
  FROM raw_sellers),
pr AS (
  SELECT x.product_id AS original_product_id, x.product_category_name,
    coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
    {sql_number('x.product_name_lenght')} AS product_name_length,
    {sql_number('x.product_description_lenght')} AS product_description_length,
    {sql_number('x.product_photos_qty')} AS product_photos_qty,
    {sql_number('x.product_weight_g')} AS product_weight_g,
    {sql_number('x.product_length_cm')} AS product_length_cm,
    {sql_number('x.product_height_cm')} AS product_height_cm,
    {sql_number('x.product_width_cm')} AS product_width_cm
  FROM raw_products x LEFT JOIN raw_category_translation t ON x.product_category_name = t.product_category_name),
{sql_lookup('lk_order', 'ORD', [
    ('raw_orders', 'order_id'), ('raw_order_items', 'order_id'),
    ('raw_order_payments', 'order_id'), ('raw_order_reviews', 'order_id')])},
{sql_lookup('lk_customer', 'CUST', [('raw_customers', 'customer_id')])},
{sql_lookup('lk_person', 'UCUST', [('raw_customers', 'customer_unique_id')])},
{sql_lookup('lk_product', 'PROD', [('raw_products', 'product_id'), ('raw_order_items', 'product_id')])},
{sql_lookup('lk_seller', 'SELL', [('raw_sellers', 'seller_id'), ('raw_order_items', 'seller_id')])},
{sql_lookup('lk_review', 'REV', [('raw_order_reviews', 'review_id')])},
fo AS (
  SELECT lo.display_id AS order_display_id, lc.display_id AS customer_display_id, o.*
  FROM o LEFT JOIN lk_order lo ON o.original_order_id = lo.original_id
         LEFT JOIN lk_customer lc ON o.original_customer_id = lc.original_id),
fi AS (
  SELECT lo.display_id AS order_display_id, lp.display_id AS product_display_id,
    ls.display_id AS seller_display_id, i.*
  FROM i LEFT JOIN lk_order lo ON i.original_order_id = lo.original_id
         LEFT JOIN lk_product lp ON i.original_product_id = lp.original_id
         LEFT JOIN lk_seller ls ON i.original_seller_id = ls.original_id),
fp AS (
  SELECT lo.display_id AS order_display_id, p.*
  FROM p LEFT JOIN lk_order lo ON p.original_order_id = lo.original_id),
fr AS (
  SELECT lr.display_id AS review_display_id, lo.display_id AS order_display_id, r.*
  FROM r LEFT JOIN lk_review lr ON r.original_review_id = lr.original_id
         LEFT JOIN lk_order lo ON r.original_order_id = lo.original_id),
dc AS (
  SELECT lc.display_id AS customer_display_id, lu.display_id AS customer_unique_display_id, c.*
  FROM c LEFT JOIN lk_customer lc ON c.original_customer_id = lc.original_id
         LEFT JOIN lk_person lu ON c.original_customer_unique_id = lu.original_id),
dp AS (
  SELECT lp.display_id AS product_display_id, pr.*
  FROM pr LEFT JOIN lk_product lp ON pr.original_product_id = lp.original_id),
ds AS (
  SELECT ls.display_id AS seller_display_id, s.*
  FROM s LEFT JOIN lk_seller ls ON s.original_seller_id = ls.original_id),
pay_tot AS (
  SELECT order_display_id, sum(payment_value) AS total FROM fp GROUP BY order_display_id),
base AS (
  SELECT fo.*, coalesce(pt.total, 0.0) AS total_revenue, dc.customer_unique_display_id, dc.state
  FROM fo LEFT JOIN pay_tot pt ON fo.order_display_id = pt.order_display_id
          LEFT JOIN dc ON fo.customer_display_id = dc.customer_display_id),
line_month AS (
  SELECT fi.*, fo.purchase_year_month, fo.order_delivered_customer_date, fo.is_late_delivery
  FROM fi JOIN fo ON fi.order_display_id = fo.order_display_id
  WHERE fo.purchase_year_month IS NOT NULL)
"""
