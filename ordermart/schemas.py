"""Table layouts: raw export columns and the typed output tables.

Raw exports arrive with every column as text; the typed tables below are
what the build writes and what publishing declares.
"""

from __future__ import annotations



# Raw export tables and their columns, in export order. All text.
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_customers": [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    "raw_geolocation": [
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ],
    "raw_orders": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "raw_order_items": [
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ],
    "raw_order_payments": [
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ],
    "raw_order_reviews": [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ],
    "raw_products": [
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ],
    "raw_sellers": [
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ],
    "raw_category_translation": [
        "product_category_name",
        "product_category_name_english",
    ],
}

# File-name keywords of the raw CSV exports, by raw table.
RAW_CSV_KEYWORDS: dict[str, str] = {
    "raw_customers": "customers",
    "raw_geolocation": "geolocation",
    "raw_orders": "orders",
    "raw_order_items": "order_items",
    "raw_order_payments": "order_payments",
    "raw_order_reviews": "order_reviews",
    "raw_products": "products",
    "raw_sellers": "sellers",
    "raw_category_translation": "product_category_name_translation",
}

# Raw columns holding numbers, by table.
RAW_NUMBER_COLUMNS: dict[str, list[str]] = {
    "raw_customers": ["customer_zip_code_prefix"],
    "raw_geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
    "raw_order_items": ["order_item_id", "price", "freight_value"],
    "raw_order_payments": ["payment_sequential", "payment_installments", "payment_value"],
    "raw_order_reviews": ["review_score"],
    "raw_products": [
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ],
    "raw_sellers": ["seller_zip_code_prefix"],
}

# Raw columns holding timestamps, by table.
RAW_TIMESTAMP_COLUMNS: dict[str, list[str]] = {
    "raw_orders": [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "raw_order_items": ["shipping_limit_date"],
    "raw_order_reviews": ["review_creation_date", "review_answer_timestamp"],
}

LOOKUP_DDL = ("original_id string, display_id string")

# Typed output tables, in column order.
TABLE_DDL: dict[str, str] = {
    "dim_customer": (
        "customer_display_id string, customer_unique_display_id string, zip_code_prefix int, "
        "city string, state string, original_customer_id string, original_customer_unique_id string"
    ),
    "dim_product": (
        "product_display_id string, product_category_name string, product_category_name_english string, "
        "product_name_length double, product_description_length double, product_photos_qty double, "
        "product_weight_g double, product_length_cm double, product_height_cm double, "
        "product_width_cm double, original_product_id string"
    ),
    "dim_seller": (
        "seller_display_id string, zip_code_prefix int, city string, state string, original_seller_id string"
    ),
    "dim_geolocation": (
        "zip_code_prefix int, city string, state string, avg_lat double, avg_lng double"
    ),
    "dim_date": (
        "date date, date_key int, year int, quarter string, month int, month_name string, "
        "year_month string, day int, day_name string, week_of_year int, is_weekend boolean"
    ),
    "fact_orders": (
        "order_display_id string, customer_display_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, original_order_id string, "
        "original_customer_id string, purchase_date date, purchase_year_month string, "
        "delivery_days double, late_delivery_days double, is_late_delivery int"
    ),
    "fact_order_items": (
        "order_display_id string, order_item_id int, product_display_id string, seller_display_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double, original_order_id string, "
        "original_product_id string, original_seller_id string, item_revenue double"
    ),
    "fact_payments": (
        "order_display_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double, original_order_id string"
    ),
    "fact_reviews": (
        "review_row_id bigint, review_display_id string, order_display_id string, review_score int, "
        "review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz, original_review_id string, original_order_id string"
    ),
    "monthly_kpis": (
        "purchase_year_month string, revenue double, orders bigint, unique_customers bigint, "
        "late_deliveries bigint, delivered_orders bigint, avg_delivery_days double, late_delivery_pct double"
    ),
    "top_sellers_monthly": (
        "purchase_year_month string, seller_display_id string, revenue double, orders bigint, units_sold bigint"
    ),
    "top_products_monthly": (
        "purchase_year_month string, product_display_id string, product_category_name_english string, "
        "revenue double, orders bigint, units_sold bigint"
    ),
}

LOOKUP_TABLES = [
    "lookup_order_ids",
    "lookup_customer_ids",
    "lookup_customer_unique_ids",
    "lookup_product_ids",
    "lookup_seller_ids",
    "lookup_review_ids",
]

# Published tables in load order: dimensions, the order fact, other facts, marts.
PUBLISHED_TABLES = [
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_geolocation",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
    "monthly_kpis",
    "top_sellers_monthly",
    "top_products_monthly",
]
