"""Star schema: five dimensions and four facts.

Facts keep one row per raw row, repeats included; dimensions other than
locations and the calendar keep one row per raw record without
deduplication, so the key checks can report repeated records before
publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import (
    date_key,
    day_name,
    is_weekend,
    iso_week,
    month_name,
    quarter_label,
    year_month,
)
from ordermart.functions.parsing import parse_number, parse_timestamp, parse_whole_number
from ordermart.operators.numbering import number_rows
from ordermart.plans.build import Build
from ordermart.plans.clean import (
    CLEAN_TABLES_SQL,
    ORDER_TIMESTAMPS,
    PRODUCT_MEASURES,
    sql_number,
    sql_whole_number,
    with_item_revenue,
    with_order_days,
)


def id_lookups(b: Build) -> DataFrame:
    """lookup, original_id, display_id for all six lookups."""
    return b.all_lookups()


def dim_customer(b: Build) -> DataFrame:
    b.prepare_lookups(["lookup_customer_ids", "lookup_customer_unique_ids"])
    c = b.with_display_ids(
        b.customers(),
        {
            "original_customer_id": ("lookup_customer_ids", "customer_display_id"),
            "original_customer_unique_id": ("lookup_customer_unique_ids", "customer_unique_display_id"),
        },
    )
    return c.select(
        "customer_display_id",
        "customer_unique_display_id",
        "zip_code_prefix",
        "city",
        "state",
        F.col("original_customer_id"),
        F.col("original_customer_unique_id"),
    )


def dim_product(b: Build) -> DataFrame:
    p = b.with_display_id(b.products(), "original_product_id", "lookup_product_ids", "product_display_id")
    return p.select(
        "product_display_id",
        "product_category_name",
        "product_category_name_english",
        *[dst for _, dst in PRODUCT_MEASURES],
        "original_product_id",
    )


def dim_seller(b: Build) -> DataFrame:
    s = b.with_display_id(b.sellers(), "original_seller_id", "lookup_seller_ids", "seller_display_id")
    return s.select("seller_display_id", "zip_code_prefix", "city", "state", "original_seller_id")


def dim_geolocation(b: Build) -> DataFrame:
    """Mean coordinates per exact (zip, city, state); rows missing any of the three drop out.

    Means are summed as exact decimals so the result does not depend on the
    order in which partial sums meet; every repeated point counts. A group with
    a value too large for that gets the mean in double precision.
    """
    g = b.raw["raw_geolocation"].select(
        parse_whole_number("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
        parse_number("geolocation_lat").alias("lat"),
        parse_number("geolocation_lng").alias("lng"),
    ).where(F.col("zip_code_prefix").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull())

    def mean(name: str):
        value = F.col(name)
        # Far beyond any coordinate; sums of smaller values can't leave the decimal's range.
        exact = F.when(F.abs(value) < 1e6, value).try_cast("decimal(38,17)")
        fits = F.count(exact) == F.count(value)
        return F.when(fits, F.avg(exact).cast("double")).otherwise(F.avg(value)).alias(f"avg_{name}")

    return g.groupBy("zip_code_prefix", "city", "state").agg(mean("lat"), mean("lng"))


# Raw timestamp columns that span the calendar: (table, column).
CALENDAR_SOURCES = [
    ("raw_orders", "order_purchase_timestamp"),
    ("raw_orders", "order_approved_at"),
    ("raw_orders", "order_delivered_carrier_date"),
    ("raw_orders", "order_delivered_customer_date"),
    ("raw_orders", "order_estimated_delivery_date"),
    ("raw_order_items", "shipping_limit_date"),
    ("raw_order_reviews", "review_creation_date"),
    ("raw_order_reviews", "review_answer_timestamp"),
]


def date_bounds(b: Build) -> DataFrame:
    """One row (lo, hi): earliest and latest valid date of the calendar sources.

    Each table is reduced to its own bounds by a global aggregate (partial per
    task, so only one small row per task moves), then the three are combined.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in CALENDAR_SOURCES):
        cols = [parse_timestamp(c).cast("date") for t, c in CALENDAR_SOURCES if t == table]
        lo = F.least(*cols) if len(cols) > 1 else cols[0]
        hi = F.greatest(*cols) if len(cols) > 1 else cols[0]
        parts.append(b.raw[table].agg(F.min(lo).alias("lo"), F.max(hi).alias("hi")))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar(bounds: DataFrame) -> DataFrame:
    """Every day from lo to hi inclusive, with its calendar attributes.

    Days are generated per year so that no single row expands into the whole
    range; null bounds give no rows.
    """
    years = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("y")
    )
    spans = years.select(
        "y",
        F.greatest(F.col("lo"), F.make_date(F.col("y"), F.lit(1), F.lit(1))).alias("start"),
        F.least(F.col("hi"), F.make_date(F.col("y"), F.lit(12), F.lit(31))).alias("stop"),
    ).repartition("y")
    d = F.col("date")
    return spans.select(F.explode(F.sequence("start", "stop")).alias("date")).select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        quarter_label(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        year_month(d).alias("year_month"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        iso_week(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_date(b: Build) -> DataFrame:
    return b._keep("dim_date", lambda: calendar(date_bounds(b)))


FACT_ORDER_COLUMNS = [
    "order_display_id",
    "customer_display_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "original_order_id",
    "original_customer_id",
    "purchase_date",
    "purchase_year_month",
    "delivery_days",
    "late_delivery_days",
    "is_late_delivery",
]


def fact_orders(b: Build) -> DataFrame:
    b.prepare_lookups(["lookup_order_ids", "lookup_customer_ids"])
    # What follows from other columns is added once the rows have been shuffled.
    o = b.with_display_ids(
        b.orders().select("original_order_id", "original_customer_id", "order_status", *ORDER_TIMESTAMPS),
        {
            "original_order_id": ("lookup_order_ids", "order_display_id"),
            "original_customer_id": ("lookup_customer_ids", "customer_display_id"),
        },
    )
    return with_order_days(o).select(*FACT_ORDER_COLUMNS)


def fact_order_items(b: Build) -> DataFrame:
    b.prepare_lookups(["lookup_order_ids", "lookup_product_ids", "lookup_seller_ids"])
    i = b.with_display_ids(
        b.items().drop("item_revenue"),
        {
            "original_order_id": ("lookup_order_ids", "order_display_id"),
            "original_product_id": ("lookup_product_ids", "product_display_id"),
            "original_seller_id": ("lookup_seller_ids", "seller_display_id"),
        },
    )
    return with_item_revenue(i).select(
        "order_display_id",
        "order_item_id",
        "product_display_id",
        "seller_display_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "original_order_id",
        "original_product_id",
        "original_seller_id",
        "item_revenue",
    )


def fact_payments(b: Build) -> DataFrame:
    p = b.with_display_ids(b.payments(), {"original_order_id": ("lookup_order_ids", "order_display_id")})
    return p.select(
        "order_display_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "original_order_id",
    )


REVIEW_COLUMNS = [
    "review_display_id",
    "order_display_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
    "original_review_id",
    "original_order_id",
]


def _review_names(b: Build, reviews: DataFrame) -> DataFrame:
    b.prepare_lookups(["lookup_review_ids", "lookup_order_ids"])
    ids = {
        "original_review_id": ("lookup_review_ids", "review_display_id"),
        "original_order_id": ("lookup_order_ids", "order_display_id"),
    }
    return b.with_display_ids(reviews, ids)


def fact_reviews_unnumbered(b: Build) -> DataFrame:
    """The review fact without review_row_id, as the build writes it."""
    return _review_names(b, b.reviews()).select(*REVIEW_COLUMNS)


# Sort of the review rows that review_row_id follows.
REVIEW_ROW_ORDER = [
    "original_review_id",
    "original_order_id",
    "__rest",  # a hash, so that no free text takes part in the sort
]
_REVIEW_REST = ["review_score", "review_creation_date", "review_answer_timestamp", "review_comment_title", "review_comment_message"]


def _number_reviews(reviews: DataFrame) -> DataFrame:
    return number_rows(reviews.withColumn("__rest", F.xxhash64(F.struct(*_REVIEW_REST))), REVIEW_ROW_ORDER, out="review_row_id").drop("__rest")


def numbered_reviews(b: Build) -> DataFrame:
    """Cleaned review rows numbered 1..N in REVIEW_ROW_ORDER, as review_row_id.

    Repeated rows are identical, so which of them gets which number does not
    matter; the numbering is distributed (`number_rows`) and checkpointed.
    """
    return b._keep("numbered_reviews", lambda: _number_reviews(b.reviews()))


def with_review_row_id(reviews: DataFrame) -> DataFrame:
    """Numbers any review-fact rows 1..N in the same order as `numbered_reviews`."""
    return _number_reviews(reviews).select("review_row_id", *REVIEW_COLUMNS)


def fact_reviews(b: Build) -> DataFrame:
    return b._keep(
        "fact_reviews", lambda: _review_names(b, numbered_reviews(b)).select("review_row_id", *REVIEW_COLUMNS)
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same tables, used to test the jobs above.

ID_LOOKUPS_SQL = CLEAN_TABLES_SQL + """
SELECT 'lookup_order_ids' AS lookup, * FROM lk_order
UNION ALL SELECT 'lookup_customer_ids', * FROM lk_customer
UNION ALL SELECT 'lookup_customer_unique_ids', * FROM lk_person
UNION ALL SELECT 'lookup_product_ids', * FROM lk_product
UNION ALL SELECT 'lookup_seller_ids', * FROM lk_seller
UNION ALL SELECT 'lookup_review_ids', * FROM lk_review
"""

DIM_CUSTOMER_SQL = CLEAN_TABLES_SQL + """
SELECT customer_display_id, customer_unique_display_id, zip_code_prefix, city, state,
  original_customer_id, original_customer_unique_id FROM dc
"""

DIM_PRODUCT_SQL = CLEAN_TABLES_SQL + """
SELECT product_display_id, product_category_name, product_category_name_english, product_name_length,
  product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
  product_width_cm, original_product_id FROM dp
"""

DIM_SELLER_SQL = CLEAN_TABLES_SQL + """
SELECT seller_display_id, zip_code_prefix, city, state, original_seller_id FROM ds
"""

DIM_GEOLOCATION_SQL = f"""
WITH g AS (
  SELECT {sql_whole_number('geolocation_zip_code_prefix')} AS zip_code_prefix,
    geolocation_city AS city, geolocation_state AS state,
    {sql_number('geolocation_lat')} AS lat, {sql_number('geolocation_lng')} AS lng
  FROM raw_geolocation)
SELECT zip_code_prefix, city, state, avg(lat) AS avg_lat, avg(lng) AS avg_lng
FROM g WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
"""

DIM_DATE_SQL = CLEAN_TABLES_SQL + """,
stamps AS (
  SELECT order_purchase_timestamp AS t FROM o UNION ALL SELECT order_approved_at FROM o
  UNION ALL SELECT order_delivered_carrier_date FROM o UNION ALL SELECT order_delivered_customer_date FROM o
  UNION ALL SELECT order_estimated_delivery_date FROM o UNION ALL SELECT shipping_limit_date FROM i
  UNION ALL SELECT review_creation_date FROM r UNION ALL SELECT review_answer_timestamp FROM r),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(t AS DATE)), max(CAST(t AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
  FROM stamps HAVING min(t) IS NOT NULL)
SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, year(date) AS year,
  'Q' || quarter(date) AS quarter, month(date) AS month, strftime(date, '%B') AS month_name,
  strftime(date, '%Y-%m') AS year_month, day(date) AS day, strftime(date, '%A') AS day_name,
  weekofyear(date) AS week_of_year, isodow(date) >= 6 AS is_weekend
FROM days
"""

FACT_ORDERS_SQL = CLEAN_TABLES_SQL + """
SELECT order_display_id, customer_display_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
  original_order_id, original_customer_id, purchase_date, purchase_year_month, delivery_days,
  late_delivery_days, is_late_delivery
FROM fo
"""

FACT_ORDER_ITEMS_SQL = CLEAN_TABLES_SQL + """
SELECT order_display_id, order_item_id, product_display_id, seller_display_id, shipping_limit_date, price,
  freight_value, original_order_id, original_product_id, original_seller_id, item_revenue
FROM fi
"""

FACT_PAYMENTS_SQL = CLEAN_TABLES_SQL + """
SELECT order_display_id, payment_sequential, payment_type, payment_installments, payment_value,
  original_order_id FROM fp
"""

# review_row_id is open up to a permutation; this numbering follows the job's sort.
FACT_REVIEWS_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY original_review_id, original_order_id, review_score NULLS FIRST,
    review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST,
    review_comment_title NULLS FIRST, review_comment_message NULLS FIRST) AS BIGINT) AS review_row_id,
  review_display_id, order_display_id, review_score, review_comment_title, review_comment_message,
  review_creation_date, review_answer_timestamp, original_review_id, original_order_id
FROM fr
"""
