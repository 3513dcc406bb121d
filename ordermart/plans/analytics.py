"""Analytic datasets beyond the marts: regional KPIs, category revenue,
revenue reconciliation, unpaid orders, satisfaction against lateness,
delivery-time distributions, customer summaries and cohorts, seller delivery
performance, location data quality and the weekday-hour heat map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import day_name, whole_days_between, year_month
from ordermart.functions.measures import guarded_percent, round_cents, sum_or_zero
from ordermart.functions.parsing import parse_whole_number
from ordermart.operators.numbering import number_rows
from ordermart.plans import marts
from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL, sql_whole_number

# Relative standard deviation of the distinct-people estimate (HyperLogLog++):
# about 0.9% standard error, so 3% is more than three standard errors.
PEOPLE_ESTIMATE_RSD = 0.01
# Rank accuracy of the delivery-time quantiles: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def monthly_kpis_by_state(b: Build) -> DataFrame:
    """The monthly KPI measures per purchase month and customer state."""
    return (
        marts.order_report_rows(b)
        .where(F.col("purchase_year_month").isNotNull())
        .groupBy("purchase_year_month", "state")
        .agg(*marts.kpi_measures())
    )


def category_monthly_revenue(b: Build) -> DataFrame:
    """Line revenue, orders and units per purchase month and English category."""
    return marts.categorised_lines(b).groupBy("purchase_year_month", "product_category_name_english").agg(
        *marts.line_measures()
    )


def revenue_reconciliation(b: Build) -> DataFrame:
    """Per purchase month: payments received against line price plus freight."""
    line_totals = b.items().groupBy("original_order_id").agg(F.sum("item_revenue").alias("__items"))
    orders = (
        b.orders()
        .where(F.col("purchase_year_month").isNotNull())
        .select("original_order_id", "purchase_year_month")
        .join(b.payment_totals(), "original_order_id", "left")
        .join(line_totals, "original_order_id", "left")
    )
    paid = sum_or_zero(F.col("total_revenue"))
    sold = sum_or_zero(F.col("__items"))
    return orders.groupBy("purchase_year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        round_cents(paid).alias("payment_revenue"),
        round_cents(sold).alias("item_revenue"),
        round_cents(paid - sold).alias("difference"),
    )


def orders_without_payments(b: Build) -> DataFrame:
    """Orders with no payment row at all (a row with a null or zero value counts)."""
    paid = b.payments().select("original_order_id")
    unpaid = b.orders().join(paid, "original_order_id", "left_anti")
    named = b.with_display_id(unpaid, "original_order_id", "lookup_order_ids", "order_display_id")
    return named.select("order_display_id", "original_order_id", "order_status", "purchase_year_month")


def review_score_by_lateness(b: Build) -> DataFrame:
    """Mean review score of late and of other orders per purchase month."""
    scores = (
        b.reviews()
        .where(F.col("review_score").isNotNull())
        .groupBy("original_order_id")
        .agg(F.avg("review_score").alias("__score"))
    )
    return (
        b.orders()
        .where(F.col("purchase_year_month").isNotNull())
        .select("original_order_id", "purchase_year_month", "is_late_delivery")
        .join(scores, "original_order_id")
        .groupBy("purchase_year_month", "is_late_delivery")
        .agg(F.count(F.lit(1)).alias("reviewed_orders"), round_cents(F.avg("__score")).alias("avg_review_score"))
    )


def delivery_days_histogram(b: Build) -> DataFrame:
    """Delivered orders per purchase month and whole number of delivery days."""
    return (
        b.orders()
        .where(F.col("purchase_year_month").isNotNull() & F.col("delivery_days").isNotNull())
        .groupBy("purchase_year_month", F.col("delivery_days").cast("long").alias("delivery_days"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def approx_monthly_unique_customers(b: Build) -> DataFrame:
    """Exact orders and an estimate of distinct people per purchase month.

    The estimate is a HyperLogLog++ sketch merged across tasks: fixed memory
    per month however many people buy, and no shuffle of people IDs. It is
    aggregated apart from the exact order count, because a distinct count in
    the same aggregation would carry one sketch per (month, order) group.
    """
    dated = (
        b.orders()
        .where(F.col("purchase_year_month").isNotNull())
        .select("original_order_id", "original_customer_id", "purchase_year_month")
    )
    orders = dated.groupBy("purchase_year_month").agg(F.count_distinct("original_order_id").alias("orders"))
    people = b.customers().select("original_customer_id", "original_customer_unique_id")
    estimate = (
        dated.join(people, "original_customer_id", "left")
        .groupBy("purchase_year_month")
        .agg(
            F.approx_count_distinct("original_customer_unique_id", PEOPLE_ESTIMATE_RSD)
            .cast("double")
            .alias("unique_customers_estimate")
        )
    )
    return orders.join(estimate, "purchase_year_month").select(
        "purchase_year_month", "orders", "unique_customers_estimate"
    )


def approx_delivery_days_quantiles(b: Build) -> DataFrame:
    """Median and 90th percentile of delivery days per purchase month, by sketch."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        b.orders()
        .where(F.col("purchase_year_month").isNotNull() & F.col("delivery_days").isNotNull())
        .groupBy("purchase_year_month")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("__q"))
        .select(
            "purchase_year_month",
            "delivered_orders",
            F.col("__q")[0].cast("double").alias("median_delivery_days"),
            F.col("__q")[1].cast("double").alias("p90_delivery_days"),
        )
    )


def customer_summary(b: Build) -> DataFrame:
    """Per person: orders, first and last purchase, payments and states named."""
    matches = b.order_people().where(F.col("original_customer_unique_id").isNotNull())
    person_orders = (
        matches.select("original_customer_unique_id", "original_order_id")
        .distinct()
        .join(b.orders().select("original_order_id", "order_purchase_timestamp"), "original_order_id")
        .join(b.payment_totals(), "original_order_id", "left")
        .groupBy("original_customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            round_cents(sum_or_zero(F.col("total_revenue"))).alias("revenue"),
        )
    )
    states = matches.groupBy("original_customer_unique_id").agg(F.count_distinct("state").alias("states"))
    joined = person_orders.join(states, "original_customer_unique_id")
    named = b.with_display_id(
        joined, "original_customer_unique_id", "lookup_customer_unique_ids", "customer_unique_display_id"
    )
    return named.select("customer_unique_display_id", "orders", "first_purchase", "last_purchase", "revenue", "states")


def seller_monthly_delivery(b: Build) -> DataFrame:
    """Per purchase month and seller: orders, delivered and late orders, late percentage."""
    pairs = marts.dated_lines(b).select(
        "purchase_year_month",
        "original_seller_id",
        "original_order_id",
        "order_delivered_customer_date",
        "is_late_delivery",
    ).distinct()
    delivered = F.count("order_delivered_customer_date")
    late = F.sum("is_late_delivery").cast("long")
    agg = pairs.groupBy("purchase_year_month", "original_seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        delivered.alias("delivered_orders"),
        late.alias("late_deliveries"),
        round_cents(guarded_percent(late, delivered)).alias("late_delivery_pct"),
    )
    named = b.with_display_id(agg, "original_seller_id", "lookup_seller_ids", "seller_display_id")
    return named.select(
        "purchase_year_month", "seller_display_id", "orders", "delivered_orders", "late_deliveries", "late_delivery_pct"
    )


def geolocation_spelling_variants(b: Build) -> DataFrame:
    """Zip prefixes whose points carry two or more distinct city spellings.

    The set of spellings is merged map-side, so a zip holding a third of all
    points ships one small set per task, not its points.
    """
    points = b.raw["raw_geolocation"].select(
        parse_whole_number("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"),
    ).where(F.col("zip_code_prefix").isNotNull() & F.col("city").isNotNull())
    agg = points.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"), F.array_sort(F.collect_set("city")).alias("cities")
    )
    return agg.where(F.size("cities") >= 2).select(
        "zip_code_prefix", F.size("cities").cast("long").alias("variants"), "points", "cities"
    )


def purchase_cohorts(b: Build) -> DataFrame:
    """People grouped by the month of their first purchase, with repeat buyers.

    An order counts once per cohort. Orders of one person are counted with that
    person; only those whose customer records name several people are matched
    to cohorts one by one.
    """
    key, person = "original_customer_id", "original_customer_unique_id"
    records = b.customers().where(F.col(person).isNotNull()).select(key, person).distinct()
    shared = records.groupBy(key).agg(F.count(F.lit(1)).alias("__people")).where(F.col("__people") > 1)
    records = records.join(shared, key, "left").withColumn("__shared", F.col("__people").isNotNull())
    person_orders = (
        b.orders()
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("original_order_id", key, "order_purchase_timestamp")
        .join(records, key)
    )
    people = person_orders.groupBy(person).agg(
        year_month(F.min("order_purchase_timestamp")).alias("cohort_month"),
        F.count(F.lit(1)).alias("__orders"),
        F.count(F.when(~F.col("__shared"), F.lit(1))).alias("__own"),
    )
    sizes = people.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(F.col("__orders") >= 2, F.lit(1))).alias("repeat_people"),
        F.sum("__own").alias("__own"),
    )
    shared_orders = (
        person_orders.where("__shared")
        .join(people.where("__orders > __own").select(person, "cohort_month"), person)
        .select("cohort_month", "original_order_id")
        .distinct()
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("__more"))
    )
    orders = F.col("__own") + F.coalesce(F.col("__more"), F.lit(0))
    return sizes.join(shared_orders, "cohort_month", "left").select(
        "cohort_month", "people", "repeat_people", orders.alias("orders")
    )


def orders_by_weekday_hour(b: Build) -> DataFrame:
    """Orders per weekday and hour of purchase over the whole period."""
    ts = F.col("order_purchase_timestamp")
    return (
        b.orders()
        .where(ts.isNotNull())
        .groupBy(day_name(ts).alias("day_name"), F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def review_response_days(b: Build) -> DataFrame:
    """Per purchase month, reviews answered and the mean and median whole days until the answer.

    Repeated rows and orders that share a review count once per month. A review
    without a creation time counts as answered, but has no response time.
    """
    months = b.orders().select("original_order_id", year_month(F.col("order_purchase_timestamp")).alias("purchase_year_month"))
    reviews = (
        b.reviews()
        .where(F.col("review_answer_timestamp").isNotNull())
        .join(months.where(F.col("purchase_year_month").isNotNull()), "original_order_id")
        .select("purchase_year_month", "original_review_id", "review_creation_date", "review_answer_timestamp")
        .distinct()
    )
    days = whole_days_between(F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return reviews.groupBy("purchase_year_month").agg(
        F.count(F.lit(1)).alias("reviews_answered"),
        round_cents(F.avg(days)).alias("avg_response_days"),
        F.median(days).cast("double").alias("median_response_days"),
    )


def seller_concentration(b: Build) -> DataFrame:
    """Per purchase month, the share of line revenue that the top 1% and top 10% of sellers hold.

    Sellers are placed by a distributed numbering, so a month with very many of
    them is not sorted in one task.
    """
    mart = marts.top_sellers_monthly(b).select("purchase_year_month", "revenue", (-F.col("revenue")).alias("__order"))
    placed = number_rows(mart, ["__order"], out="place", group="purchase_year_month")
    sizes = placed.groupBy("purchase_year_month").agg(F.count(F.lit(1)).alias("sellers"))
    top = lambda part: F.sum(F.when(F.col("place") <= F.ceil(F.col("sellers") / part), F.col("revenue")).otherwise(0.0))
    sums = (
        placed.join(F.broadcast(sizes), "purchase_year_month")  # a row per month
        .groupBy("purchase_year_month", "sellers")
        .agg(F.sum("revenue").alias("revenue"), top(100).alias("top_1"), top(10).alias("top_10"))
    )
    return sums.select(
        "purchase_year_month",
        "sellers",
        round_cents(F.col("revenue")).alias("revenue"),
        round_cents(guarded_percent(F.col("top_1"), F.col("revenue"))).alias("top_1_pct_share"),
        round_cents(guarded_percent(F.col("top_10"), F.col("revenue"))).alias("top_10_pct_share"),
    )


def review_words(b: Build) -> DataFrame:
    """Every word of the review comments, with the number and the scores of the reviews that hold it.

    Words are runs of letters, in lower case; accents count. Repeated rows and
    orders that share a review count once.
    """
    reviews = (
        b.reviews()
        .where(F.col("review_comment_message").isNotNull())
        .select("original_review_id", "review_score", "review_comment_message")
        .distinct()
    )
    letters = F.regexp_extract_all("review_comment_message", F.lit(r"(\p{L}+)"))
    words = reviews.select("review_score", F.explode(F.array_distinct(F.transform(letters, F.lower))).alias("word"))
    low = F.when(F.col("review_score").isNotNull(), F.when(F.col("review_score") <= 2, 100.0).otherwise(0.0))
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"), F.avg(low).alias("low_score_pct")
    )


def delivery_routes(b: Build) -> DataFrame:
    """Delivery performance per route: seller state to customer state.

    Each order line with a known order and seller is paired with every
    matching customer record of its order; an order counts once per route
    however many lines it has there. Null states are routes of their own.
    """
    seller_states = b.sellers().select("original_seller_id", F.col("state").alias("seller_state"))
    customer_states = b.customers().select("original_customer_id", F.col("state").alias("customer_state"))
    outcomes = b.orders().select(
        "original_order_id",
        "original_customer_id",
        "order_delivered_customer_date",
        "is_late_delivery",
        "delivery_days",
    )
    routes = (
        b.items()
        .select("original_order_id", "original_seller_id")
        .join(seller_states, "original_seller_id")
        .join(outcomes, "original_order_id")
        .join(customer_states, "original_customer_id")
        .select(
            "seller_state",
            "customer_state",
            "original_order_id",
            "order_delivered_customer_date",
            "is_late_delivery",
            "delivery_days",
        )
        .distinct()
    )
    delivered = F.count("order_delivered_customer_date")
    late = F.sum("is_late_delivery").cast("long")
    return routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        delivered.alias("delivered_orders"),
        late.alias("late_deliveries"),
        round_cents(guarded_percent(late, delivered)).alias("late_delivery_pct"),
        round_cents(F.avg("delivery_days")).alias("avg_delivery_days"),
    )


def delivery_stage_days(b: Build) -> DataFrame:
    """Mean whole days of each delivery stage per purchase month.

    Approval runs from purchase to approval, handling from approval to the
    carrier, transit from the carrier to the customer; each mean covers the
    orders that have both times of its stage.
    """
    from ordermart.functions.calendar import whole_days_between

    o = b.orders().where(F.col("purchase_year_month").isNotNull())
    stages = o.select(
        "purchase_year_month",
        whole_days_between(F.col("order_purchase_timestamp"), F.col("order_approved_at")).alias("approval"),
        whole_days_between(F.col("order_approved_at"), F.col("order_delivered_carrier_date")).alias("handling"),
        whole_days_between(F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")).alias(
            "transit"
        ),
        F.col("delivery_days"),
    )
    return stages.groupBy("purchase_year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        round_cents(F.avg("approval")).alias("avg_approval_days"),
        round_cents(F.avg("handling")).alias("avg_handling_days"),
        round_cents(F.avg("transit")).alias("avg_transit_days"),
        round_cents(F.avg("delivery_days")).alias("avg_delivery_days"),
    )


def seller_review_scores(b: Build) -> DataFrame:
    """Per seller: orders with a review score, their mean score and the share scored 1 or 2.

    Each order's score is the mean of its scored review rows; an order counts
    once for every seller with a line in it.
    """
    scores = (
        b.reviews()
        .where(F.col("review_score").isNotNull())
        .groupBy("original_order_id")
        .agg(F.avg("review_score").alias("__score"))
    )
    pairs = b.items().select("original_seller_id", "original_order_id").distinct().join(scores, "original_order_id")
    low = F.count(F.when(F.col("__score") <= 2, F.lit(1)))
    agg = pairs.groupBy("original_seller_id").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        round_cents(F.avg("__score")).alias("avg_review_score"),
        round_cents(guarded_percent(low, F.count(F.lit(1)))).alias("low_score_pct"),
    )
    named = b.with_display_id(agg, "original_seller_id", "lookup_seller_ids", "seller_display_id")
    return named.select("seller_display_id", "reviewed_orders", "avg_review_score", "low_score_pct")


def freight_share_by_state(b: Build) -> DataFrame:
    """Per customer state: line price, freight, and freight as a percentage of price.

    Lines of orders whose customer record is known; a customer ID with several
    records counts its lines once per record, as the order report does.
    """
    states = b.customers().select("original_customer_id", "state")
    lines = (
        b.items()
        .select("original_order_id", "price", "freight_value")
        .join(b.orders().select("original_order_id", "original_customer_id"), "original_order_id")
        .join(states, "original_customer_id")
    )
    price = sum_or_zero(F.col("price"))
    freight = sum_or_zero(F.col("freight_value"))
    return lines.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"),
        round_cents(price).alias("price"),
        round_cents(freight).alias("freight"),
        round_cents(guarded_percent(freight, price)).alias("freight_pct"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same datasets, used to test the jobs above.

MONTHLY_KPIS_BY_STATE_SQL = CLEAN_TABLES_SQL + """
SELECT purchase_year_month, state,
  round_even(sum(total_revenue) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT order_display_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_unique_display_id) AS BIGINT) AS unique_customers,
  CAST(sum(is_late_delivery) AS BIGINT) AS late_deliveries,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered_orders,
  round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days,
  round_even(CASE WHEN count(order_delivered_customer_date) = 0 THEN 0.0
    ELSE sum(is_late_delivery) / count(order_delivered_customer_date) * 100 END * 100, 0) / 100
    AS late_delivery_pct
FROM base WHERE purchase_year_month IS NOT NULL GROUP BY ALL
"""

CATEGORY_MONTHLY_REVENUE_SQL = CLEAN_TABLES_SQL + """
SELECT lm.purchase_year_month, dp.product_category_name_english,
  round_even(coalesce(sum(lm.item_revenue), 0) * 100, 0) / 100 AS revenue,
  CAST(count(DISTINCT lm.order_display_id) AS BIGINT) AS orders,
  CAST(count(lm.order_item_id) AS BIGINT) AS units_sold
FROM line_month lm JOIN dp ON lm.product_display_id = dp.product_display_id
GROUP BY ALL
"""

REVENUE_RECONCILIATION_SQL = CLEAN_TABLES_SQL + """,
it AS (SELECT order_display_id, sum(item_revenue) AS total FROM fi GROUP BY ALL),
x AS (
  SELECT fo.purchase_year_month, coalesce(sum(pt.total), 0) AS pay, coalesce(sum(it.total), 0) AS item,
    count(*) AS orders
  FROM fo LEFT JOIN pay_tot pt ON fo.order_display_id = pt.order_display_id
          LEFT JOIN it ON fo.order_display_id = it.order_display_id
  WHERE fo.purchase_year_month IS NOT NULL GROUP BY fo.purchase_year_month)
SELECT purchase_year_month, CAST(orders AS BIGINT) AS orders,
  round_even(pay * 100, 0) / 100 AS payment_revenue, round_even(item * 100, 0) / 100 AS item_revenue,
  round_even((pay - item) * 100, 0) / 100 AS difference
FROM x
"""

ORDERS_WITHOUT_PAYMENTS_SQL = CLEAN_TABLES_SQL + """
SELECT order_display_id, original_order_id, order_status, purchase_year_month
FROM fo WHERE order_display_id NOT IN (SELECT order_display_id FROM fp WHERE order_display_id IS NOT NULL)
"""

REVIEW_SCORE_BY_LATENESS_SQL = CLEAN_TABLES_SQL + """,
os AS (SELECT order_display_id, avg(review_score) AS s FROM fr WHERE review_score IS NOT NULL GROUP BY ALL)
SELECT fo.purchase_year_month, fo.is_late_delivery, CAST(count(*) AS BIGINT) AS reviewed_orders,
  round_even(avg(os.s) * 100, 0) / 100 AS avg_review_score
FROM fo JOIN os ON fo.order_display_id = os.order_display_id
WHERE fo.purchase_year_month IS NOT NULL GROUP BY ALL
"""

DELIVERY_DAYS_HISTOGRAM_SQL = CLEAN_TABLES_SQL + """
SELECT purchase_year_month, CAST(delivery_days AS BIGINT) AS delivery_days, CAST(count(*) AS BIGINT) AS orders
FROM fo WHERE purchase_year_month IS NOT NULL AND delivery_days IS NOT NULL GROUP BY ALL
"""

CUSTOMER_SUMMARY_SQL = CLEAN_TABLES_SQL + """,
m AS (
  SELECT fo.order_display_id, fo.order_purchase_timestamp, dc.customer_unique_display_id, dc.state
  FROM fo JOIN dc ON fo.customer_display_id = dc.customer_display_id
  WHERE dc.customer_unique_display_id IS NOT NULL),
po AS (
  SELECT x.customer_unique_display_id, count(*) AS orders, min(x.order_purchase_timestamp) AS first_purchase,
    max(x.order_purchase_timestamp) AS last_purchase, coalesce(sum(pt.total), 0) AS revenue
  FROM (SELECT DISTINCT customer_unique_display_id, order_display_id, order_purchase_timestamp FROM m) x
  LEFT JOIN pay_tot pt ON x.order_display_id = pt.order_display_id GROUP BY ALL),
st AS (SELECT customer_unique_display_id, count(DISTINCT state) AS states FROM m GROUP BY ALL)
SELECT po.customer_unique_display_id, CAST(po.orders AS BIGINT) AS orders, po.first_purchase, po.last_purchase,
  round_even(po.revenue * 100, 0) / 100 AS revenue, CAST(st.states AS BIGINT) AS states
FROM po JOIN st ON po.customer_unique_display_id = st.customer_unique_display_id
"""

SELLER_MONTHLY_DELIVERY_SQL = CLEAN_TABLES_SQL + """,
x AS (SELECT DISTINCT purchase_year_month, seller_display_id, order_display_id, order_delivered_customer_date,
        is_late_delivery FROM line_month)
SELECT purchase_year_month, seller_display_id, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered_orders,
  CAST(sum(is_late_delivery) AS BIGINT) AS late_deliveries,
  round_even(CASE WHEN count(order_delivered_customer_date) = 0 THEN 0.0
    ELSE sum(is_late_delivery) / count(order_delivered_customer_date) * 100 END * 100, 0) / 100
    AS late_delivery_pct
FROM x GROUP BY ALL
"""

GEOLOCATION_SPELLING_VARIANTS_SQL = f"""
WITH g AS (
  SELECT {sql_whole_number('geolocation_zip_code_prefix')} AS zip_code_prefix, geolocation_city AS city
  FROM raw_geolocation)
SELECT zip_code_prefix, CAST(count(DISTINCT city) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS points,
  list_sort(list(DISTINCT city)) AS cities
FROM g WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL
GROUP BY zip_code_prefix HAVING count(DISTINCT city) >= 2
"""

PURCHASE_COHORTS_SQL = CLEAN_TABLES_SQL + """,
po AS (
  SELECT DISTINCT dc.customer_unique_display_id AS person, fo.order_display_id, fo.order_purchase_timestamp
  FROM fo JOIN dc ON fo.customer_display_id = dc.customer_display_id
  WHERE fo.order_purchase_timestamp IS NOT NULL AND dc.customer_unique_display_id IS NOT NULL),
pe AS (
  SELECT person, strftime(min(order_purchase_timestamp), '%Y-%m') AS cohort_month,
    count(DISTINCT order_display_id) AS n
  FROM po GROUP BY person)
SELECT pe.cohort_month, CAST(count(*) AS BIGINT) AS people,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_people,
  CAST((SELECT count(DISTINCT po.order_display_id) FROM po JOIN pe p2 ON po.person = p2.person
        WHERE p2.cohort_month = pe.cohort_month) AS BIGINT) AS orders
FROM pe GROUP BY pe.cohort_month
"""

ORDERS_BY_WEEKDAY_HOUR_SQL = CLEAN_TABLES_SQL + """
SELECT strftime(order_purchase_timestamp, '%A') AS day_name, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS orders
FROM fo WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
"""

DELIVERY_ROUTES_SQL = CLEAN_TABLES_SQL + """,
rt AS (
  SELECT DISTINCT s.state AS seller_state, c.state AS customer_state, o.original_order_id,
    o.order_delivered_customer_date, o.is_late_delivery, o.delivery_days
  FROM i JOIN s ON i.original_seller_id = s.original_seller_id
         JOIN o ON i.original_order_id = o.original_order_id
         JOIN c ON o.original_customer_id = c.original_customer_id)
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered_orders,
  CAST(sum(is_late_delivery) AS BIGINT) AS late_deliveries,
  round_even(CASE WHEN count(order_delivered_customer_date) = 0 THEN 0.0
    ELSE sum(is_late_delivery) / count(order_delivered_customer_date) * 100 END * 100, 0) / 100
    AS late_delivery_pct,
  round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days
FROM rt GROUP BY ALL
"""

DELIVERY_STAGE_DAYS_SQL = CLEAN_TABLES_SQL + """
SELECT purchase_year_month, CAST(count(*) AS BIGINT) AS orders,
  round_even(avg(floor((epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 86400)) * 100, 0) / 100
    AS avg_approval_days,
  round_even(avg(floor((epoch(order_delivered_carrier_date) - epoch(order_approved_at)) / 86400)) * 100, 0) / 100
    AS avg_handling_days,
  round_even(avg(floor((epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date)) / 86400))
    * 100, 0) / 100 AS avg_transit_days,
  round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days
FROM o WHERE purchase_year_month IS NOT NULL GROUP BY ALL
"""

SELLER_REVIEW_SCORES_SQL = CLEAN_TABLES_SQL + """,
os AS (SELECT order_display_id, avg(review_score) AS s FROM fr WHERE review_score IS NOT NULL GROUP BY ALL),
x AS (SELECT DISTINCT seller_display_id, order_display_id FROM fi)
SELECT x.seller_display_id, CAST(count(*) AS BIGINT) AS reviewed_orders,
  round_even(avg(os.s) * 100, 0) / 100 AS avg_review_score,
  round_even(count(*) FILTER (WHERE os.s <= 2) / count(*) * 100 * 100, 0) / 100 AS low_score_pct
FROM x JOIN os ON x.order_display_id = os.order_display_id GROUP BY x.seller_display_id
"""

FREIGHT_SHARE_BY_STATE_SQL = CLEAN_TABLES_SQL + """
SELECT c.state, CAST(count(*) AS BIGINT) AS lines,
  round_even(coalesce(sum(i.price), 0) * 100, 0) / 100 AS price,
  round_even(coalesce(sum(i.freight_value), 0) * 100, 0) / 100 AS freight,
  round_even(CASE WHEN coalesce(sum(i.price), 0) = 0 THEN 0.0
    ELSE coalesce(sum(i.freight_value), 0) / sum(i.price) * 100 END * 100, 0) / 100 AS freight_pct
FROM i JOIN o ON i.original_order_id = o.original_order_id
       JOIN c ON o.original_customer_id = c.original_customer_id
GROUP BY c.state
"""
