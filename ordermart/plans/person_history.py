"""Person dimension with history: where each buyer lived from one purchase to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def dim_person_history(b: Build) -> DataFrame:
    """One row per person and version of their address, as their customer records show it.

    An address that returns later starts a new version. Purchases are put in
    order a day at a time, and only a summary of each day is put in order per
    person, so a reseller with very many orders is spread over many tasks.
    """
    orders = b.orders().where(F.col("order_purchase_timestamp").isNotNull())
    records = b.raw["raw_customers"].where(F.col("customer_unique_id").isNotNull()).distinct()
    seen = (
        orders.select("original_order_id", "order_purchase_timestamp", F.col("original_customer_id").alias("customer_id"))
        .join(records, "customer_id")
        .select(
            "customer_unique_id",
            F.to_date("order_purchase_timestamp").alias("day"),
            "order_purchase_timestamp",
            "original_order_id",
            F.struct(*ADDRESS).alias("address"),
        )
    )
    in_day = Window.partitionBy("customer_unique_id", "day").orderBy("order_purchase_timestamp", "original_order_id", "address")
    moved = ~F.col("address").eqNullSafe(F.col("before"))
    runs = (
        seen.withColumn("before", F.lag("address").over(in_day))
        .withColumn("run", F.sum(moved.cast("int")).over(in_day))
        .groupBy("customer_unique_id", "day", "run")
        .agg(
            F.first("address").alias("address"),  # all are equal
            F.min("order_purchase_timestamp").alias("valid_from"),
            F.count_distinct("original_order_id").alias("orders"),
        )
    )
    over_days = Window.partitionBy("customer_unique_id").orderBy("day")
    # The first run of a day goes on with the version before it if the address is the same.
    stays = F.col("first").eqNullSafe(F.lag("last").over(over_days)).cast("int")
    days = (
        runs.groupBy("customer_unique_id", "day")
        .agg(
            F.min_by("address", "run").alias("first"),
            F.max_by("address", "run").alias("last"),
            F.max("run").alias("runs"),
        )
        .withColumn("new", F.col("runs") - stays)
        .select("customer_unique_id", "day", (F.sum("new").over(over_days) - F.col("runs")).alias("versions_before"))
    )
    versions = (
        runs.join(days, ["customer_unique_id", "day"])
        .groupBy("customer_unique_id", (F.col("versions_before") + F.col("run")).cast("int").alias("version"))
        .agg(
            F.first("address").alias("address"),
            F.min("valid_from").alias("valid_from"),
            F.sum("orders").alias("orders"),  # an order has one day
        )
    )
    following = versions.select(
        "customer_unique_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(following, ["customer_unique_id", "version"], "left").select(
        "customer_unique_id",
        "version",
        *[F.col(f"address.{c}").alias(c) for c in ADDRESS],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "orders",
    )


# The same in DuckDB SQL over the raw tables, to test the job.
DIM_PERSON_HISTORY_SQL = CLEAN_TABLES_SQL + """,
seen AS (
  SELECT customer_unique_id AS person, order_purchase_timestamp AS t, original_order_id AS ord,
    customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state
  FROM o JOIN (SELECT DISTINCT * FROM raw_customers) ON customer_id = original_customer_id
  WHERE order_purchase_timestamp IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY t, ord, zip NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS n
  FROM seen),
marked AS (
  SELECT x.*, CASE WHEN y.n IS NOT NULL AND x.zip IS NOT DISTINCT FROM y.zip AND x.city IS NOT DISTINCT FROM y.city
    AND x.state IS NOT DISTINCT FROM y.state THEN 0 ELSE 1 END AS moved
  FROM numbered x LEFT JOIN numbered y ON x.person = y.person AND y.n = x.n - 1),
versioned AS (SELECT *, CAST(sum(moved) OVER (PARTITION BY person ORDER BY n) AS INTEGER) AS version FROM marked),
v AS (SELECT person, version, zip, city, state, min(t) AS valid_from, count(DISTINCT ord) AS orders FROM versioned GROUP BY ALL)
SELECT person AS customer_unique_id, version, zip AS customer_zip_code_prefix, city AS customer_city, state AS customer_state,
  valid_from, lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, orders
FROM v WINDOW w AS (PARTITION BY person ORDER BY version)
"""
