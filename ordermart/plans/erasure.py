"""Removing what identifies people who stopped buying from a stored build.

Display IDs, states and amounts stay, so every count of people, orders and revenue
stays as it was. People are told apart by display IDs, which are never erased;
a second run therefore finds the same people and has nothing left to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.clean import CLEAN_TABLES_SQL
from ordermart.session import new_run_dir, remove_run_dir
from ordermart.sources.tables import write_parquet_table

CUTOFF = "2020-07-01"
# What each table loses in the rows of inactive people, customer IDs and orders.
ERASED = {
    "dim_customer": ["zip_code_prefix", "city", "original_customer_id", "original_customer_unique_id"],
    "fact_orders": ["original_customer_id"],
    "fact_reviews": ["review_comment_title", "review_comment_message"],
}
PERSON, CUSTOMER, ORDER = "customer_unique_display_id", "customer_display_id", "order_display_id"
_CHANGED = "__changed"
COUNTS_DDL = "table_name string, rows_changed bigint, row_count bigint"


def inactive_people(customers: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """People with orders, all of them with a valid purchase time before `cutoff`."""
    old = F.coalesce(F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    by_customer = orders.groupBy(CUSTOMER).agg(F.every(old).alias("old"))
    records = customers.select(PERSON, CUSTOMER).distinct().join(by_customer, CUSTOMER)
    return records.groupBy(PERSON).agg(F.every("old").alias("old")).where("old").select(PERSON)


def inactive_customers(customers: DataFrame, people: DataFrame) -> DataFrame:
    """Customer IDs that only inactive people hold."""
    holders = customers.select(PERSON, CUSTOMER).distinct().join(people.withColumn("gone", F.lit(True)), PERSON, "left")
    return holders.groupBy(CUSTOMER).agg(F.every(F.col("gone").isNotNull()).alias("gone")).where("gone").select(CUSTOMER)


def _erased(table: DataFrame, key: str, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The table with nulls in `columns` where `key` is among `keys`, and whether that changed the row."""
    marked = table.join(keys.withColumn("__gone", F.lit(True)), key, "left")
    gone = F.col("__gone").isNotNull()
    filled: Column = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    kept = [F.when(~gone, F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns]
    return marked.select(*kept, (gone & filled).alias(_CHANGED))


def stage_erasure(spark: SparkSession, build_dir: str, cutoff: str, staging: str) -> None:
    """Writes the five tables without the erased values to `staging`; the build stays as it is."""
    built = lambda name: spark.read.parquet(f"{build_dir}/{name}")

    def stored(name: str, df: DataFrame) -> DataFrame:
        write_parquet_table(df, f"{staging}/{name}")
        return spark.read.parquet(f"{staging}/{name}")

    customers, orders = built("dim_customer"), built("fact_orders")
    people = stored("inactive_people", inactive_people(customers, orders, cutoff))
    gone = stored("inactive_customers", inactive_customers(customers, people))
    their_orders = orders.join(gone, CUSTOMER, "left_semi").select(ORDER).distinct()
    counts = []
    for name, key, keys in (
        ("dim_customer", PERSON, people), ("fact_orders", CUSTOMER, gone), ("fact_reviews", ORDER, their_orders)
    ):
        new = stored(name, _erased(built(name), key, keys, ERASED[name]))
        counts.append((name, *new.agg(F.count_if(_CHANGED), F.count("*")).first()))
    for name, keys in (("lookup_customer_ids", gone), ("lookup_customer_unique_ids", people)):
        lookup = built(name)
        left = stored(name, lookup.join(keys.toDF("display_id"), "display_id", "left_anti").select(lookup.columns)).count()
        counts.append((name, lookup.count() - left, left))
    # Written last: without it, a staged erasure is incomplete.
    spark.createDataFrame(counts, COUNTS_DDL).coalesce(1).write.parquet(f"{staging}/counts")


def apply_erasure(spark: SparkSession, build_dir: str, staging: str) -> list[tuple[str, int, int]]:
    """Replaces the tables of the build that change with the staged ones; can be repeated after a stop."""
    counts = [tuple(r) for r in spark.read.parquet(f"{staging}/counts").collect()]
    for name, changed, _ in counts:
        if changed:
            write_parquet_table(spark.read.parquet(f"{staging}/{name}").drop(_CHANGED), f"{build_dir}/{name}")
    return counts


def erase_inactive_people(spark: SparkSession, build_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Erases people whose orders all lie before `cutoff` from the build; one row of counts per table.

    The old files are gone afterwards. If the job stops while it replaces a table,
    `apply_erasure` finishes the work from the job's folder under `erasure` in the working
    folder, which is removed only at the end. Copies elsewhere, such as published tables and raw exports, need their own erasure.
    """
    build_dir, staging = build_dir.rstrip("/"), new_run_dir(spark, "erasure")
    stage_erasure(spark, build_dir, cutoff, staging)
    counts = apply_erasure(spark, build_dir, staging)
    remove_run_dir(spark, staging)
    return spark.createDataFrame(counts, COUNTS_DDL)


# The counts of a first run over a fresh build, in DuckDB SQL over the raw tables, to test the job.
ERASE_INACTIVE_PEOPLE_SQL = CLEAN_TABLES_SQL + f""",
ordered AS (SELECT original_customer_id, bool_and(coalesce(order_purchase_timestamp < '{CUTOFF}', false)) AS old FROM o GROUP BY ALL),
people AS (SELECT original_customer_unique_id AS person FROM c JOIN ordered USING (original_customer_id) GROUP BY ALL HAVING bool_and(old)),
customers AS (SELECT original_customer_id AS customer FROM c GROUP BY ALL
  HAVING bool_and(original_customer_unique_id IN (SELECT person FROM people))),
their_orders AS (SELECT order_id FROM raw_orders WHERE customer_id IN (SELECT customer FROM customers))
SELECT 'dim_customer' AS table_name, count(*) FILTER (original_customer_unique_id IN (SELECT person FROM people)) AS rows_changed,
  count(*) AS row_count FROM c
UNION ALL SELECT 'fact_orders', count(*) FILTER (original_customer_id IN (SELECT customer FROM customers)), count(*) FROM o
UNION ALL SELECT 'fact_reviews', count(*) FILTER (order_id IN (SELECT order_id FROM their_orders)
  AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)), count(*) FROM raw_order_reviews
UNION ALL SELECT 'lookup_customer_ids', (SELECT count(*) FROM customers), count(*) - (SELECT count(*) FROM customers) FROM lk_customer
UNION ALL SELECT 'lookup_customer_unique_ids', (SELECT count(*) FROM people), count(*) - (SELECT count(*) FROM people) FROM lk_person
"""
