"""Checks that run before anything is published.

Keys and references are checked on original IDs, which the display IDs
rename one to one; only the offending values are then given display IDs.
This keeps the large lookups away from the large facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import is_bad_number, is_bad_timestamp
from ordermart.operators.checks import bad_text_values, duplicate_or_null_keys, key_text, orphan_keys
from ordermart.plans import marts, star
from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL
from ordermart.schemas import RAW_NUMBER_COLUMNS, RAW_TIMESTAMP_COLUMNS

PK_COLUMNS = ["table_name", "key_column", "key_value", "row_count"]
FK_COLUMNS = ["child_table", "child_column", "key_value", "row_count"]


def _pk_by_original(b: Build, df: DataFrame, original: str, lookup: str, table: str, key: str) -> DataFrame:
    bad = duplicate_or_null_keys(df.select(original), original)
    named = b.with_display_id(bad, original, lookup, "__display")
    return named.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        key_text(F.col("__display")).alias("key_value"),
        "row_count",
    )


def _pk_direct(df: DataFrame, table: str, key: str) -> DataFrame:
    bad = duplicate_or_null_keys(df.select(key), key)
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        key_text(F.col(key)).alias("key_value"),
        "row_count",
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_keys(b: Build) -> DataFrame:
    """Key values of the built tables that are null or held by more than one row."""
    b.prepare_lookups(["lookup_customer_ids", "lookup_product_ids", "lookup_seller_ids", "lookup_order_ids"])
    # (cleaned rows, original ID, lookup, table, key) for keys that rename original IDs.
    renamed = [
        (b.customers(), "original_customer_id", "lookup_customer_ids", "dim_customer", "customer_display_id"),
        (b.products(), "original_product_id", "lookup_product_ids", "dim_product", "product_display_id"),
        (b.sellers(), "original_seller_id", "lookup_seller_ids", "dim_seller", "seller_display_id"),
        (b.orders(), "original_order_id", "lookup_order_ids", "fact_orders", "order_display_id"),
    ]
    parts = [_pk_by_original(b, *args) for args in renamed]
    parts += [
        _pk_direct(star.dim_date(b), "dim_date", "date"),
        # Row numbers do not depend on display IDs, so the cleaned rows suffice.
        _pk_direct(star.numbered_reviews(b), "fact_reviews", "review_row_id"),
        _pk_direct(marts.monthly_kpis(b), "monthly_kpis", "purchase_year_month"),
    ]
    return _union(parts)


def _fk(b: Build, child: DataFrame, key: str, parent: DataFrame, lookup: str, table: str, column: str) -> DataFrame:
    orphans = orphan_keys(child.select(key), key, parent, key)
    # A value outside the lookup has a null display ID, and a null reference passes.
    named = b.with_display_id(orphans, key, lookup, "__display", how="inner")
    return named.select(
        F.lit(table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.col("__display").alias("key_value"),
        "row_count",
    )


def check_foreign_keys(b: Build) -> DataFrame:
    """Non-null references in the built facts that match no parent row."""
    b.prepare_lookups(["lookup_customer_ids", "lookup_order_ids", "lookup_product_ids", "lookup_seller_ids"])
    orders, items = b.orders(), b.items()
    # (child rows, original ID, parent rows, lookup, child table, child column).
    references = [
        (orders, "original_customer_id", b.customers(), "lookup_customer_ids", "fact_orders", "customer_display_id"),
        (items, "original_order_id", orders, "lookup_order_ids", "fact_order_items", "order_display_id"),
        (items, "original_product_id", b.products(), "lookup_product_ids", "fact_order_items", "product_display_id"),
        (items, "original_seller_id", b.sellers(), "lookup_seller_ids", "fact_order_items", "seller_display_id"),
        (b.payments(), "original_order_id", orders, "lookup_order_ids", "fact_payments", "order_display_id"),
        (b.reviews(), "original_order_id", orders, "lookup_order_ids", "fact_reviews", "order_display_id"),
    ]
    return _union([_fk(b, *args) for args in references])


def check_column_types(b: Build) -> DataFrame:
    """Raw text that typed columns would turn into null: not a number or not a timestamp."""
    parts = []
    for table in b.raw:
        checks = [(c, is_bad_number(c)) for c in RAW_NUMBER_COLUMNS.get(table, [])]
        checks += [(c, is_bad_timestamp(c)) for c in RAW_TIMESTAMP_COLUMNS.get(table, [])]
        if checks:
            parts.append(bad_text_values(b.raw[table], table, checks))
    return _union(parts).groupBy("table_name", "column_name", "bad_value").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same checks, used to test the jobs above.

CHECK_PRIMARY_KEYS_SQL = CLEAN_TABLES_SQL + """,
stamps AS (
  SELECT order_purchase_timestamp AS t FROM o UNION ALL SELECT order_approved_at FROM o
  UNION ALL SELECT order_delivered_carrier_date FROM o UNION ALL SELECT order_delivered_customer_date FROM o
  UNION ALL SELECT order_estimated_delivery_date FROM o UNION ALL SELECT shipping_limit_date FROM i
  UNION ALL SELECT review_creation_date FROM r UNION ALL SELECT review_answer_timestamp FROM r),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(t AS DATE)), max(CAST(t AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
  FROM stamps HAVING min(t) IS NOT NULL),
months AS (SELECT DISTINCT purchase_year_month FROM base WHERE purchase_year_month IS NOT NULL),
keys AS (
  SELECT 'dim_customer' AS table_name, 'customer_display_id' AS key_column, customer_display_id AS key_value FROM dc
  UNION ALL SELECT 'dim_product', 'product_display_id', product_display_id FROM dp
  UNION ALL SELECT 'dim_seller', 'seller_display_id', seller_display_id FROM ds
  UNION ALL SELECT 'dim_date', 'date', CAST(date AS VARCHAR) FROM days
  UNION ALL SELECT 'fact_orders', 'order_display_id', order_display_id FROM fo
  UNION ALL SELECT 'fact_reviews', 'review_row_id', CAST(row_number() OVER () AS VARCHAR) FROM fr
  UNION ALL SELECT 'monthly_kpis', 'purchase_year_month', purchase_year_month FROM months)
SELECT table_name, key_column, key_value, CAST(count(*) AS BIGINT) AS row_count
FROM keys GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = CLEAN_TABLES_SQL + """,
orph AS (
  SELECT 'fact_orders' AS child_table, 'customer_display_id' AS child_column, customer_display_id AS key_value
  FROM fo WHERE customer_display_id IS NOT NULL
    AND customer_display_id NOT IN (SELECT customer_display_id FROM dc WHERE customer_display_id IS NOT NULL)
  UNION ALL SELECT 'fact_order_items', 'order_display_id', order_display_id FROM fi
  WHERE order_display_id IS NOT NULL AND order_display_id NOT IN (SELECT order_display_id FROM fo)
  UNION ALL SELECT 'fact_order_items', 'product_display_id', product_display_id FROM fi
  WHERE product_display_id IS NOT NULL AND product_display_id NOT IN (SELECT product_display_id FROM dp)
  UNION ALL SELECT 'fact_order_items', 'seller_display_id', seller_display_id FROM fi
  WHERE seller_display_id IS NOT NULL AND seller_display_id NOT IN (SELECT seller_display_id FROM ds)
  UNION ALL SELECT 'fact_payments', 'order_display_id', order_display_id FROM fp
  WHERE order_display_id IS NOT NULL AND order_display_id NOT IN (SELECT order_display_id FROM fo)
  UNION ALL SELECT 'fact_reviews', 'order_display_id', order_display_id FROM fr
  WHERE order_display_id IS NOT NULL AND order_display_id NOT IN (SELECT order_display_id FROM fo))
SELECT child_table, child_column, key_value, CAST(count(*) AS BIGINT) AS row_count FROM orph GROUP BY ALL
"""


def _column_types_sql() -> str:
    from ordermart.plans.clean import sql_number, sql_timestamp

    parts = []
    for table, cols in RAW_NUMBER_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS bad_value FROM {table} "
                f"WHERE {c} IS NOT NULL AND {sql_number(c)} IS NULL"
            )
    for table, cols in RAW_TIMESTAMP_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}', '{c}', {c} FROM {table} WHERE {c} IS NOT NULL AND {sql_timestamp(c)} IS NULL"
            )
    body = "\nUNION ALL ".join(parts)
    return (
        "SELECT table_name, column_name, bad_value, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM ({body}) GROUP BY ALL"
    )


CHECK_COLUMN_TYPES_SQL = _column_types_sql()
