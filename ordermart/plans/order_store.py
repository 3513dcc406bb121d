"""Orders with all that belongs to them, stored by order ID.

Tables of one order belong together, so they are stored in the same buckets, by a
hash of the order ID. Spark then joins and groups them by order without moving
a row, and a look-up of one order reads one bucket. Building the order records is
such a job; customer care reads them one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.build import Build
from ordermart.session import shuffle_partitions

ORDER_FACTS = ["fact_orders", "fact_order_items", "fact_payments", "fact_reviews"]


def write_bucketed(df: DataFrame, key: str, table: str, path: str, buckets: int) -> DataFrame:
    """Stores `df` as catalog table `table` at `path`, one sorted file for each bucket of `key`."""
    rows = df.repartition(buckets, key)
    rows.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def store_facts_by_order(spark: SparkSession, built_dir: str, location: str, database: str | None = None, buckets: int | None = None) -> list[str]:
    """Stores the facts of a finished build as tables `<fact>_by_order`, bucketed alike by original_order_id."""
    prefix, buckets = f"{database}." if database else "", buckets or shuffle_partitions(spark)
    names = [f"{prefix}{fact}_by_order" for fact in ORDER_FACTS]
    for fact, name in zip(ORDER_FACTS, names):
        facts = spark.read.parquet(f"{built_dir.rstrip('/')}/{fact}")
        write_bucketed(facts, "original_order_id", name, f"{location.rstrip('/')}/{fact}_by_order", buckets)
    return names


def _listed(rows: DataFrame, key: str, name: str, fields: list[Column], distinct: bool = False) -> DataFrame:
    """`key` and the rows that have it as a sorted list of structs; nulls come first."""
    collect = F.collect_set if distinct else F.collect_list
    return rows.groupBy(key).agg(F.sort_array(collect(F.struct(*fields))).alias(name))


def order_records(b: Build) -> DataFrame:
    """One row per order with its distinct buyers, and its lines, payments and reviews, repeats included.

    A list is empty, never null, when an order has none of its kind. IDs are the exports' own.
    """
    product, seller = F.col("original_product_id").alias("product_id"), F.col("original_seller_id").alias("seller_id")
    buyers = [F.col("original_customer_unique_id").alias("customer_unique_id"), *map(F.col, ("zip_code_prefix", "city", "state"))]
    columns = lambda names: [F.col(c) for c in names.split()]
    by_order = {
        "lines": (b.items(), [F.col("order_item_id"), product, seller, *columns("price freight_value")]),
        "payments": (b.payments(), columns("payment_sequential payment_type payment_installments payment_value")),
        "reviews": (
            b.reviews(),
            [F.col("review_creation_date"), F.col("original_review_id").alias("review_id")]
            + columns("review_score review_comment_title review_comment_message review_answer_timestamp"),
        ),
    }
    out = b.orders().join(_listed(b.customers(), "original_customer_id", "customers", buyers, distinct=True), "original_customer_id", "left")
    for name, (rows, fields) in by_order.items():
        out = out.join(_listed(rows, "original_order_id", name, fields), "original_order_id", "left")
    return out.select(
        F.col("original_order_id").alias("order_id"),
        "order_status",
        *columns("order_purchase_timestamp order_delivered_customer_date order_estimated_delivery_date"),
        *[F.coalesce(F.col(c), F.array().cast(out.schema[c].dataType)).alias(c) for c in ("customers", *by_order)],
    )


def store_order_records(b: Build, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Writes the order records as `table`; `where("order_id = ...")` on it reads a single bucket."""
    return write_bucketed(order_records(b), "order_id", table, path, buckets or shuffle_partitions(b.spark))
