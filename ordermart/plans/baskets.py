"""Products bought in the same order, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.build import Build


def products_bought_together(b: Build) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance they do.

    A basket is the set of products in one order's lines. `lift` compares the
    baskets with both products to what independent buying would give.
    """
    lines = b.items().select("original_order_id", F.col("original_product_id").alias("product"))
    baskets = lines.where(F.col("product").isNotNull() & F.col("original_order_id").isNotNull()).distinct()
    pairs = (
        baskets.withColumnRenamed("product", "product_a")
        .join(baskets.withColumnRenamed("product", "product_b"), "original_order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    all_baskets = baskets.agg(F.count_distinct("original_order_id")).scalar()
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * all_baskets / (F.col("orders_a").cast("double") * F.col("orders_b")))
            .alias("lift"),
        )
    )


# The same in DuckDB SQL over the raw tables, to test the job.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT order_id, product_id FROM raw_order_items),
sold AS (SELECT product_id, count(*) AS n FROM basket GROUP BY ALL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
  any_value(a.n) AS orders_a, any_value(b.n) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM basket x JOIN basket y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN sold a ON a.product_id = x.product_id JOIN sold b ON b.product_id = y.product_id
GROUP BY x.product_id, y.product_id
"""
