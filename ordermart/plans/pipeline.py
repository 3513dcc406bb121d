"""The nightly build and its publishing steps.

`build_processed_tables` writes the eighteen processed tables (six lookups,
five dimensions, four facts, three marts) from one `Build`, so every lookup
is numbered once for the whole run. `export_processed_csv` writes the same
tables as CSV folders for hand-off, and `publish_month_layout` writes the order,
line and payment facts split by purchase month. Publishing a finished build is
in `ordermart.plans.publish`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import marts, star
from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL, sql_whole_number
from ordermart.schemas import LOOKUP_TABLES, TABLE_DDL
from ordermart.sources.csv_files import write_csv_table
from ordermart.sources.tables import row_count, write_parquet_table


def processed_table_plans(b: Build, with_review_row_id: bool = False) -> list[tuple[str, object]]:
    """The eighteen processed tables in build order, each as a function making its plan.

    Plans are made only when their turn comes, so marts made after the facts
    were written can read the written facts (`Build.reuse_written`). The
    review fact comes without review_row_id unless asked for; publishing
    assigns it.
    """
    plans = [(name, (lambda n=name: b.lookup(n))) for name in LOOKUP_TABLES]
    plans += [
        ("dim_customer", lambda: star.dim_customer(b)),
        ("dim_product", lambda: star.dim_product(b)),
        ("dim_seller", lambda: star.dim_seller(b)),
        ("dim_geolocation", lambda: star.dim_geolocation(b)),
        ("dim_date", lambda: star.dim_date(b)),
        ("fact_orders", lambda: star.fact_orders(b)),
        ("fact_order_items", lambda: star.fact_order_items(b)),
        ("fact_payments", lambda: star.fact_payments(b)),
        ("fact_reviews", lambda: star.fact_reviews(b) if with_review_row_id else star.fact_reviews_unnumbered(b)),
        ("monthly_kpis", lambda: marts.monthly_kpis(b)),
        ("top_sellers_monthly", lambda: marts.sorted_mart(marts.top_sellers_monthly(b), "seller_display_id")),
        ("top_products_monthly", lambda: marts.sorted_mart(marts.top_products_monthly(b), "product_display_id")),
    ]
    return plans


def processed_tables(b: Build, with_review_row_id: bool = False) -> list[tuple[str, DataFrame]]:
    """The eighteen processed tables as lazy plans over the raw exports, lookups first."""
    b.prepare_lookups()
    return [(name, make()) for name, make in processed_table_plans(b, with_review_row_id)]


def table_row_counts(b: Build) -> DataFrame:
    """table_name, row_count of each of the eighteen processed tables, without writing them.

    One global count per table (partial counts per task, one row each to the
    final count), stacked into one result.
    """
    out = None
    for name, df in processed_tables(b):
        counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Tables whose plans read tables written before them; they are written last.
_MARTS = ("monthly_kpis", "top_sellers_monthly", "top_products_monthly")
# Concurrent writes per phase: Spark runs the jobs side by side on the cluster.
WRITE_THREADS = 4


def _write_in_phases(b: Build, plans: list, write) -> dict:
    """Writes tables phase by phase: lookups, then dimensions and facts, then marts.

    Within a phase the writes are submitted concurrently as separate Spark
    jobs; marts are planned only after the facts they read are written. Plans
    are made on the calling thread, writes run on the pool. `write(name, df)`
    writes one table and returns its row count.
    """
    phases = [
        [(n, m) for n, m in plans if n.startswith("lookup_")],
        [(n, m) for n, m in plans if not n.startswith("lookup_") and n not in _MARTS],
        [(n, m) for n, m in plans if n in _MARTS],
    ]
    counts: dict = {}
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        for phase in phases:
            made = [(name, make()) for name, make in phase]
            futures = {name: pool.submit(write, name, df) for name, df in made}
            for name, future in futures.items():
                counts[name] = future.result()
    return {name: counts[name] for name, _ in plans}


def build_processed_tables(b: Build, out_dir: str) -> DataFrame:
    """Writes the eighteen processed tables as Parquet folders under out_dir.

    Fails before writing anything when a raw export is missing. Each table
    replaces its earlier folder, so a rerun, also after a stop midway, leaves
    exactly the rerun's tables. Returns table_name, row_count.
    """
    b.raw.require_all()
    b.prepare_lookups()
    out_dir = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> int:
        path = f"{out_dir}/{name}"
        write_parquet_table(df, path)
        b.reuse_written(name, b.spark.read.parquet(path))
        return row_count(b.spark, path)

    counts = _write_in_phases(b, processed_table_plans(b), write)
    return _counts_frame(b.spark, list(counts.items()))


def export_processed_csv(b: Build, out_dir: str) -> DataFrame:
    """Writes the eighteen processed tables as CSV folders with a header line."""
    b.raw.require_all()
    b.prepare_lookups()
    out_dir = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> int:
        path = f"{out_dir}/{name}"
        write_csv_table(df, path)
        written = _written_csv(b.spark, path, name)
        b.reuse_written(name, written)
        return written.count()

    counts = _write_in_phases(b, processed_table_plans(b), write)
    return _counts_frame(b.spark, list(counts.items()))


def _written_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    from ordermart.sources.csv_files import read_csv_table
    from ordermart.schemas import LOOKUP_DDL

    ddl = LOOKUP_DDL if name.startswith("lookup_") else TABLE_DDL[name]
    if name == "fact_reviews":
        ddl = ddl.replace("review_row_id bigint, ", "")
    return read_csv_table(spark, path, ddl)


def month_layout_tables(b: Build) -> list[tuple[str, DataFrame]]:
    """fact_orders, fact_order_items and fact_payments with their order's month and day.

    Lines and payments take purchase_year_month and purchase_date from the
    fact_orders row of their order; orphans keep a null month.
    """
    b.prepare_lookups(["lookup_order_ids", "lookup_customer_ids", "lookup_product_ids", "lookup_seller_ids"])
    orders = star.fact_orders(b)
    when = orders.select(
        F.col("order_display_id").alias("__order"), "purchase_year_month", "purchase_date"
    )
    lines = star.fact_order_items(b)
    payments = star.fact_payments(b)
    return [
        ("fact_orders", orders),
        ("fact_order_items", lines.join(when, lines["order_display_id"] == when["__order"], "left").drop("__order")),
        ("fact_payments", payments.join(when, payments["order_display_id"] == when["__order"], "left").drop("__order")),
    ]


def publish_month_layout(b: Build, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Writes three facts split into month folders and sorted by purchase day.

    Rows are range-partitioned on (month, day, order) so that one busy month,
    even one busy day, is spread over many tasks that each write one sorted,
    non-overlapping run of it; Parquet min/max statistics on purchase_date
    then let day filters skip whole files. Rows with a null month are kept
    under the null partition. Returns table_name, purchase_year_month,
    row_count, read back from what was written.
    """
    from ordermart.session import shuffle_partitions

    n = partitions or shuffle_partitions(b.spark)
    out_dir = out_dir.rstrip("/")
    results = None
    for name, df in month_layout_tables(b):
        keys = ["purchase_year_month", "purchase_date", "order_display_id"]
        laid = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        if name != "fact_orders":
            laid = laid.drop("purchase_date")
        path = f"{out_dir}/{name}"
        laid.write.mode("overwrite").partitionBy("purchase_year_month").parquet(path)
        counts = (
            b.spark.read.parquet(path)
            .groupBy("purchase_year_month")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "purchase_year_month", "row_count")
        )
        results = counts if results is None else results.unionByName(counts)
    return results


# ---------------------------------------------------------------------------
# DuckDB statements of the row counts the build, the CSV export and the month
# layout report, used to test the jobs above.

TABLE_ROW_COUNTS_SQL = CLEAN_TABLES_SQL + """,
stamps AS (
  SELECT order_purchase_timestamp AS t FROM o UNION ALL SELECT order_approved_at FROM o
  UNION ALL SELECT order_delivered_carrier_date FROM o UNION ALL SELECT order_delivered_customer_date FROM o
  UNION ALL SELECT order_estimated_delivery_date FROM o UNION ALL SELECT shipping_limit_date FROM i
  UNION ALL SELECT review_creation_date FROM r UNION ALL SELECT review_answer_timestamp FROM r),
geo AS (
  SELECT DISTINCT """ + sql_whole_number("geolocation_zip_code_prefix") + """ AS zip,
    geolocation_city AS city, geolocation_state AS state
  FROM raw_geolocation),
dd AS (SELECT CAST(max(CAST(t AS DATE)) - min(CAST(t AS DATE)) + 1 AS BIGINT) AS n FROM stamps)
SELECT 'lookup_order_ids' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM lk_order
UNION ALL SELECT 'lookup_customer_ids', count(*) FROM lk_customer
UNION ALL SELECT 'lookup_customer_unique_ids', count(*) FROM lk_person
UNION ALL SELECT 'lookup_product_ids', count(*) FROM lk_product
UNION ALL SELECT 'lookup_seller_ids', count(*) FROM lk_seller
UNION ALL SELECT 'lookup_review_ids', count(*) FROM lk_review
UNION ALL SELECT 'dim_customer', count(*) FROM raw_customers
UNION ALL SELECT 'dim_product', count(*) FROM raw_products
UNION ALL SELECT 'dim_seller', count(*) FROM raw_sellers
UNION ALL SELECT 'dim_geolocation', count(*) FROM geo WHERE zip IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
UNION ALL SELECT 'dim_date', coalesce((SELECT n FROM dd), 0)
UNION ALL SELECT 'fact_orders', count(*) FROM raw_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'fact_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'fact_reviews', count(*) FROM raw_order_reviews
UNION ALL SELECT 'monthly_kpis', count(DISTINCT purchase_year_month) FROM o
UNION ALL SELECT 'top_sellers_monthly', count(*) FROM (
  SELECT DISTINCT purchase_year_month, original_seller_id FROM line_month)
UNION ALL SELECT 'top_products_monthly', count(*) FROM (
  SELECT DISTINCT lm.purchase_year_month, lm.original_product_id, pr.product_category_name_english
  FROM line_month lm JOIN pr ON lm.original_product_id = pr.original_product_id)
"""

PUBLISH_MONTH_LAYOUT_SQL = CLEAN_TABLES_SQL + """
SELECT 'fact_orders' AS table_name, purchase_year_month, CAST(count(*) AS BIGINT) AS row_count FROM o GROUP BY ALL
UNION ALL SELECT 'fact_order_items', o.purchase_year_month, count(*)
  FROM i LEFT JOIN o ON i.original_order_id = o.original_order_id GROUP BY ALL
UNION ALL SELECT 'fact_payments', o.purchase_year_month, count(*)
  FROM p LEFT JOIN o ON p.original_order_id = o.original_order_id GROUP BY ALL
"""
