"""Monthly marts kept up to date by rewriting only the months that a delivery touches.

With the marts lies a fingerprint of each purchase month: row counts and sums of
row hashes over its orders, their lines, payments and customer records. A new
delivery is only hashed at first; marts are computed for the months whose
fingerprint differs, and the files of all others stay as they are. Rows are keyed
by original IDs, as display IDs may be numbered anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ids import packed_id, unpacked_id
from ordermart.plans import marts
from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_ORDER_COLUMNS
from ordermart.schemas import TABLE_DDL
from ordermart.sources.snapshots import Snapshots, new_version
from ordermart.sources.tables import COMPRESSION

MARTS = {
    "monthly_kpis": (marts.monthly_kpis, TABLE_DDL["monthly_kpis"]),
    "top_sellers_monthly": (
        marts.sellers_by_month,
        TABLE_DDL["top_sellers_monthly"].replace("seller_display_id", "original_seller_id"),
    ),
    "top_products_monthly": (
        marts.products_by_month,
        TABLE_DDL["top_products_monthly"].replace("product_display_id", "original_product_id"),
    ),
}
FINGERPRINTS = "fingerprints"
FINGERPRINT_DDL = "purchase_year_month string, part string, n long, hashes decimal(38,0)"


def month_fingerprints(b: Build) -> DataFrame:
    """Per purchase month and part (orders, lines, payments, customers): row count and sum of row hashes.

    Sums don't depend on the order of rows, and repeated rows count each time.
    A line's hash covers its product's categories, which the product mart shows.
    Rows are hashed where they are read; only hashes and packed IDs are shuffled.
    """

    def hashed(rows: DataFrame, *keys: str) -> DataFrame:
        # The place of each value is hashed too, as nulls leave a hash as it was.
        row_hash = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in sorted(rows.columns)])
        return rows.select(*[packed_id(F.col(k)).alias(k) for k in keys], row_hash.alias("hash"))

    orders = b.orders().where("purchase_year_month is not null")
    months = orders.select(*[packed_id(F.col(c)).alias(c) for c in ("original_order_id", "original_customer_id")], "purchase_year_month")
    categories = marts.product_categories(b).groupBy(packed_id(F.col("original_product_id")).alias("original_product_id")).agg(
        F.xxhash64(F.sort_array(F.collect_list("product_category_name_english"))).alias("categories")
    )
    lines = hashed(b.items(), "original_order_id", "original_product_id").join(categories, "original_product_id", "left")
    lines = lines.select("original_order_id", F.xxhash64("hash", F.coalesce("categories", F.lit(0))).alias("hash"))
    parts = {
        "orders": orders.select("purchase_year_month", F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in CLEAN_ORDER_COLUMNS]).alias("hash")),
        "lines": lines.join(months, "original_order_id"),
        "payments": hashed(b.payments(), "original_order_id").join(months, "original_order_id"),
        "customers": hashed(b.customers(), "original_customer_id").join(months, "original_customer_id"),
    }
    out = None
    for name, rows in parts.items():
        total = F.sum(F.col("hash").cast("decimal(20,0)")).cast("decimal(38,0)")
        found = rows.groupBy("purchase_year_month").agg(F.count("*").alias("n"), total.alias("hashes"))
        found = found.select("purchase_year_month", F.lit(name).alias("part"), "n", "hashes")
        out = found if out is None else out.unionByName(found)
    return out


def refresh_months(b: Build, location: str) -> DataFrame:
    """Makes the marts stored at `location` equal to those of the delivery in `b`.

    All three marts change together, when every touched month is written. Returns
    one row per month: purchase_year_month, rewritten, revenue, orders and
    delivered_orders from the stored KPIs, and the rows of the other marts.
    """
    stored, version = Snapshots(b.spark, location), new_version()
    before = stored.read(FINGERPRINTS, FINGERPRINT_DDL)
    folder = stored.write(month_fingerprints(b), f"{FINGERPRINTS}/{version}")
    now = b.spark.read.schema(FINGERPRINT_DDL).parquet(f"{stored.location}/{folder}")
    differ = now.exceptAll(before).unionByName(before.exceptAll(now)).select("purchase_year_month").distinct()
    touched = sorted(r[0] for r in differ.collect())  # a calendar has few months
    if touched:
        part, folders = b.for_months(touched), {FINGERPRINTS: [folder]}
        for name, (make, _) in MARTS.items():
            path = f"{name}/{version}"
            rows = make(part).withColumn("month", F.col("purchase_year_month")).repartition("month")
            rows = rows.withColumns({c: unpacked_id(F.col(c)) for c in rows.columns if c.startswith("original_")})
            rows.write.partitionBy("month").parquet(f"{stored.location}/{path}", compression=COMPRESSION)
            written = b.spark.read.schema("month string").parquet(f"{stored.location}/{path}").distinct().collect()
            kept = [f for f in stored.folders().get(name, []) if f.rpartition("=")[2] not in touched]
            folders[name] = kept + [f"{path}/month={r[0]}" for r in written]
        stored.commit(folders, version)
    return _month_summary(stored, touched)


def stored_mart(stored: Snapshots, name: str) -> DataFrame:
    return stored.read(name, MARTS[name][1])


def _month_summary(stored: Snapshots, touched: list[str]) -> DataFrame:
    month = "purchase_year_month"
    out = stored_mart(stored, "monthly_kpis").select(
        month, F.col(month).isin(touched).alias("rewritten"), "revenue", "orders", "delivered_orders"
    )
    for name, column in (("top_sellers_monthly", "seller_rows"), ("top_products_monthly", "product_rows")):
        rows = stored_mart(stored, name).groupBy(month).agg(F.count("*").alias(column))
        out = out.join(rows, month, "left").withColumn(column, F.coalesce(column, F.lit(0)))
    return out
