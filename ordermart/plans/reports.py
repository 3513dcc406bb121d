"""The monthly management report: KPI trend, top sellers, top products.

Each report takes the month (text 'YYYY-MM') and size as parameters; when no
month is given, the latest month present in the KPIs is used, computed
lazily as a one-row DataFrame rather than collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.topk import top_k, top_k_per_group
from ordermart.plans import marts
from ordermart.plans.build import Build
from ordermart.plans.marts import MONTHLY_KPIS_SQL, TOP_PRODUCTS_MONTHLY_SQL, TOP_SELLERS_MONTHLY_SQL



def seller_order() -> list:
    """Report order of sellers: revenue descending, ties by display ID."""
    return [F.desc("revenue"), F.asc("seller_display_id")]


def product_order() -> list:
    """Report order of products: revenue descending, ties by display ID, then category."""
    return [F.desc("revenue"), F.asc("product_display_id"), F.asc("product_category_name_english")]


def latest_period(kpis: DataFrame) -> DataFrame:
    """One row with the greatest purchase month (as text); none when there are no KPIs."""
    return kpis.agg(F.max("purchase_year_month").alias("purchase_year_month")).where(
        F.col("purchase_year_month").isNotNull()
    )


def report_latest_period(b: Build) -> DataFrame:
    return latest_period(marts.monthly_kpis(b))


def _in_month(df: DataFrame, month: str | None, kpis: DataFrame) -> DataFrame:
    if month is not None:
        return df.where(F.col("purchase_year_month") == F.lit(month))
    # The latest period is a single row: a broadcast semi join keeps its month.
    return df.join(F.broadcast(latest_period(kpis)), "purchase_year_month", "left_semi")


def kpi_trend(kpis: DataFrame, end_month: str | None = None, n: int = 6) -> DataFrame:
    """The n latest KPI months at or before end_month, oldest first."""
    rows = kpis if end_month is None else kpis.where(F.col("purchase_year_month") <= F.lit(end_month))
    last = rows.orderBy(F.desc("purchase_year_month")).limit(n)
    return last.select(
        "purchase_year_month", "revenue", "orders", "unique_customers", "late_delivery_pct", "avg_delivery_days"
    ).orderBy("purchase_year_month")


def report_kpi_trend(b: Build, end_month: str | None = None, n: int = 6) -> DataFrame:
    return kpi_trend(marts.monthly_kpis(b), end_month, n)


def top_sellers(sellers_mart: DataFrame, kpis: DataFrame, month: str | None = None, k: int = 10) -> DataFrame:
    rows = _in_month(sellers_mart, month, kpis)
    return top_k(rows, seller_order(), k).select(
        "rank", "purchase_year_month", "seller_display_id", "revenue", "orders", "units_sold"
    )


def report_top_sellers(b: Build, month: str | None = None, k: int = 10) -> DataFrame:
    return top_sellers(marts.top_sellers_monthly(b), marts.monthly_kpis(b), month, k)


def top_products(products_mart: DataFrame, kpis: DataFrame, month: str | None = None, k: int = 10) -> DataFrame:
    rows = _in_month(products_mart, month, kpis)
    return top_k(rows, product_order(), k).select(
        "rank",
        "purchase_year_month",
        "product_display_id",
        "product_category_name_english",
        "revenue",
        "orders",
        "units_sold",
    )


def report_top_products(b: Build, month: str | None = None, k: int = 10) -> DataFrame:
    return top_products(marts.top_products_monthly(b), marts.monthly_kpis(b), month, k)


def top_sellers_every_month(b: Build, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(marts.top_sellers_monthly(b), ["purchase_year_month"], seller_order(), k)
    return ranked.select("purchase_year_month", "rank", "seller_display_id", "revenue", "orders", "units_sold")


def top_products_every_month(b: Build, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(marts.top_products_monthly(b), ["purchase_year_month"], product_order(), k)
    return ranked.select(
        "purchase_year_month",
        "rank",
        "product_display_id",
        "product_category_name_english",
        "revenue",
        "orders",
        "units_sold",
    )


def stored_reports(spark: SparkSession, built_dir: str, month: str | None = None) -> dict[str, DataFrame]:
    """KPI trend, top sellers and top products from the marts that a finished build wrote to `built_dir`."""
    kpis, sellers, products = (
        spark.read.parquet(f"{built_dir.rstrip('/')}/{name}")
        for name in ("monthly_kpis", "top_sellers_monthly", "top_products_monthly")
    )
    return {
        "kpi_trend": kpi_trend(kpis, month),
        "top_sellers": top_sellers(sellers, kpis, month),
        "top_products": top_products(products, kpis, month),
    }


def report_management_pack(b: Build, month: str | None = None) -> DataFrame:
    """Long-format data behind the report's five charts: (section, rank, label, value).

    Three trend sections come from the KPI trend ending at the month (rank 1
    is the oldest month), then the top ten sellers and products of the month.
    """
    b.prepare_lookups(["lookup_seller_ids", "lookup_product_ids"])
    kpis = marts.monthly_kpis(b)
    # Without a month the report ends at the latest month, so every KPI month qualifies.
    trend_rows = kpis if month is None else kpis.where(F.col("purchase_year_month") <= F.lit(month))
    last = trend_rows.orderBy(F.desc("purchase_year_month")).limit(6)
    # At most six rows remain, so an unpartitioned window is bounded here.
    trend = last.withColumn("rank", F.row_number().over(Window.orderBy("purchase_year_month")).cast("int"))
    measures = {"revenue_trend": "revenue", "orders_trend": "orders", "late_pct_trend": "late_delivery_pct"}
    points = [F.struct(F.lit(name).alias("section"), F.col(m).cast("double").alias("value")) for name, m in measures.items()]
    # One row per measure, so that the KPIs are computed once for all three.
    trend = trend.select("rank", "purchase_year_month", F.explode(F.array(*points)).alias("point"))
    sections = [trend.select("point.section", "rank", F.col("purchase_year_month").alias("label"), "point.value")]
    sellers = top_sellers(marts.top_sellers_monthly(b), kpis, month, 10)
    sections.append(
        sellers.select(
            F.lit("top_sellers").alias("section"),
            "rank",
            F.col("seller_display_id").alias("label"),
            F.col("revenue").alias("value"),
        )
    )
    products = top_products(marts.top_products_monthly(b), kpis, month, 10)
    sections.append(
        products.select(
            F.lit("top_products").alias("section"),
            "rank",
            F.col("product_display_id").alias("label"),
            F.col("revenue").alias("value"),
        )
    )
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------------------
# DuckDB statements of the reports with their default month (the latest one).


def _over(mart_sql: str, body: str) -> str:
    return f"WITH m AS ({mart_sql}), k AS ({MONTHLY_KPIS_SQL}) {body}"


REPORT_LATEST_PERIOD_SQL = _over(
    MONTHLY_KPIS_SQL, "SELECT max(purchase_year_month) AS purchase_year_month FROM k HAVING count(*) > 0"
)

REPORT_KPI_TREND_SQL = _over(
    MONTHLY_KPIS_SQL,
    """SELECT purchase_year_month, revenue, orders, unique_customers, late_delivery_pct, avg_delivery_days
    FROM (SELECT * FROM k ORDER BY purchase_year_month DESC LIMIT 6) ORDER BY purchase_year_month""",
)

REPORT_TOP_SELLERS_SQL = _over(
    TOP_SELLERS_MONTHLY_SQL,
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_display_id) AS INTEGER) AS rank,
      purchase_year_month, seller_display_id, revenue, orders, units_sold
    FROM m WHERE purchase_year_month = (SELECT max(purchase_year_month) FROM k)
    QUALIFY rank <= 10""",
)

REPORT_TOP_PRODUCTS_SQL = _over(
    TOP_PRODUCTS_MONTHLY_SQL,
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_display_id, product_category_name_english)
        AS INTEGER) AS rank,
      purchase_year_month, product_display_id, product_category_name_english, revenue, orders, units_sold
    FROM m WHERE purchase_year_month = (SELECT max(purchase_year_month) FROM k)
    QUALIFY rank <= 10""",
)

TOP_SELLERS_EVERY_MONTH_SQL = _over(
    TOP_SELLERS_MONTHLY_SQL,
    """SELECT purchase_year_month,
      CAST(row_number() OVER (PARTITION BY purchase_year_month ORDER BY revenue DESC, seller_display_id)
        AS INTEGER) AS rank,
      seller_display_id, revenue, orders, units_sold
    FROM m QUALIFY rank <= 10""",
)

TOP_PRODUCTS_EVERY_MONTH_SQL = _over(
    TOP_PRODUCTS_MONTHLY_SQL,
    """SELECT purchase_year_month,
      CAST(row_number() OVER (PARTITION BY purchase_year_month
        ORDER BY revenue DESC, product_display_id, product_category_name_english) AS INTEGER) AS rank,
      product_display_id, product_category_name_english, revenue, orders, units_sold
    FROM m QUALIFY rank <= 10""",
)

REPORT_MANAGEMENT_PACK_SQL = f"""
WITH t AS ({REPORT_KPI_TREND_SQL}),
tr AS (SELECT *, CAST(row_number() OVER (ORDER BY purchase_year_month) AS INTEGER) AS rank FROM t),
ts AS ({REPORT_TOP_SELLERS_SQL}),
tp AS ({REPORT_TOP_PRODUCTS_SQL})
SELECT 'revenue_trend' AS section, rank, purchase_year_month AS label, CAST(revenue AS DOUBLE) AS value FROM tr
UNION ALL SELECT 'orders_trend', rank, purchase_year_month, CAST(orders AS DOUBLE) FROM tr
UNION ALL SELECT 'late_pct_trend', rank, purchase_year_month, CAST(late_delivery_pct AS DOUBLE) FROM tr
UNION ALL SELECT 'top_sellers', rank, seller_display_id, revenue FROM ts
UNION ALL SELECT 'top_products', rank, product_display_id, revenue FROM tp
"""
