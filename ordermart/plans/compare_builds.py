"""What would change in the reports: the stored marts of two builds side by side.

Each build numbers display IDs anew, so rows are matched by original ID, which
the build's own lookups give. Only the marts and two lookups are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.ids import packed_id, unpacked_id

# Mart -> (display ID column, lookup) of the rows that have one.
MARTS = {
    "monthly_kpis": None,
    "top_sellers_monthly": ("seller_display_id", "lookup_seller_ids"),
    "top_products_monthly": ("product_display_id", "lookup_product_ids"),
}
ROW_KEY = ["purchase_year_month", "original_id", "product_category_name_english"]


def _named_rows(spark: SparkSession, built_dir: str, mart: str) -> DataFrame:
    """A mart's rows with the columns of ROW_KEY, the ID packed, instead of display IDs."""
    rows = spark.read.parquet(f"{built_dir.rstrip('/')}/{mart}")
    original_id = F.lit(None).cast("binary")
    if MARTS[mart]:
        column, lookup = MARTS[mart]
        names = spark.read.parquet(f"{built_dir.rstrip('/')}/{lookup}").select("display_id", packed_id(F.col("original_id")).alias("id"))
        rows = rows.join(names, rows[column] == names["display_id"], "left").drop(column, "display_id")
        original_id = F.col("id")
    rows = rows.withColumn("original_id", original_id).drop("id")
    if "product_category_name_english" not in rows.columns:
        rows = rows.withColumn("product_category_name_english", F.lit(None).cast("string"))
    return rows


def compare_builds(spark: SparkSession, earlier_dir: str, later_dir: str) -> DataFrame:
    """A row for each mart row and measure whose stored value differs, with the value of either build.

    A row or value that only one build has is null on the other side; nulls equal
    nulls. Both sides are stacked and grouped, so null keys need no special join.
    A mart row moves as a whole and is split into its measures afterwards.
    """
    parts = []
    for mart in MARTS:
        earlier, later = (_named_rows(spark, folder, mart) for folder in (earlier_dir, later_dir))
        measures = [c for c in earlier.columns if c not in ROW_KEY]
        both = earlier.withColumn("is_later", F.lit(False)).unionByName(later.withColumn("is_later", F.lit(True)))
        sides = {"before": ~F.col("is_later"), "after": F.col("is_later")}
        values = [F.max(F.when(of_side, F.col(m).cast("double"))).alias(f"{side}_{m}") for side, of_side in sides.items() for m in measures]
        pairs = [F.struct(F.lit(m).alias("measure"), *[F.col(f"{side}_{m}").alias(side) for side in sides]) for m in measures]
        changed = both.groupBy(*ROW_KEY).agg(*values).select(*ROW_KEY, F.inline(F.array(*pairs))).where("not (before <=> after)")
        parts.append(changed.withColumn("original_id", unpacked_id(F.col("original_id"))).select(F.lit(mart).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, parts)
