"""Large tables are shuffled as seldom and as narrow as the work allows."""

import re

import pytest
from pyspark.sql import functions as F
from ordermart.functions.ids import packed_id, unpacked_id
from ordermart.operators.repeats import without_repeated_rows
from ordermart.plans import keys, marts, pipeline, publish, star
from ordermart.plans.compare_builds import compare_builds
from ordermart.plans.month_refresh import month_fingerprints
from ordermart.sources.tables import write_parquet_table
from tests.rows import build_from, customer, line, order, payment, product, seller

ROWS = {
    "raw_customers": [customer("c1", "u1")],
    "raw_orders": [order("o1", "c1")],
    "raw_order_items": [line("o1"), line("o9")],
    "raw_order_payments": [payment("o1", "12.50")],
    "raw_order_reviews": [{"review_id": "r1", "order_id": "o1", "review_score": "5"}],
    "raw_products": [product("p1")],
    "raw_sellers": [seller("s1")],
    "raw_category_translation": [("cama", "bed")],
}


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    """Tables here are small; this plans their joins as for large ones."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled(df) -> str:
    """The columns that the plan's shuffles move."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return " ".join(re.findall(r"^\(\d+\) Exchange *\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE))


def test_packed_ids_are_shorter_and_come_back(spark):
    ids = ["0123456789abcdef0123456789abcdef", "0123456789ABCDEF", "abc", "", "ü 1", "00", "ab\n", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id(F.col("id")))
    found = df.withColumn("back", unpacked_id(df["packed"])).collect()
    assert [r["back"] for r in found] == ids
    assert len(found[0]["packed"]) == 17 and len({bytes(r["packed"]) for r in found[:-1]}) == len(ids) - 1


def test_putting_few_rows_aside_does_not_shuffle_the_table(spark):
    lines = spark.createDataFrame([("o1", 1.0), ("o2", 2.0), ("o2", 3.0), (None, 4.0)], "k string, price double")
    kept, aside = publish.with_parents(lines, {"k": spark.createDataFrame([("o1",)], "k string")})
    assert "price" not in shuffled(kept) and "price" not in shuffled(aside)
    assert sorted(r["price"] for r in kept.collect()) == [1.0, 4.0] and aside.count() == 2


@pytest.mark.parametrize("write", [pipeline.build_processed_tables, pipeline.export_processed_csv])
def test_marts_of_a_build_are_joined_by_display_ids(spark, tmp_path, write):
    b = build_from(spark, ROWS)
    write(b, str(tmp_path / "built"))
    for mart in (marts.monthly_kpis(b), marts.top_sellers_monthly(b), marts.top_products_monthly(b)):
        read = " ".join(re.findall("ReadSchema: (.*)", mart._jdf.queryExecution().executedPlan().toString()))
        assert "display_id" in read and "original_" not in read
    assert [r["seller_display_id"] for r in marts.top_sellers_monthly(b).collect()] == ["SELL-000001"]


def test_months_are_compared_by_hashes_alone(spark):
    moved = shuffled(month_fingerprints(build_from(spark, ROWS)))
    assert "hash" in moved and not re.search("price|payment_value|city", moved)


@pytest.mark.parametrize("limit", ["250000", "0"])
def test_repeated_rows_are_found_by_their_hashes(spark, limit):
    rows = [("a", None), (None, "a"), ("a", None), ("a", "b"), (None, None), (None, None), ("c", "d")]
    df = spark.createDataFrame(rows, "x string, y string")
    spark.conf.set("ordermart.broadcast.maxRows", limit)
    try:
        once = without_repeated_rows(df)
    finally:
        spark.conf.unset("ordermart.broadcast.maxRows")
    assert shuffled(once) == ""
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(rows), key=str)
    assert without_repeated_rows(once.where("x = 'c'")).collect() == [("c", "d")]


def test_ids_are_shuffled_once_to_number_them(spark, monkeypatch):
    def plan_only(ids, *_, shuffled_by, arrived, **__):
        return arrived(ids.repartitionByRange(2, *shuffled_by)), {}

    monkeypatch.setattr(keys, "number_rows_with_counts", plan_only)
    ids, _ = keys.number_lookups(build_from(spark, ROWS).raw, ["lookup_order_ids"])
    assert shuffled(ids).count("lookup") == 1
    assert sorted(r["original_id"] for r in ids.collect()) == ["o1", "o9"]


def test_values_that_follow_from_others_are_not_shuffled(spark):
    b = build_from(spark, ROWS)
    b.prepare_lookups()
    spark.conf.set("ordermart.broadcast.maxRows", "0")
    try:
        orders, lines = shuffled(star.fact_orders(b)), shuffled(star.fact_order_items(b))
    finally:
        spark.conf.unset("ordermart.broadcast.maxRows")
    assert "order_purchase_timestamp" in orders and not re.search("purchase_year_month|delivery_days|purchase_date", orders)
    assert "price" in lines and "item_revenue" not in lines


def test_compared_mart_rows_are_shuffled_whole(spark, tmp_path):
    pipeline.build_processed_tables(build_from(spark, ROWS), str(tmp_path / "built"))
    moved = shuffled(compare_builds(spark, str(tmp_path / "built"), str(tmp_path / "built")))
    assert "revenue" in moved and "measure" not in moved


def test_hash_ids_are_stored_in_half_their_length(spark, tmp_path):
    write_parquet_table(spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id")).coalesce(1), str(tmp_path / "ids"))
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 20_000 * 24
