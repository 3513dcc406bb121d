"""Publishing a stored build: what is put aside, what blocks, and what readers see meanwhile."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import pipeline, publish
from ordermart.schemas import PUBLISHED_TABLES, TABLE_DDL
from ordermart.sources.snapshots import Snapshots
from tests.conftest import data_root
from tests.rows import build_from, customer, line, order, payment, product, seller

CLEAN = {
    "raw_customers": [customer("c1", "u1"), customer("c2", "u1")],
    "raw_orders": [order("o1", "c1", delivered="2020-01-10 09:00:00"), order("o2", "c2", purchase="2020-02-01 08:00:00")],
    "raw_order_items": [line("o1"), line("o2", price="5.00")],
    "raw_order_payments": [payment("o1", "12.50"), payment("o2", "6.00")],
    "raw_order_reviews": [{"review_id": "r1", "order_id": "o1", "review_score": "5", "review_comment_message": 'ok, "fine"\nthanks'}],
    "raw_products": [product("p1")],
    "raw_sellers": [seller("s1")],
    "raw_category_translation": [("cama", "bed")],
}


def built(spark, folder, rows):
    pipeline.build_processed_tables(build_from(spark, rows), str(folder))
    return str(folder)


def published(spark, database):
    return {t: sorted(map(str, spark.table(f"{database}.{t}").collect())) for t in PUBLISHED_TABLES}


@pytest.fixture(scope="module")
def clean_build(spark, tmp_path_factory):
    return built(spark, tmp_path_factory.mktemp("clean"), CLEAN)


def changed_build(spark, build, folder, table, change):
    """A copy of a build in which one table differs."""
    shutil.copytree(build, folder)
    change(spark.read.parquet(f"{build}/{table}")).write.mode("overwrite").parquet(f"{folder}/{table}")
    return str(folder)


@pytest.fixture
def database(spark, request):
    name = f"db_{abs(hash(request.node.name))}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def test_clean_build_is_published_with_declared_types(spark, clean_build, tmp_path, database):
    counts = publish.publish_build(spark, clean_build, str(tmp_path / "w"), database).collect()
    assert [r["table_name"] for r in counts] == PUBLISHED_TABLES
    assert all(r["rows_quarantined"] == 0 for r in counts)
    for name in PUBLISHED_TABLES:
        declared = spark.createDataFrame([], TABLE_DDL[name]).schema.simpleString()
        assert spark.table(f"{database}.{name}").schema.simpleString() == declared
    review = spark.table(f"{database}.fact_reviews").collect()
    assert [(r["review_row_id"], r["review_comment_message"]) for r in review] == [(1, 'ok, "fine"\nthanks')]


def test_repeats_and_orphans_are_put_aside(spark, tmp_path, database):
    rows = CLEAN | {
        "raw_customers": CLEAN["raw_customers"] + [customer("c1", "u1")] * 2 + [customer("c1", "u9", state="RJ")],
        "raw_products": [product("p1"), product("p1", "mesa")],
        "raw_order_items": CLEAN["raw_order_items"] + [line("o9"), line("o1", pid="p9"), line("o1", sid="s9")] + [line("o9", sid="s9")] * 2,
        "raw_order_payments": CLEAN["raw_order_payments"] + [payment("o9", "1.00")],
        "raw_orders": CLEAN["raw_orders"] + [order("o3", "unknown customer", purchase=None)],
    }
    build = built(spark, tmp_path / "b", rows)
    counts = {r[0]: r[1:] for r in publish.publish_build(spark, build, str(tmp_path / "w"), database).collect()}
    assert counts["dim_customer"] == (2, 3) and counts["dim_product"] == (1, 1)
    assert counts["fact_order_items"] == (2, 5) and counts["fact_payments"] == (2, 1)
    assert counts["fact_orders"] == (3, 0)  # no display ID, so no reference to break
    for name, (loaded, aside) in counts.items():
        assert loaded + aside == spark.read.parquet(f"{build}/{name}").count()
    lines = spark.read.parquet(f"{tmp_path}/w/quarantine/fact_order_items")
    reasons = {r["original_seller_id"] + r["original_product_id"] + r["original_order_id"]: r["reason"] for r in lines.collect()}
    assert reasons["s1p1o9"] == "unknown order_display_id" and reasons["s9p1o1"] == "unknown seller_display_id"
    kept = spark.table(f"{database}.dim_customer").groupBy("customer_display_id").count()
    assert kept.where("count > 1").count() == 0


def test_rows_without_a_key_are_put_aside(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2), ("a", 2), ("a", 1), ("b", None)], "k string, v int")
    kept, aside = publish.one_row_per_key(df, "k")
    assert sorted(map(tuple, kept.collect())) == [("a", 1), ("b", None)]
    assert sorted(map(tuple, aside.collect()), key=str) == [("no k", 2, None, 1), ("repeated k", 2, "a", 2)]


def test_faulty_build_leaves_published_tables_alone(spark, clean_build, tmp_path, database):
    publish.publish_build(spark, clean_build, str(tmp_path / "w"), database)
    before = published(spark, database)
    other = changed_build(spark, clean_build, tmp_path / "b", "monthly_kpis", lambda kpis: kpis.union(kpis))
    with pytest.raises(publish.PublishBlocked, match="monthly_kpis.purchase_year_month 2020-0"):
        publish.publish_build(spark, other, str(tmp_path / "w"), database)
    assert published(spark, database) == before


def test_stop_before_the_switch_and_rerun(spark, clean_build, tmp_path, database, monkeypatch):
    publish.publish_build(spark, clean_build, str(tmp_path / "w"), database)
    before = published(spark, database)
    third = {"order_display_id": F.lit("ORD-000003"), "order_status": F.lit("created")}
    more = changed_build(spark, clean_build, tmp_path / "b", "fact_orders", lambda o: o.union(o.limit(1).withColumns(third)))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(Snapshots, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            publish.publish_build(spark, more, str(tmp_path / "w"), database)
    assert published(spark, database) == before
    first = publish.publish_build(spark, more, str(tmp_path / "w"), database).collect()
    after = published(spark, database)
    assert len(after["fact_orders"]) == 3 and after["monthly_kpis"] == before["monthly_kpis"]
    assert publish.publish_build(spark, more, str(tmp_path / "w"), database).collect() == first  # replaced, not appended to
    assert published(spark, database) == after


def test_reads_only_the_current_version(spark, clean_build, tmp_path, database):
    for _ in range(2):
        publish.publish_build(spark, clean_build, str(tmp_path / "w"), database)
    df = spark.table(f"{database}.fact_orders")
    assert df.count() == 2
    assert "version" in df._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("]")[0]


def test_nightly_run_publishes_all_rows_or_puts_them_aside(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    counts = {r[0]: r[1:] for r in jobs.publish_warehouse(spark, folder, str(tmp_path)).collect()}
    built_rows = {r[0]: r[1] for r in jobs.table_row_counts(spark, folder).collect()}
    assert {t: sum(c) for t, c in counts.items()} == {t: built_rows[t] for t in PUBLISHED_TABLES}
    assert counts["fact_order_items"][1] > 0 and counts["dim_customer"][1] > 0
    orders, lines = spark.table("fact_orders"), spark.table("fact_order_items")
    assert lines.join(orders, "order_display_id", "left_anti").where(F.col("order_display_id").isNotNull()).count() == 0
