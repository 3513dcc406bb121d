"""Nightly build, CSV hand-off, month layout and publishing."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import reports
from ordermart.plans.build import Build
from ordermart.schemas import LOOKUP_TABLES, PUBLISHED_TABLES, TABLE_DDL
from ordermart.sources.csv_files import read_csv_table
from ordermart.sources.raw import MissingRawTable, RawTables
from tests.compare import _norm
from tests.conftest import RAW_TABLES, data_root


def _rows(df, digits=6):
    from collections import Counter

    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_build_writes_eighteen_tables_matching_queries(spark, sf001):
    out = tempfile.mkdtemp(prefix="build-")
    counts = {r["table_name"]: r["row_count"] for r in jobs.build_processed_tables(spark, sf001, out).collect()}
    assert set(counts) == set(LOOKUP_TABLES) | set(PUBLISHED_TABLES)
    lookups = jobs.id_lookups(spark, sf001)
    for name in LOOKUP_TABLES:
        want = lookups.where(F.col("lookup") == name).select("original_id", "display_id")
        assert _rows(spark.read.parquet(f"{out}/{name}")) == _rows(want)
        assert counts[name] == want.count()
    for name in ["dim_customer", "fact_orders", "fact_order_items", "monthly_kpis", "top_products_monthly"]:
        assert _rows(spark.read.parquet(f"{out}/{name}")) == _rows(getattr(jobs, name)(spark, sf001))
    assert "review_row_id" not in spark.read.parquet(f"{out}/fact_reviews").columns
    assert counts["fact_order_items"] == spark.read.parquet(f"{sf001}/raw_order_items.parquet").count()


def test_rerun_gives_identical_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="rerun-")
    jobs.build_processed_tables(spark, sf001, out)
    names = ["lookup_order_ids", "dim_geolocation", "fact_orders"]
    first = {n: _rows(spark.read.parquet(f"{out}/{n}"), 12) for n in names}
    # A stopped run leaves staged files behind; the rerun replaces everything.
    os.makedirs(f"{out}/fact_orders/_temporary/0", exist_ok=True)
    jobs.build_processed_tables(spark, sf001, out)
    for n, rows in first.items():
        assert _rows(spark.read.parquet(f"{out}/{n}"), 12) == rows


def test_missing_raw_table_fails_before_writing(spark, sf001, scratch_dir):
    partial = tempfile.mkdtemp(prefix="partial-", dir=scratch_dir)
    for name in RAW_TABLES:
        if name != "raw_sellers":
            shutil.copy(f"{sf001}/{name}.parquet", f"{partial}/{name}.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="none-"), "out")
    with pytest.raises(MissingRawTable):
        jobs.build_processed_tables(spark, partial, out)
    assert not os.path.exists(out)


def test_csv_export_reads_back_equal(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-")
    counts = {r["table_name"]: r["row_count"] for r in jobs.export_processed_csv(spark, sf001, out).collect()}
    assert len(counts) == 18
    reviews_ddl = TABLE_DDL["fact_reviews"].replace("review_row_id bigint, ", "")
    back = read_csv_table(spark, f"{out}/fact_reviews", reviews_ddl)
    want = Build.from_folder(spark, sf001)
    from ordermart.plans import star

    assert _rows(back) == _rows(star.fact_reviews_unnumbered(want))
    assert back.where(F.col("review_comment_message").contains("\n")).count() > 0
    orders = read_csv_table(spark, f"{out}/fact_orders", TABLE_DDL["fact_orders"])
    assert _rows(orders) == _rows(jobs.fact_orders(spark, sf001))
    header = open(next(p for p in _csv_parts(f"{out}/dim_date"))).readline().strip()
    assert header.split(",") == [c.split()[0] for c in TABLE_DDL["dim_date"].split(", ")]


def _csv_parts(folder):
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".csv")]


def test_month_layout_splits_by_month(spark, sf001):
    out = tempfile.mkdtemp(prefix="layout-")
    counts = jobs.publish_month_layout(spark, sf001, out).collect()
    tables = {r["table_name"] for r in counts}
    assert tables == {"fact_orders", "fact_order_items", "fact_payments"}
    for name in tables:
        total = sum(r["row_count"] for r in counts if r["table_name"] == name)
        assert total == getattr(jobs, name)(spark, sf001).count()
    lines = spark.read.parquet(f"{out}/fact_order_items")
    month = "2020-05"
    got = lines.where(F.col("purchase_year_month") == month)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and month in plan
    orders = jobs.fact_orders(spark, sf001).where(F.col("purchase_year_month") == month).select("order_display_id")
    want = jobs.fact_order_items(spark, sf001).join(orders, "order_display_id", "left_semi")
    assert got.count() == want.count()
    assert lines.where(F.col("purchase_year_month").isNull()).count() > 0


def test_row_counts_match_build(spark, sf001):
    out = tempfile.mkdtemp(prefix="counts-")
    built = {r["table_name"]: r["row_count"] for r in jobs.build_processed_tables(spark, sf001, out).collect()}
    lazy = {r["table_name"]: r["row_count"] for r in jobs.table_row_counts(spark, sf001).collect()}
    assert lazy == built


def test_csv_raw_exports_give_the_same_marts(spark, sf001):
    from ordermart.plans import marts
    from ordermart.schemas import RAW_COLUMNS, RAW_CSV_KEYWORDS

    folder = tempfile.mkdtemp(prefix="raw-csv-")
    for name in RAW_COLUMNS:
        part = tempfile.mkdtemp(prefix=f"{name}-")
        spark.read.parquet(f"{sf001}/{name}.parquet").coalesce(1).write.mode("overwrite").option("header", True).option(
            "escape", '"'
        ).csv(part)
        produced = next(f for f in os.listdir(part) if f.endswith(".csv"))
        target = os.path.join(folder, f"marketplace_{RAW_CSV_KEYWORDS[name]}_export.csv")
        shutil.copy(os.path.join(part, produced), target)
    from_csv = Build(spark, RawTables.from_csv(spark, folder))
    from_parquet = Build.from_folder(spark, sf001)
    assert _rows(marts.monthly_kpis(from_csv)) == _rows(marts.monthly_kpis(from_parquet))
    assert _rows(marts.top_sellers_monthly(from_csv)) == _rows(marts.top_sellers_monthly(from_parquet))


def test_command_line_report_and_build(spark, sf001, capsys):
    from ordermart.__main__ import main

    assert main(["report", "--raw", sf001, "--month", "2020-05"]) == 0
    printed = capsys.readouterr().out
    assert "2020-05" in printed and "SELL-" in printed and "PROD-" in printed
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["build", "--raw", sf001, "--out", out]) == 0
    assert main(["report", "--built", out]) == 0
    for name, df in reports.stored_reports(spark, out, "2020-05").items():
        from_raw = getattr(reports, f"report_{name}")(Build.from_folder(spark, sf001), "2020-05")
        assert df.collect() == from_raw.collect()
        assert all("_monthly" in path or "monthly_kpis" in path for path in df.inputFiles())
    assert os.path.isdir(f"{out}/monthly_kpis")


def test_jdbc_export_appends_in_order_with_batches():
    from ordermart.sources.tables import export_jdbc

    calls = []

    class Writer:
        def __init__(self, name):
            self.name, self.options = name, {}

        def option(self, key, value):
            self.options[key] = value
            return self

        def jdbc(self, url, table, mode, properties):
            calls.append((table, mode, self.options["batchsize"], url, dict(properties)))

    class Table:
        def __init__(self, name, rows):
            self.name, self.rows = name, rows

        @property
        def write(self):
            return Writer(self.name)

        def count(self):
            return self.rows

    # Made-up connection details; nothing is contacted.
    url, props = "jdbc:postgresql://db.example/analytics", {"user": "loader", "password": "not-a-real-secret"}
    tables = [(n, Table(n, i)) for i, n in enumerate(PUBLISHED_TABLES)]
    written = export_jdbc(tables, url, props, batch_size=5000)
    assert [c[0] for c in calls] == PUBLISHED_TABLES
    assert all(c[1] == "append" and c[2] == "5000" and c[3] == url for c in calls)
    assert written == [(n, i) for i, n in enumerate(PUBLISHED_TABLES)]
    order = PUBLISHED_TABLES.index
    assert order("dim_customer") < order("fact_orders") < order("fact_payments")
