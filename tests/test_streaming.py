"""Streams over raw rows landing in pieces, stopped and restarted, against the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans.clean import CLEAN_ORDER_COLUMNS
from ordermart.schemas import RAW_COLUMNS
from ordermart.streaming import clean_orders, marts as streaming_marts
from tests.compare import _norm
from tests.conftest import raw_folders
from tests.rows import customer, line, order, payment

CHUNKS = 4


def _rows(df):
    from collections import Counter

    return Counter(tuple(_norm(v, 6) for v in r) for r in df.collect())


def _land(source: str, landing: str, table: str, chunks: list[int]) -> None:
    """Copies some of a raw table's shuffled chunks into its landing folder as files."""
    data = pq.read_table(f"{source}/{table}.parquet").to_pandas().sample(frac=1.0, random_state=7)
    os.makedirs(f"{landing}/{table}", exist_ok=True)
    size = -(-len(data) // CHUNKS)
    for i in chunks:
        part = data.iloc[i * size : (i + 1) * size]
        part.to_parquet(f"{landing}/{table}/chunk-{i}.parquet", index=False)


def _two_stage(source, tables_first, tables_rest, run):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    for table, chunks in tables_first.items():
        _land(source, landing, table, chunks)
    run(landing, state, checkpoint)
    for table, chunks in tables_rest.items():
        _land(source, landing, table, chunks)
    run(landing, state, checkpoint)
    # A restart with nothing new must change nothing.
    return run(landing, state, checkpoint)


@pytest.fixture(params=raw_folders(), ids=lambda p: os.path.basename(p))
def source(request):
    return request.param


def test_clean_orders_stream_once_per_order(spark, source):
    first = {"raw_orders": [2, 0]}
    rest = {"raw_orders": [3, 1]}
    out = tempfile.mkdtemp(prefix="clean-")

    def run(landing, state, checkpoint):
        return clean_orders.stream_clean_orders(spark, landing, out, checkpoint, max_files_per_trigger=1)

    result = _two_stage(source, first, rest, run)
    want = jobs.fact_orders(spark, source).select(*CLEAN_ORDER_COLUMNS)
    assert result.count() == want.count()
    assert _rows(result) == _rows(want)


def test_monthly_kpis_stream_matches_batch(spark, source):
    # Payments and customer records partly arrive before their orders.
    first = {"raw_order_payments": [0, 1, 2], "raw_customers": [3, 1], "raw_orders": [1]}
    rest = {"raw_order_payments": [3], "raw_customers": [0, 2], "raw_orders": [0, 2, 3]}

    def run(landing, state, checkpoint):
        return streaming_marts.stream_monthly_kpis(spark, landing, state, checkpoint, max_files_per_trigger=1)

    result = _two_stage(source, first, rest, run)
    assert _rows(result) == _rows(jobs.monthly_kpis(spark, source))


def test_seller_stream_matches_batch(spark, source):
    # Lines partly arrive before their orders.
    first = {"raw_order_items": [0, 2], "raw_orders": [3]}
    rest = {"raw_order_items": [1, 3], "raw_orders": [0, 1, 2]}

    def run(landing, state, checkpoint):
        return streaming_marts.stream_seller_monthly_revenue(spark, landing, state, checkpoint, max_files_per_trigger=1)

    result = _two_stage(source, first, rest, run)
    lookup = jobs.id_lookups(spark, source).where(F.col("lookup") == "lookup_seller_ids")
    want = (
        jobs.top_sellers_monthly(spark, source)
        .join(lookup, F.col("seller_display_id") == F.col("display_id"))
        .select("purchase_year_month", F.col("original_id").alias("seller_id"), "revenue", "orders", "units_sold")
    )
    assert _rows(result) == _rows(want)


def batch_of(spark, **tables):
    """A micro-batch as the streams deliver it: rows of several raw tables, tagged with their table."""
    out = None
    for table, rows in tables.items():
        cols = RAW_COLUMNS[table]
        df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
        df = df.withColumn("source", F.lit(table))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def spoil(folder):
    """Makes all Parquet files of a folder unreadable."""
    spoiled = 0
    for where, _, files in os.walk(folder):
        for name in files:
            if name.endswith(".parquet"):
                with open(os.path.join(where, name), "wb") as file:
                    file.write(b"no table")
                os.path.exists(os.path.join(where, f".{name}.crc")) and os.remove(os.path.join(where, f".{name}.crc"))
                spoiled += 1
    assert spoiled


@pytest.mark.parametrize("handler,table,child,store", [
    (streaming_marts.kpi_batch_handler, "raw_order_payments", lambda o: payment(o, "10.00"), "payments"),
    (streaming_marts.seller_batch_handler, "raw_order_items", lambda o: line(o, price="9.00"), "items"),
])
def test_other_months_are_not_read(spark, tmp_path, handler, table, child, store):
    handle = handler(str(tmp_path))
    orders = [order("o1"), order("o2", purchase="2020-02-03 10:00:00"), order("o3", purchase=None)]
    handle(batch_of(spark, raw_orders=orders, **{table: [child(o) for o in ("o1", "o2", "o3", "o4", "o5")]}), 0)
    spoil(tmp_path / store / "purchase_year_month=2020-02")
    handle(batch_of(spark, **{table: [child("o1")]}), 1)
    handle(batch_of(spark, raw_orders=[order("o4")], **{table: [child("o1")]}), 2)  # its row came two batches before
    handle(batch_of(spark, raw_orders=[order("o4")], **{table: [child("o1")]}), 2)  # replayed
    read = streaming_marts.read_monthly_kpis if store == "payments" else streaming_marts.read_seller_monthly_revenue
    found = {r["purchase_year_month"]: (r["revenue"], r["orders"]) for r in read(spark, str(tmp_path)).collect()}
    assert found == {"2020-01": (40.0, 2), "2020-02": (10.0, 1)}
    waiting = spark.read.parquet(f"{tmp_path}/{store}-waiting/0").collect()
    assert [r["original_order_id"] for r in waiting] == ["o5"]


def test_replayed_batch_counts_once(spark):
    batch = batch_of(
        spark,
        raw_orders=[order("o1", "c1"), order("o2", "c2", purchase="2020-02-03 10:00:00")],
        raw_order_payments=[payment("o1", "10.00"), payment("o2", "4.50")],
        raw_customers=[customer("c1", "u1"), customer("c2", "u1")],
    )
    late = batch_of(spark, raw_order_payments=[payment("o1", "2.25", seq="2")])
    state = tempfile.mkdtemp(prefix="replay-")
    handle = streaming_marts.kpi_batch_handler(state)
    handle(batch, 0)
    handle(late, 1)
    first = _rows(streaming_marts.read_monthly_kpis(spark, state))
    # The same batches again, as after a stop before their offsets were committed.
    handle(batch, 0)
    handle(late, 1)
    assert _rows(streaming_marts.read_monthly_kpis(spark, state)) == first
    jan = [r for r in streaming_marts.read_monthly_kpis(spark, state).collect() if r["purchase_year_month"] == "2020-01"][0]
    assert jan["revenue"] == 12.25 and jan["orders"] == 1 and jan["unique_customers"] == 1
