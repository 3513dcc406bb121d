"""Order records and bucketed facts, payment splits and the backlog: against DuckDB, and on made-up rows."""

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import money_and_backlog, order_store
from tests.compare import assert_same_rows
from tests.conftest import raw_folders
from tests.rows import build_from, customer, line, order, payment


@pytest.mark.parametrize("folder", raw_folders())
@pytest.mark.parametrize("job,sql", [
    (jobs.allocate_payments, money_and_backlog.ALLOCATE_PAYMENTS_SQL),
    (jobs.daily_order_backlog, money_and_backlog.DAILY_ORDER_BACKLOG_SQL),
], ids=["allocate_payments", "daily_order_backlog"])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_left_over_cents_go_to_the_largest_fractions(spark):
    rows = {
        "raw_orders": [order("a"), order("b"), order("c"), order("d")],
        "raw_order_items": [line("a", "p1", "s1"), line("a", "p1", "s2"), line("a", "p2", "s1"), line("b", price="-9", freight="0"), line("b", "p0"), line("c", price=None), line("c", "p2", price="x")],
        "raw_order_payments": [payment("a", "1.00"), payment("b", "5.00"), payment("c", "0.03"), payment("d", "2.5"), payment("d", None)],
    }
    found = {tuple(r[:3]): r["amount_cents"] for r in money_and_backlog.allocate_payments(build_from(spark, rows)).collect()}
    assert found == {
        ("a", "p1", "s1"): 34, ("a", "p1", "s2"): 33, ("a", "p2", "s1"): 33, ("b", "p1", "s1"): 0, ("b", "p0", "s1"): 500,
        ("c", "p1", "s1"): 2, ("c", "p2", "s1"): 1, ("d", None, None): 250,
    }


def test_order_record_holds_all_of_an_order(spark, tmp_path):
    rows = {
        "raw_orders": [order("a", "c1"), order("b", "c9", purchase="junk")],
        "raw_customers": [customer("c1", "u2"), customer("c1", "u1", zip_code=None), customer("c1", "u2")],
        "raw_order_items": [line("a", "p2", item="2"), line("a"), line("a"), line("z")],
        "raw_order_payments": [payment("a", "3.00", seq="x"), payment("a", "2.00")],
        "raw_order_reviews": [{"review_id": "r1", "order_id": "a", "review_comment_message": "fine,\n🎉"}],
    }
    table = order_store.store_order_records(build_from(spark, rows), "test_order_records", str(tmp_path / "r"), buckets=8)
    found = {r["order_id"]: r for r in table.collect()}
    assert set(found) == {"a", "b"}
    a, b = found["a"], found["b"]
    assert [tuple(c) for c in a["customers"]] == [("u1", None, "sao paulo", "SP"), ("u2", 1046, "sao paulo", "SP")]
    assert [(x["order_item_id"], x["product_id"]) for x in a["lines"]] == [(1, "p1"), (1, "p1"), (2, "p2")]
    assert [(x["payment_sequential"], x["payment_value"]) for x in a["payments"]] == [(None, 3.0), (1, 2.0)]
    assert a["reviews"][0]["review_comment_message"] == "fine,\n🎉" and a["reviews"][0]["review_score"] is None
    assert b["order_purchase_timestamp"] is None and [b[c] for c in ("customers", "lines", "payments", "reviews")] == [[]] * 4
    # Files of other buckets aren't even opened.
    own = table.where("order_id = 'a'").select(F.input_file_name()).first()[0].rpartition("/")[2]
    others = [f for f in (tmp_path / "r").glob("*.parquet") if f.name != own]
    assert others
    for file in others:
        file.write_bytes(b"no table")
        (file.parent / f".{file.name}.crc").unlink()
    assert table.where("order_id = 'a'").first()["lines"] == a["lines"]


def test_bucketed_facts_join_without_a_shuffle(spark, tmp_path):
    for fact, rows in {"fact_orders": "id", "fact_order_items": "id * 2", "fact_payments": "id", "fact_reviews": "id"}.items():
        spark.range(100).selectExpr(f"string({rows}) original_order_id", f"id {fact}_value").write.parquet(f"{tmp_path}/built/{fact}")
    names = order_store.store_facts_by_order(spark, f"{tmp_path}/built", str(tmp_path / "stored"), buckets=4)
    orders, lines, payments, _ = map(spark.table, names)
    joined = orders.hint("merge").join(lines, "original_order_id").hint("merge").join(payments, "original_order_id").groupBy("original_order_id").count()
    assert joined.count() == 50
    joined.collect()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
