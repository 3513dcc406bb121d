"""Active buyers against exact counts, and late-delivery chances: quality, and what they may depend on."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermart import Build, RawTables, jobs
from ordermart.plans import active_buyers, late_delivery
from ordermart.plans.clean import CLEAN_TABLES_SQL
from tests.compare import duckdb_rows
from tests.conftest import data_root
from tests.rows import build_from, customer, order

EXACT_BUYERS_SQL = CLEAN_TABLES_SQL + """,
bought AS (
  SELECT purchase_date, original_customer_unique_id AS person FROM o JOIN c USING (original_customer_id) WHERE purchase_date IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS date FROM o),
periods AS (SELECT unnest([7, 30, 90, 365]) AS days)
SELECT date, periods.days, count(DISTINCT person) FROM days CROSS JOIN periods
LEFT JOIN bought ON purchase_date <= date AND purchase_date > date - periods.days::INT GROUP BY ALL
"""


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_active_buyers_are_close_to_exact_counts(spark, folder, tmp_path):
    found = {(r[0], r[1]): r[2] for r in jobs.active_buyers(spark, folder, str(tmp_path / "s")).collect()}
    exact = {r[:2]: r[2] for r in duckdb_rows(folder, EXACT_BUYERS_SQL)[1]}
    assert set(found) == set(exact)
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    summaries = spark.read.parquet(str(tmp_path / "s"))
    assert summaries.agg(F.max(F.octet_length("people"))).first()[0] < 20_000
    assert active_buyers.buyers_between(summaries, "1999-01-01", "1999-12-31").first()[0] == 0


def test_a_person_counts_once_in_any_period(spark):
    people = [customer("c1", "u1"), customer("c2", "u1"), customer("c2", "u2"), customer("c2", "u2")]
    orders = [order("a", "c1"), order("b", "c2", purchase="2020-01-20 00:00:00"), order("x", "c9", purchase="2020-01-22 00:00:00"), order("y", "c1", purchase=None)]
    summaries = active_buyers.daily_buyers(build_from(spark, {"raw_customers": people, "raw_orders": orders}))
    found = {(str(r[0]), r[1]): r[2] for r in active_buyers.active_buyers(summaries, (1, 3, 16)).collect()}
    assert len(found) == 18 * 3
    assert [found["2020-01-20", d] for d in (1, 3, 16)] == [2, 2, 2] and [found["2020-01-22", d] for d in (1, 3, 16)] == [0, 2, 2]
    assert found["2020-01-05", 16] == 1 and found["2020-01-08", 3] == 0
    assert active_buyers.buyers_between(summaries, "2020-01-01", "2020-01-31").first()[0] == 2


def ranking_quality(chances, late):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (p DOUBLE, late INT)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(zip(chances, late)))
    return con.execute("SELECT avg(CASE WHEN a.p > b.p THEN 1 WHEN a.p = b.p THEN 0.5 ELSE 0 END) FROM t a JOIN t b ON a.late = 1 AND b.late = 0").fetchone()[0]


@pytest.mark.parametrize("since", ["2020-12-01 00:00:00", "2021-03-01 00:00:00"])
def test_late_orders_rank_higher_and_chances_are_calibrated(spark, folder, since):
    b = Build.from_folder(spark, folder)
    found = late_delivery.predict_late_delivery(b, since)
    known = b.orders().where("late_delivery_days is not null").select("original_order_id", "is_late_delivery")
    rows = found.join(known, "original_order_id").collect()
    chances, late = [r[1] for r in rows], [r[2] for r in rows]
    assert sum(late) >= 50 and ranking_quality(chances, late) >= 0.75
    assert abs(sum(chances) / len(rows) - sum(late) / len(rows)) <= 0.03


def test_nothing_that_happens_later_changes_a_chance(spark, folder):
    raw, since = RawTables.from_parquet(spark, folder), "2021-05-01 00:00:00"
    before = {r[0]: r[1] for r in late_delivery.predict_late_delivery(Build(spark, raw), since).collect()}
    new = F.coalesce(F.col("order_purchase_timestamp") >= since, F.lit(False))
    later = lambda c, value: F.when(new | (F.col(c) >= since), value).otherwise(F.col(c))
    changed = raw["raw_orders"].where(~new | (F.xxhash64("order_id") % 2 == 0)).withColumns({
        "order_status": F.when(new, F.lit("canceled")).otherwise(F.col("order_status")),
        "order_approved_at": later("order_approved_at", F.lit(None)),
        "order_delivered_customer_date": later("order_delivered_customer_date", F.lit("2021-12-24 00:00:00")),
    })
    frames = dict(raw) | {"raw_orders": changed, "raw_order_items": raw["raw_order_items"].withColumn("shipping_limit_date", F.lit(None))}
    after = late_delivery.predict_late_delivery(Build(spark, RawTables.from_frames(spark, frames)), since).collect()
    assert 0 < len(after) < len(before)
    assert all(r[1] == pytest.approx(before[r[0]], abs=1e-12) for r in after)


def test_chances_without_history_or_inputs(spark):
    rows = {"raw_orders": [order("a", "nobody", purchase="2021-06-01 00:00:00", estimated="junk"), order("b", purchase="2021-06-01 00:00:00")]}
    found = late_delivery.predict_late_delivery(build_from(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [("a", 0.0), ("b", 0.0)]
