"""Depot planning against all possible choices, and erasure of inactive people from a stored build."""

from itertools import combinations
from math import asin, cos, radians, sin, sqrt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import depots, erasure, pipeline
from ordermart.session import checkpoint_dir, work_dir
from tests.compare import assert_same_rows
from tests.conftest import raw_folders
from tests.rows import build_from, customer, line, order, payment


def km(a, b):
    (y, x), (v, u) = [map(radians, p) for p in (a, b)]
    return 2 * 6371 * asin(sqrt(min(1, sin((v - y) / 2) ** 2 + cos(y) * cos(v) * sin((u - x) / 2) ** 2)))


def point(zip_code, lat, lng):
    return {"geolocation_zip_code_prefix": zip_code, "geolocation_lat": str(lat), "geolocation_lng": str(lng)}


def placed_orders(places, counts):
    """Made-up orders: so many per zip prefix."""
    rows = {"raw_geolocation": [point(z, *p) for z, p in places.items()], "raw_customers": [], "raw_orders": []}
    for z, n in counts.items():
        rows["raw_customers"].append(customer(f"c{z}", f"u{z}", zip_code=z))
        rows["raw_orders"] += [order(f"{z}-{i}", f"c{z}") for i in range(n)]
    return rows


def test_depots_are_near_the_best_choice(spark):
    places = {f"{i:05}": (-30 + (i * 7919 % 23), -60 + (i * 104729 % 19)) for i in range(1, 15)}
    counts = {z: 1 + int(z) ** 2 % 7 for z in list(places)[:12]}  # two places have no orders
    counts["99999"] = 3  # and these orders no place
    found = depots.plan_depots(build_from(spark, placed_orders(places, counts)), k=3, starts=8).collect()
    placed = {z: n for z, n in counts.items() if z in places}
    cost = lambda chosen: sum(n * min(km(places[z], places[d]) for d in chosen) for z, n in placed.items())
    chosen = [f"{r['zip_code_prefix']:05}" for r in found]
    assert len(set(chosen)) == 3 and sum(r["orders"] for r in found) == sum(placed.values())
    total = sum(r["orders"] * (r["avg_distance_km"] or 0) for r in found)
    assert total == pytest.approx(cost(chosen))
    assert total <= 1.05 * min(map(cost, combinations(places, 3)))


def test_few_places_all_become_depots(spark):
    rows = placed_orders({"00001": (-10, -50), "00002": (-10, -50), "00003": (-20, -40)}, {"00002": 2})
    found = {tuple(r) for r in depots.plan_depots(build_from(spark, rows), starts=2).collect()}
    # Two zips share a place: the lowest one serves both.
    assert found == {(1, -10.0, -50.0, 2, 0.0), (2, -10.0, -50.0, 0, None), (3, -20.0, -40.0, 0, None)}
    nothing = depots.plan_depots(build_from(spark, {"raw_orders": [order("a")]}))
    assert nothing.count() == 0 and nothing.columns[-1] == "avg_distance_km"


PEOPLE = {
    "raw_customers": [customer("c1", "old"), customer("c2", "old"), customer("c3", "back"), customer("c4", "back"),
                      customer("c5", "never"), customer("c6", "undated"), customer("c7", "old"), customer("c7", "back")],
    "raw_orders": [order("o1", "c1"), order("o2", "c2"), order("o3", "c3"), order("o4", "c4", purchase="2020-07-01 00:00:00"),
                   order("o6", "c6", purchase="junk"), order("o7", "c7"), order("o9", "unknown")],
    "raw_order_items": [line("o1")],
    "raw_order_payments": [payment("o1", "5.00"), payment("o4", "7.00")],
    "raw_order_reviews": [{"review_id": f"r{o}", "order_id": o, "review_comment_message": text}
                          for o, text in (("o1", "call me"), ("o2", None), ("o3", "fine"), ("o7", "shared"))],
}


@pytest.fixture
def build_dir(spark, tmp_path):
    pipeline.build_processed_tables(build_from(spark, PEOPLE), str(tmp_path / "built"))
    return str(tmp_path / "built")


def rows_of(spark, build_dir, name, *columns):
    return sorted(map(tuple, spark.read.parquet(f"{build_dir}/{name}").select(*columns).collect()), key=str)


def test_only_inactive_people_are_erased_and_once(spark, build_dir):
    counts = {r[0]: tuple(r)[1:] for r in erasure.erase_inactive_people(spark, build_dir).collect()}
    assert counts == {"dim_customer": (3, 8), "fact_orders": (2, 7), "fact_reviews": (1, 4),
                      "lookup_customer_ids": (2, 5), "lookup_customer_unique_ids": (1, 3)}
    kept = rows_of(spark, build_dir, "dim_customer", "original_customer_id", "original_customer_unique_id", "zip_code_prefix", "city", "state")
    assert kept.count((None, None, None, None, "SP")) == 3 and ("c7", "back", 1046, "sao paulo", "SP") in kept
    # An active person holds c7 too, so its order keeps the ID and its review the text.
    assert ("o7", "c7") in rows_of(spark, build_dir, "fact_orders", "original_order_id", "original_customer_id")
    assert rows_of(spark, build_dir, "fact_reviews", "original_order_id", "review_comment_message") == [
        ("o1", None), ("o2", None), ("o3", "fine"), ("o7", "shared")]
    files = spark.read.parquet(f"{build_dir}/dim_customer").inputFiles()
    again = erasure.erase_inactive_people(spark, build_dir)
    assert again.agg(F.sum("rows_changed")).first()[0] == 0
    assert spark.read.parquet(f"{build_dir}/dim_customer").inputFiles() == files


def test_a_stopped_erasure_can_be_finished(spark, build_dir, tmp_path):
    staging = str(tmp_path / "staged")
    erasure.stage_erasure(spark, build_dir, erasure.CUTOFF, staging)
    assert ("c1",) in rows_of(spark, build_dir, "dim_customer", "original_customer_id")
    # As if the job had stopped after it removed the old files of one table.
    spark.createDataFrame([], spark.read.parquet(f"{build_dir}/dim_customer").schema).write.mode("overwrite").parquet(f"{build_dir}/dim_customer")
    for _ in range(2):
        erasure.apply_erasure(spark, build_dir, staging)
        assert len(rows_of(spark, build_dir, "dim_customer", "state")) == 8
        assert ("c1",) not in rows_of(spark, build_dir, "fact_orders", "original_customer_id")


@pytest.mark.parametrize("folder", raw_folders())
def test_erasure_matches_sql_and_leaves_no_working_copies(spark, folder):
    working = lambda: set(Path(checkpoint_dir(spark).removeprefix("file:")).glob("ordermart-numbering/*"))
    before = working()
    assert_same_rows(jobs.erase_inactive_people(spark, folder), folder, erasure.ERASE_INACTIVE_PEOPLE_SQL)
    assert working() == before
    assert not list(Path(work_dir(spark)).glob("erasure/*"))
