"""Jobs that work on from one delivery to the next, on made-up rows: keys, imports, months, comparisons."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart.plans import csv_import, marts, month_refresh
from ordermart.plans.compare_builds import compare_builds
from ordermart.plans.key_store import KeyStore
from ordermart.schemas import RAW_COLUMNS, RAW_CSV_KEYWORDS, TABLE_DDL
from ordermart.sources.raw import MissingRawTable
from ordermart.sources.snapshots import Snapshots
from tests.rows import build_from, customer, line, order, payment, product, raw_frames, seller


# -- display IDs -------------------------------------------------------------
def names(store, lookup):
    return {r["original_id"]: (r["display_id"], r["delivery"]) for r in store.lookups().where(F.col("lookup") == lookup).collect()}


def test_known_ids_keep_their_numbers(spark, tmp_path):
    store = KeyStore(spark, str(tmp_path))
    assert store.lookups().count() == 0
    store.extend(raw_frames(spark, {"raw_orders": [order("m"), order("t")], "raw_order_items": [line("t", pid="p5")]}))
    second = raw_frames(spark, {"raw_orders": [order(i) for i in "atzm"], "raw_order_items": [line("b", pid="p1"), line("b", pid="p5")]})
    assert store.extend(second) == 4  # orders a, b and z, and product p1
    orders = {"m": ("ORD-000001", 1), "t": ("ORD-000002", 1), "a": ("ORD-000003", 2), "b": ("ORD-000004", 2), "z": ("ORD-000005", 2)}
    assert names(store, "lookup_order_ids") == orders
    assert names(store, "lookup_product_ids") == {"p5": ("PROD-000001", 1), "p1": ("PROD-000002", 2)}
    assert store.extend(second) == 0
    assert names(store, "lookup_order_ids") == orders


def test_stopped_extension_leaves_no_numbers(spark, tmp_path, monkeypatch):
    store = KeyStore(spark, str(tmp_path))
    store.extend(raw_frames(spark, {"raw_sellers": [seller("b")]}))
    more = raw_frames(spark, {"raw_sellers": [seller("a"), seller("b")]})
    with monkeypatch.context() as m:
        m.setattr(Snapshots, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.extend(more)
    assert names(store, "lookup_seller_ids") == {"b": ("SELL-000001", 1)}
    assert store.extend(more) == 1
    assert names(store, "lookup_seller_ids") == {"b": ("SELL-000001", 1), "a": ("SELL-000002", 2)}


# -- imports -----------------------------------------------------------------
def write_exports(folder, **changed):
    for name, columns in RAW_COLUMNS.items():
        header, *rows = changed.get(name, [",".join(columns)])
        (folder / f"shop_{RAW_CSV_KEYWORDS[name]}_2021.csv").write_text("\n".join([header, *rows]) + "\n", encoding="utf-8", newline="")


def test_import_keeps_text_and_finds_missing_values(spark, tmp_path):
    csv, stored = tmp_path / "csv", str(tmp_path / "stored")
    csv.mkdir()
    sellers = ["seller_city,seller_id,more,seller_state,seller_zip_code_prefix", '" NA",s1,x,NA,01046', '"são, ""p""\r\n🎉",s2,x,"null",']
    write_exports(csv, raw_sellers=sellers)
    found = {(r[0], r[1]): tuple(r[2:]) for r in csv_import.import_csv_exports(spark, str(csv), stored).collect()}
    assert len(found) == sum(map(len, RAW_COLUMNS.values()))
    assert found["raw_sellers", "seller_city"] == (2, 0, 3 + 11)
    assert found["raw_sellers", "seller_state"] == (2, 2, 0) and found["raw_sellers", "seller_zip_code_prefix"] == (2, 1, 5)
    assert found["raw_orders", "order_id"] == (0, 0, 0)
    rows = csv_import.imported_tables(spark, stored)["raw_sellers"].orderBy("seller_id").collect()
    assert [r["seller_city"] for r in rows] == [" NA", 'são, "p"\r\n🎉']


def test_incomplete_exports_change_nothing(spark, tmp_path):
    csv, stored = tmp_path / "csv", tmp_path / "stored"
    csv.mkdir()
    write_exports(csv, raw_products=["product_id,product_category_name"])
    with pytest.raises(MissingRawTable, match="raw_products.*product_weight_g"):
        csv_import.import_csv_exports(spark, str(csv), str(stored))
    write_exports(csv)
    (csv / "shop_order_reviews_2021.csv").unlink()
    with pytest.raises(MissingRawTable, match="order_reviews"):
        csv_import.import_csv_exports(spark, str(csv), str(stored))
    assert not stored.exists()


# -- comparison of builds -----------------------------------------------------
def write_marts(spark, folder, sellers, kpis, seller_ids, products=()):
    tables = {
        "monthly_kpis": (kpis, TABLE_DDL["monthly_kpis"]),
        "top_sellers_monthly": (sellers, TABLE_DDL["top_sellers_monthly"]),
        "top_products_monthly": (products, TABLE_DDL["top_products_monthly"]),
        "lookup_seller_ids": (seller_ids, "original_id string, display_id string"),
        "lookup_product_ids": ([("p", "PROD-1")], "original_id string, display_id string"),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(list(rows), ddl).write.parquet(f"{folder}/{name}")
    return str(folder)


def test_compared_builds_match_by_original_id(spark, tmp_path):
    kpi = ("2020-01", 10.0, 2, 2, 0, 0, None, 0.0)
    one = write_marts(
        spark, tmp_path / "a", [("2020-01", "S1", 5.0, 1, 1), ("2020-01", "S2", 7.0, 2, 2)], [kpi], [("a", "S1"), ("b", "S2")],
        [("2020-01", "PROD-1", "bed", 1.0, 1, 1)],
    )
    two = write_marts(
        spark, tmp_path / "b", [("2020-01", "S2", 5.0, 1, 1), ("2020-01", "S3", 8.0, 2, 2), ("2020-02", "S1", 0.0, 1, 0)],
        [(*kpi[:6], 3.5, 0.0)], [("0", "S1"), ("a", "S2"), ("b", "S3")], [("2020-01", "PROD-1", "bath", 1.0, 1, 1)],
    )
    assert compare_builds(spark, one, one).count() == 0
    found = sorted((tuple(r) for r in compare_builds(spark, one, two).collect()), key=str)
    product = [("top_products_monthly", "2020-01", "p", c, m, *v) for c, v in (("bath", (None, 1.0)), ("bed", (1.0, None))) for m in ("orders", "revenue", "units_sold")]
    new_seller = [("top_sellers_monthly", "2020-02", "0", None, m, None, v) for m, v in (("orders", 1.0), ("revenue", 0.0), ("units_sold", 0.0))]
    assert found == sorted(
        [("monthly_kpis", "2020-01", None, None, "avg_delivery_days", None, 3.5), ("top_sellers_monthly", "2020-01", "b", None, "revenue", 7.0, 8.0)]
        + product + new_seller,
        key=str,
    )


# -- months --------------------------------------------------------------------
MONTHS = {
    "raw_customers": [customer("c1", "u1"), customer("c2", "u2"), customer("c3", "u3")],
    "raw_orders": [order("o1", "c1"), order("o2", "c2", purchase="2020-02-01 08:00:00"), order("o3", "c3", purchase="2020-03-01 08:00:00"), order("o4", purchase="junk")],
    "raw_order_items": [line("o1"), line("o2", pid="p2"), line("o3"), line("o9")],
    "raw_order_payments": [payment("o1", "11.00"), payment("o2", "11.00"), payment("o3", "11.00")],
    "raw_products": [product("p1"), product("p2")],
}


def test_only_touched_months_are_rewritten(spark, tmp_path):
    stored = Snapshots(spark, str(tmp_path))

    def refresh(rows):
        b = build_from(spark, rows)
        summary = {r[0]: r[1] for r in month_refresh.refresh_months(b, str(tmp_path)).collect()}
        for name, make in (("monthly_kpis", marts.monthly_kpis), ("top_sellers_monthly", marts.sellers_by_month), ("top_products_monthly", marts.products_by_month)):
            assert sorted(map(tuple, month_refresh.stored_mart(stored, name).collect()), key=str) == sorted(map(tuple, make(b).collect()), key=str)
        return summary

    assert refresh(MONTHS) == {"2020-01": True, "2020-02": True, "2020-03": True}
    files = {f for fs in stored.folders().values() for f in fs}
    paid = MONTHS | {"raw_order_payments": [*MONTHS["raw_order_payments"][:2], payment("o3", "12.00")]}
    assert refresh(paid) == {"2020-01": False, "2020-02": False, "2020-03": True}
    assert sum(f in files for fs in stored.folders().values() for f in fs) == 6  # two months of three marts
    assert not any(refresh(paid).values())
    moved = paid | {"raw_orders": [MONTHS["raw_orders"][0], order("o2", "c2", purchase="2020-04-01 08:00:00"), *MONTHS["raw_orders"][2:]]}
    assert refresh(moved) == {"2020-01": False, "2020-03": False, "2020-04": True}  # February is gone


def test_snapshots_share_folders(spark, tmp_path):
    tables = Snapshots(spark, str(tmp_path))
    assert tables.read("t", "x int").count() == 0
    tables.commit({"t": [tables.write(spark.range(2).selectExpr("int(id) x"), "t/a")], "u": []})
    tables.commit({"t": [*tables.folders()["t"], tables.write(spark.range(3).selectExpr("int(id) x"), "t/b")]})
    assert tables.read("t", "x int").count() == 5 and set(tables.folders()) == {"t", "u"}
    assert os.path.isdir(tmp_path / "log")
