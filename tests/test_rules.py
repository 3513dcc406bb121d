"""Edge cases of the cleaning, key, measure and report rules, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.functions import (
    display_id,
    parse_number,
    parse_timestamp,
    parse_whole_number,
    round_cents,
    whole_days_between,
)
from ordermart.operators.numbering import dense_keys, number_rows
from ordermart.plans import analytics, marts, quality, reports, star
from tests.rows import build_from, customer, line, order, payment, product, seller


def test_display_ids_number_distinct_keys_in_code_point_order(spark):
    b = build_from(spark, {"raw_orders": [order("b"), order("a"), order("B"), order("a ")],
                           "raw_order_payments": [payment(None, "1"), payment("a", "1")]})
    got = {r["original_id"]: r["display_id"] for r in b.lookup("lookup_order_ids").collect()}
    assert got == {"B": "ORD-000001", "a": "ORD-000002", "a ": "ORD-000003", "b": "ORD-000004"}


def test_display_id_widens_past_six_digits(spark):
    df = spark.createDataFrame([(1234567,), (7,), (None,)], "n long")
    assert [r[0] for r in df.select(display_id("ORD", F.col("n"))).collect()] == ["ORD-1234567", "ORD-000007", None]


def test_numbering_is_dense_and_independent_of_partitions(spark):
    keys = spark.range(0, 5000).select(F.sha1(F.col("id").cast("string")).alias("k"))
    keys = keys.unionByName(keys.limit(100))
    want = sorted(r[0] for r in keys.distinct().collect())
    for parts in (1, 3, 16):
        got = {r["k"]: r["n"] for r in dense_keys(keys, "k", out="n", partitions=parts).collect()}
        assert [got[k] for k in want] == list(range(1, len(want) + 1))
    rows = number_rows(keys, ["k"], out="n", partitions=5)
    assert sorted(r[0] for r in rows.select("n").collect()) == list(range(1, 5101))


def test_number_parsing(spark):
    texts = ["01046", "3.0", "abc", "NaN", " 12", "7e1", "1,5", "", "1d", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(parse_number("s").alias("d"), parse_whole_number("s").alias("i")).collect()
    assert [r["d"] for r in got] == [1046.0, 3.0, None, None, 12.0, 70.0, None, None, None, None]
    assert [r["i"] for r in got] == [1046, 3, None, None, 12, 70, None, None, None, None]


def test_timestamp_parsing(spark):
    texts = ["2018-02-30 00:00:00", "2018-02-28 23:59:59", "17/05/2020 10:00:00", "2020", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [None, dt.datetime(2018, 2, 28, 23, 59, 59), None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_whole_days_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        pairs = [
            ("2017-10-15 00:30:00", "2017-10-16 00:30:00", 1.0),
            ("2020-01-10 10:00:00", "2020-01-10 09:00:00", -1.0),
            ("2020-01-10 10:00:00", "2020-01-11 09:00:00", 0.0),
            ("2020-01-10 10:00:00", "2020-01-11 10:00:00", 1.0),
            ("2018-02-17 23:30:00", "2018-02-18 23:29:59", 0.0),
        ]
        df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
        got = [r[0] for r in df.select(whole_days_between(parse_timestamp("a"), parse_timestamp("b"))).collect()]
        assert got == [p[2] for p in pairs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rounding_halves_to_even_after_scaling(spark):
    # 2.675 * 100 is exactly 267.5 in double precision, so the even neighbour 268 wins.
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_cents(F.col("x"))).collect()] == [0.12, 1.01, 0.55, 2.68]


def test_late_flag_needs_a_whole_day(spark):
    est = "2020-01-20 00:00:00"
    b = build_from(spark, {"raw_orders": [
        order("o1", delivered="2020-01-19 23:00:00", estimated=est),
        order("o2", delivered="2020-01-20 23:00:00", estimated=est),
        order("o3", delivered="2020-01-21 00:00:00", estimated=est),
        order("o4", delivered=None, estimated=est),
    ]})
    got = {
        r["original_order_id"]: (r["late_delivery_days"], r["is_late_delivery"], r["delivery_days"])
        for r in star.fact_orders(b).collect()
    }
    assert got["o1"][:2] == (-1.0, 0) and got["o2"][:2] == (0.0, 0) and got["o3"][:2] == (1.0, 1)
    assert got["o4"] == (None, 0, None)


def _kpis(b):
    return {r["purchase_year_month"]: r for r in marts.monthly_kpis(b).collect()}


def test_kpis_people_payments_and_unknown_customers(spark):
    b = build_from(spark, {
        "raw_customers": [customer("c1", "u1"), customer("c2", "u1")],
        "raw_orders": [order("o1", "c1", status="canceled"), order("o2", "c2"), order("o3", "c9"),
                       order("o4", "c1", purchase="2020-02-30 10:00:00")],
        "raw_order_payments": [payment("o1", "10.00"), payment("o1", "5.50", seq="2"), payment("o3", None)],
    })
    k = _kpis(b)
    assert list(k) == ["2020-01"]
    jan = k["2020-01"]
    assert jan["orders"] == 3 and jan["unique_customers"] == 1 and jan["revenue"] == 15.5
    assert jan["delivered_orders"] == 0 and jan["avg_delivery_days"] is None and jan["late_delivery_pct"] == 0.0
    fo = {r["original_order_id"]: r for r in star.fact_orders(b).collect()}
    assert fo["o3"]["customer_display_id"] is None and fo["o4"]["purchase_year_month"] is None
    assert quality.check_foreign_keys(b).where("child_column = 'customer_display_id'").count() == 0
    base = {r["original_order_id"]: r["total_revenue"] for r in marts.order_report_base(b).collect()}
    assert base == {"o1": 15.5, "o2": 0.0, "o3": 0.0, "o4": 0.0}


def test_repeated_customer_record_repeats_its_orders(spark):
    b = build_from(spark, {
        "raw_customers": [customer("c1", "u1"), customer("c1", "u1")],
        "raw_orders": [order("o1", "c1", delivered="2020-01-08 10:00:00")],
        "raw_order_payments": [payment("o1", "20.00")],
    })
    jan = _kpis(b)["2020-01"]
    assert jan["orders"] == 1 and jan["revenue"] == 40.0 and jan["delivered_orders"] == 2
    pk = quality.check_primary_keys(b).collect()
    assert [(r["table_name"], r["row_count"]) for r in pk] == [("dim_customer", 2)]


def test_orphans_get_ids_and_are_reported(spark):
    b = build_from(spark, {
        "raw_orders": [order("o1")],
        "raw_order_items": [line("o1", pid="p1"), line("o1", pid="p-missing"), line("o2", pid="p1")],
        "raw_order_payments": [payment("o3", "1.00")],
        "raw_products": [product("p1")],
        "raw_sellers": [seller("s1")],
        "raw_category_translation": [("cama", "bed")],
    })
    fk = {
        (r["child_table"], r["child_column"]): (r["key_value"], r["row_count"])
        for r in quality.check_foreign_keys(b).collect()
    }
    ids = {r["original_id"]: r["display_id"] for r in b.lookup("lookup_order_ids").collect()}
    assert fk[("fact_payments", "order_display_id")] == (ids["o3"], 1)
    assert fk[("fact_order_items", "order_display_id")] == (ids["o2"], 1)
    assert ("fact_order_items", "product_display_id") in fk
    sellers = marts.top_sellers_monthly(b).collect()
    products = marts.top_products_monthly(b).collect()
    assert sellers[0]["units_sold"] == 2 and sum(r["units_sold"] for r in products) == 1


def test_null_freight_and_categories(spark):
    b = build_from(spark, {
        "raw_orders": [order("o1")],
        "raw_order_items": [line("o1", pid="p1", sid="s1", freight=None), line("o1", pid="p2", sid="s2")],
        "raw_products": [product("p1", None), product("p2", "mesa")],
        "raw_sellers": [seller("s1"), seller("s2")],
        "raw_category_translation": [("cama", "bed")],
    })
    cats = {r["original_product_id"]: r["product_category_name_english"] for r in star.dim_product(b).collect()}
    assert cats == {"p1": "unknown", "p2": "unknown"}
    s1 = [r for r in marts.top_sellers_monthly(b).collect() if r["seller_display_id"] == "SELL-000001"][0]
    assert s1["revenue"] == 0.0 and s1["units_sold"] == 1


def test_location_with_null_city_dropped(spark):
    b = build_from(spark, {"raw_geolocation": [("01046", "-23.5", "-46.6", None, "SP"), ("01046", "-23,5", "-46.0", "sp", "SP"),
                                               ("01046", "-23.0", "abc", "sp", "SP")]})
    rows = star.dim_geolocation(b).collect()
    assert len(rows) == 1 and rows[0]["avg_lat"] == -23.0 and rows[0]["avg_lng"] == -46.0 and rows[0]["zip_code_prefix"] == 1046


def test_calendar_attributes_and_empty_calendar(spark):
    b = build_from(spark, {"raw_orders": [order("o1", purchase="2017-01-01 05:00:00", estimated="2016-12-31 00:00:00")]})
    rows = {r["date"]: r for r in star.dim_date(b).collect()}
    assert len(rows) == 2
    d = rows[dt.date(2017, 1, 1)]
    assert (d["date_key"], d["quarter"], d["month_name"], d["day_name"], d["week_of_year"], d["is_weekend"], d["year"]) == (
        20170101, "Q1", "January", "Sunday", 52, True, 2017)
    empty = star.dim_date(build_from(spark, {"raw_orders": [order("o1", purchase="junk", estimated=None)]}))
    assert empty.count() == 0 and len(empty.columns) == 11


def test_kpi_trend_takes_six_present_months(spark):
    months = ["2016-09", "2016-10", "2016-12", "2017-01", "2017-02", "2017-03", "2017-04"]
    b = build_from(spark, {"raw_orders": [order(f"o{i}", purchase=f"{m}-05 10:00:00") for i, m in enumerate(months)]})
    got = [r["purchase_year_month"] for r in reports.report_kpi_trend(b, "2017-03").collect()]
    assert got == ["2016-09", "2016-10", "2016-12", "2017-01", "2017-02", "2017-03"]
    assert reports.report_kpi_trend(b, "2015-01").count() == 0


def test_tied_sellers_keep_lower_display_id(spark):
    b = build_from(spark, {
        "raw_orders": [order("o1")],
        "raw_order_items": [line("o1", sid=f"s{i:02d}", price="5.00", freight="0.00") for i in range(12)],
        "raw_sellers": [seller(f"s{i:02d}") for i in range(12)],
    })
    top = reports.report_top_sellers(b, "2020-01").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["seller_display_id"] for r in top] == [f"SELL-{i:06d}" for i in range(1, 11)]
    assert reports.report_top_sellers(b, "1999-01").count() == 0


def test_spelling_variants_and_cohorts(spark):
    b = build_from(spark, {
        "raw_geolocation": [("01046", "1", "1", "são paulo", "SP"), ("01046", "1", "1", "sao paulo", "SP"),
                            ("01046", "1", "1", "sao paulo", "SP"), ("02000", "1", "1", "rio", "RJ")],
        "raw_customers": [customer("c1", "u1"), customer("c2", "u1"), customer("c3", "u2")],
        "raw_orders": [order("o1", "c1", purchase="2020-01-05 10:00:00"), order("o2", "c2", purchase="2020-03-05 10:00:00"),
                       order("o3", "c3", purchase="2020-03-07 10:00:00")],
    })
    v = analytics.geolocation_spelling_variants(b).collect()
    assert [(r["zip_code_prefix"], r["variants"], r["points"], r["cities"]) for r in v] == [(1046, 2, 3, ["sao paulo", "são paulo"])]
    cohorts = {r["cohort_month"]: (r["people"], r["repeat_people"], r["orders"]) for r in analytics.purchase_cohorts(b).collect()}
    assert cohorts == {"2020-01": (1, 1, 2), "2020-03": (1, 0, 1)}


def test_raw_csv_keyword_takes_first_file_and_keeps_comments(spark, scratch_dir):
    import os
    import tempfile

    from ordermart.sources.csv_files import read_raw_csv

    folder = tempfile.mkdtemp(prefix="csv-raw-", dir=scratch_dir)
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
    # Made-up review text with a comma, doubled quotes and a line break.
    with open(os.path.join(folder, "order_reviews (2).csv"), "w", encoding="utf-8") as f:
        f.write("﻿" + header + 'r1,o1,5,,"ok, ""fine""\nthanks",2020-01-01 00:00:00,\n')
    with open(os.path.join(folder, "order_reviews.csv"), "w", encoding="utf-8") as f:
        f.write(header + "r2,o2,4,,,,\n")
    rows = read_raw_csv(spark, folder, "raw_order_reviews").collect()
    assert len(rows) == 1 and rows[0]["review_id"] == "r1"
    assert rows[0]["review_comment_message"] == 'ok, "fine"\nthanks'
    assert rows[0]["review_answer_timestamp"] is None


def test_numbering_splits_a_run_of_identical_rows(spark):
    # One value repeated across a large share of rows must not land in one partition.
    rows = spark.range(0, 3000).select(F.when(F.col("id") < 1500, F.lit("same")).otherwise(F.col("id").cast("string")).alias("k"))
    numbered = number_rows(rows, ["k"], out="n", partitions=6)
    sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 1500
    assert sorted(r[0] for r in numbered.select("n").collect()) == list(range(1, 3001))
    same = sorted(r[0] for r in numbered.where("k = 'same'").select("n").collect())
    # Digits sort before letters, so the 1,500 copies come last.
    assert same == list(range(1501, 3001))
