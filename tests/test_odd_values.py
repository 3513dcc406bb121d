"""Odd text, late files and missing columns in the raw exports; all rows are made up for the tests."""

import os
import time

import pytest
from pyspark.sql import functions as F

from ordermart.functions import parse_number, parse_timestamp
from ordermart.operators.numbering import partitions_for
from ordermart.plans import analytics, quality, star
from ordermart.schemas import RAW_COLUMNS
from ordermart.sources.csv_files import read_raw_csv
from ordermart.sources.raw import MissingRawTable, RawTables
from ordermart.streaming.landing import raw_stream
from tests.rows import build_from, line, order


def test_line_ends_and_endless_numbers_become_null(spark):
    numbers = spark.createDataFrame([("12\u0085",), ("12 ",), ("1e400",), ("-1e400",), ("12\n",)], "s string")
    assert [r[0] for r in numbers.select(parse_number("s")).collect()] == [None, None, None, None, 12.0]
    times = spark.createDataFrame([("2020-01-01 10:00:00\n",), ("2020-01-01 10:00:00\u0085",)], "s string")
    assert [r[0] for r in times.select(parse_timestamp("s")).collect()] == [None, None]


def test_column_types_report_what_became_null(spark):
    b = build_from(spark, {"raw_orders": [order("a", purchase="2020-01-01 10:00:00\n")], "raw_order_items": [line("a", price="1e400")]})
    found = {(r["column_name"], r["bad_value"]) for r in quality.check_column_types(b).collect()}
    assert found == {("order_purchase_timestamp", "2020-01-01 10:00:00\n"), ("price", "1e400")}


def test_a_huge_coordinate_does_not_stop_the_location_table(spark):
    def point(city, lat):
        return {
            "geolocation_zip_code_prefix": "01046", "geolocation_lat": lat, "geolocation_lng": "1",
            "geolocation_city": city, "geolocation_state": "SP",
        }

    b = build_from(spark, {"raw_geolocation": [point("a", "1e25"), point("a", "0"), point("b", "2"), point("b", "3")]})
    assert {r["city"]: r["avg_lat"] for r in star.dim_geolocation(b).collect()} == {"a": 5e24, "b": 2.5}


def test_parquet_export_without_a_column_is_refused(spark, tmp_path):
    columns = [c for c in RAW_COLUMNS["raw_order_payments"] if c != "payment_value"]
    spark.createDataFrame([("x",) * len(columns)], ", ".join(f"{c} string" for c in columns)).write.parquet(
        str(tmp_path / "raw_order_payments.parquet")
    )
    with pytest.raises(MissingRawTable, match="payment_value"):
        RawTables.from_parquet(spark, str(tmp_path))["raw_order_payments"]


def test_missing_value_words_in_csv_are_null(spark, tmp_path):
    (tmp_path / "my_sellers.csv").write_text(
        'seller_state,seller_id,seller_city,seller_zip_code_prefix\nSP,NA,NULL,"None"\n"",a, NA,nan\n'
    )
    rows = read_raw_csv(spark, str(tmp_path), "raw_sellers").collect()
    assert [(r["seller_id"], r["seller_city"], r["seller_zip_code_prefix"], r["seller_state"]) for r in rows] == [
        (None, None, None, "SP"),
        ("a", " NA", None, None),
    ]


def test_streams_read_files_much_older_than_the_newest(spark, tmp_path):
    folder = tmp_path / "raw_sellers"
    ddl = ", ".join(f"{c} string" for c in RAW_COLUMNS["raw_sellers"])
    for name in ("new", "old"):
        spark.createDataFrame([(name,) * 4], ddl).coalesce(1).write.mode("append").parquet(str(folder))
        if name == "new":
            recent = set(os.listdir(folder))
    month_ago = time.time() - 40 * 86400
    for file in set(os.listdir(folder)) - recent:
        os.utime(folder / file, (month_ago, month_ago))

    def read_once() -> set:
        query = (
            raw_stream(spark, str(tmp_path), "raw_sellers", max_files_per_trigger=1)
            .writeStream.format("parquet").option("path", str(tmp_path / "out"))
            .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return {r["seller_id"] for r in spark.read.parquet(str(tmp_path / "out")).collect()}

    assert read_once() == {"new", "old"}


def test_inputs_without_statistics_get_few_partitions(spark):
    keys = spark.createDataFrame(spark.sparkContext.parallelize([("a", "b")]), "a string, b string").select("a").distinct()
    assert partitions_for(keys) <= 64


def _review(rid, oid, score="5", created="2020-01-01 00:00:00", answered=None, text=None):
    return {
        "review_id": rid, "order_id": oid, "review_score": score, "review_comment_title": None,
        "review_comment_message": text, "review_creation_date": created, "review_answer_timestamp": answered,
    }


def test_review_response_days(spark):
    reviews = [
        _review("r1", "a", answered="2020-01-01 23:00:00"),  # 0 days
        _review("r1", "b", answered="2020-01-01 23:00:00"),  # the same review, shared by two orders
        _review("r2", "a", answered="2020-01-04 01:00:00"),  # 3 days
        _review("r3", "a", created=None, answered="2020-01-04 01:00:00"),
        _review("r4", "a"),
        _review("r5", "gone", answered="2020-01-04 01:00:00"),
    ]
    b = build_from(spark, {"raw_orders": [order("a"), order("b")], "raw_order_reviews": reviews})
    assert [tuple(r) for r in analytics.review_response_days(b).collect()] == [("2020-01", 3, 1.5, 1.5)]


def test_seller_concentration(spark):
    lines = [line("a", sid=f"s{k}", price="10", freight="0") for k in range(10)] + [line("a", sid="s0", price="90", freight="0")]
    lines.append(line("a", sid="s10", price="10", freight="0"))
    b = build_from(spark, {"raw_orders": [order("a")], "raw_order_items": lines})
    # Eleven sellers: one is the top 1%, two are the top 10%; 100 and 110 of 200.
    assert [tuple(r) for r in analytics.seller_concentration(b).collect()] == [("2020-01", 11, 200.0, 50.0, 55.0)]


def test_review_words(spark):
    reviews = [
        _review("r1", "a", "1", text="Ruim, RUIM! ótimo2x"),
        _review("r1", "b", "1", text="Ruim, RUIM! ótimo2x"),
        _review("r2", "a", "4", text="ruim\notimo"),
        _review("r3", "a", "x", text="otimo só"),
    ]
    found = {r["word"]: tuple(r)[1:] for r in analytics.review_words(build_from(spark, {"raw_order_reviews": reviews})).collect()}
    assert found == {
        "ruim": (2, 2.5, 50.0), "ótimo": (1, 1.0, 100.0), "x": (1, 1.0, 100.0), "otimo": (2, 4.0, 0.0), "só": (1, None, None),
    }
