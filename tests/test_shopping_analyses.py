"""Baskets, freight by distance, address history and revenue forecasts."""

import datetime

import pytest

from ordermart import jobs
from ordermart.plans import baskets, distances, forecast, person_history
from tests.compare import assert_same_rows
from tests.conftest import raw_folders
from tests.rows import build_from, customer, line, order, product, seller


@pytest.mark.parametrize("folder", raw_folders())
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
        (jobs.freight_by_distance, distances.FREIGHT_BY_DISTANCE_SQL),
        (jobs.dim_person_history, person_history.DIM_PERSON_HISTORY_SQL),
    ],
    ids=["baskets", "distances", "person_history"],
)
def test_same_as_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, folder), folder, sql)


def test_baskets_count_each_product_once(spark):
    lines = [line("o1", "a"), line("o1", "a", item="2"), line("o1", "b"), line("o2", "a"), line("o3", "c"), line("o4", "c")]
    found = baskets.products_bought_together(build_from(spark, {"raw_order_items": lines})).collect()
    assert [tuple(r) for r in found] == [("a", "b", 1, 2, 1, 2.0)]


def test_distance_bands(spark):
    point = lambda z, lat, lng: {"geolocation_zip_code_prefix": z, "geolocation_lat": lat, "geolocation_lng": lng}
    found = distances.freight_by_distance(
        build_from(
            spark,
            {
                # A degree of latitude is 111.19 km; the point beyond the pole doesn't count.
                "raw_geolocation": [point("02000", "0", "0"), point("01046", "1", "0"), point("01046", "95", "0")],
                "raw_customers": [customer("c1", "u1"), customer("c1", "u1", zip_code="99999"), customer("c2", "u2", zip_code=None)],
                "raw_sellers": [seller("s1")],
                "raw_orders": [order("o1", delivered="2020-01-08 10:00:00"), order("o2", "c2")],
                "raw_order_items": [line("o1", freight="2"), line("o1", freight="4"), line("o2", freight="x"), line("o9")],
            },
        )
    )
    assert {tuple(r) for r in found.collect()} == {(100, 2, 3.0, 3.0), (None, 2, 1.0, None)}


def test_address_history(spark):
    day = lambda d, h=10: f"2020-01-{d:02d} {h}:00:00"
    rows = {
        "raw_customers": [
            customer("c1", "u1", city="santos"),
            customer("c1", "u1", city="santos"),
            customer("c2", "u1", city=None),
            customer("c3", "u1", city="santos"),
        ],
        "raw_orders": [
            order("o1", "c1", day(1)), order("o2", "c3", day(2)), order("o3", "c2", day(2, 11)), order("o4", "c2", day(5)),
            order("o5", "c1", day(5, 12)), order("o6", "c1", None),
        ],
    }
    found = person_history.dim_person_history(build_from(spark, rows)).orderBy("version").collect()
    at = lambda d, h=10: datetime.datetime(2020, 1, d, h)
    assert [(r["version"], r["customer_city"], r["valid_from"], r["valid_to"], r["is_current"], r["orders"]) for r in found] == [
        (1, "santos", at(1), at(2, 11), False, 2),
        (2, None, at(2, 11), at(5, 12), False, 2),
        (3, "santos", at(5, 12), None, True, 1),
    ]


def test_forecast_shares_out_the_recent_level(spark):
    assert forecast.month_after("2020-11", 2) == "2021-01" and forecast.month_after("2020-01", -1) == "2019-12"
    sales = {"o1": ("2019-01", "p1"), "o2": ("2020-06", "p2"), "o3": ("2021-04", "p3"), "o4": ("2021-05", "p2"), "o5": ("2021-06", "p3")}
    rows = {
        "raw_orders": [order(o, purchase=f"{month}-02 10:00:00") for o, (month, _) in sales.items()],
        "raw_order_items": [line(o, pid, price="9", freight="0") for o, (_, pid) in sales.items()],
        "raw_products": [product("p1", "x"), product("p2", "y"), product("p3", "z")],
        "raw_category_translation": [
            {"product_category_name": c, "product_category_name_english": c.upper()} for c in "xyz"
        ],
    }
    found = forecast.forecast_category_revenue(build_from(spark, rows), "2021-05").collect()
    # Six a month lately, of which Y had two thirds over the year; the sale in June is not known yet.
    assert {(r[0], r[1], round(r[2], 6)) for r in found} == {
        (month, *share) for month in ("2021-06", "2021-07", "2021-08") for share in (("X", 0.0), ("Y", 4.0), ("Z", 2.0))
    }
