"""Freight and delivery time against the distance from seller to customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_number, parse_whole_number
from ordermart.plans.build import Build
from ordermart.plans.clean import CLEAN_TABLES_SQL, sql_number, sql_whole_number

EARTH_RADIUS_KM = 6371
BAND_KM = 100


def zip_places(raw_geolocation: DataFrame) -> DataFrame:
    """zip_code_prefix with the mean lat and lng of its points; points off the globe don't count."""
    points = raw_geolocation.select(
        parse_whole_number("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        parse_number("geolocation_lat").alias("lat"),
        parse_number("geolocation_lng").alias("lng"),
    )
    valid = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180) & F.col("zip_code_prefix").isNotNull()
    return points.where(valid).groupBy("zip_code_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def placed_at_lowest_zip(records: DataFrame, key: str, places: DataFrame, out: str) -> DataFrame:
    """One place per key: that of the lowest zip that has one, where records differ."""
    zips = records.select(key, "zip_code_prefix").join(places, "zip_code_prefix")
    return zips.groupBy(key).agg(F.min(F.struct("zip_code_prefix", "lat", "lng")).alias(out))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def freight_by_distance(b: Build) -> DataFrame:
    """Per 100 km between seller and customer: order lines, mean freight and mean delivery days.

    Lines without an order, or without a place at either end, form the band null.
    """
    places = zip_places(b.raw["raw_geolocation"])
    customers = placed_at_lowest_zip(b.customers(), "original_customer_id", places, "customer")
    sellers = placed_at_lowest_zip(b.sellers(), "original_seller_id", places, "seller")
    orders = (
        b.orders()
        .select("original_order_id", "original_customer_id", "delivery_days")
        .join(customers, "original_customer_id", "left")
        .drop("original_customer_id")
    )
    lines = (
        b.items()
        .select("original_order_id", "original_seller_id", "freight_value")
        .join(orders, "original_order_id", "left")
        .join(sellers, "original_seller_id", "left")
    )
    km = great_circle_km(F.col("seller.lat"), F.col("seller.lng"), F.col("customer.lat"), F.col("customer.lng"))
    # least() passes over nulls, so a missing place has to be asked for.
    known = F.col("seller").isNotNull() & F.col("customer").isNotNull()
    band = F.when(known, (F.floor(km / BAND_KM) * BAND_KM).cast("int"))
    return lines.groupBy(band.alias("distance_from_km")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


# The same in DuckDB SQL over the raw tables, to test the job; distances by the law of cosines for vectors.
FREIGHT_BY_DISTANCE_SQL = CLEAN_TABLES_SQL + f""",
g AS (SELECT {sql_whole_number('geolocation_zip_code_prefix')} AS zip, {sql_number('geolocation_lat')} AS lat,
    {sql_number('geolocation_lng')} AS lng FROM raw_geolocation),
place AS (SELECT zip, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng FROM g
  WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND zip IS NOT NULL GROUP BY zip),
cz AS (SELECT original_customer_id, min(zip) AS zip FROM c JOIN place ON zip = zip_code_prefix GROUP BY ALL),
lines AS (
  SELECT freight_value, delivery_days, 2 * asin(least(1, sqrt(
      pow(cos(x.lat) * cos(x.lng) - cos(y.lat) * cos(y.lng), 2)
      + pow(cos(x.lat) * sin(x.lng) - cos(y.lat) * sin(y.lng), 2) + pow(sin(x.lat) - sin(y.lat), 2)) / 2))
    * 6371 AS km, x.zip IS NOT NULL AND y.zip IS NOT NULL AS known
  FROM i LEFT JOIN o USING (original_order_id) LEFT JOIN cz USING (original_customer_id) LEFT JOIN place x ON x.zip = cz.zip
    LEFT JOIN s USING (original_seller_id) LEFT JOIN place y ON y.zip = s.zip_code_prefix)
SELECT CASE WHEN known THEN CAST(floor(km / 100) * 100 AS INTEGER) END AS distance_from_km, count(*) AS lines,
  avg(freight_value) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM lines GROUP BY ALL
"""
