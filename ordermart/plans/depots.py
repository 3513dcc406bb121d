"""Where to place depots so that orders have the shortest way to their customers.

Orders are first counted per zip prefix. Prefixes have five digits, so however many
orders there are, at most 100,000 places remain to choose from; that summary is
what every search task gets. Searches from many random starts run side by side, as one
alone may end in a poor arrangement, and the best of all is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.build import Build
from ordermart.plans.distances import great_circle_km, placed_at_lowest_zip, zip_places
from ordermart.session import new_run_dir

STARTS = 32
# Places tried at a time: the members of a region next to its centre, or random ones elsewhere.
CANDIDATES = 100
DEPOT_DDL = "zip_code_prefix int, latitude double, longitude double"


def orders_by_place(b: Build) -> DataFrame:
    """zip_code_prefix, lat, lng and the orders of customers there, for every zip that has a place."""
    places = zip_places(b.raw["raw_geolocation"])
    customers = placed_at_lowest_zip(b.customers(), "original_customer_id", places, "customer")
    orders = b.orders().select("original_customer_id").join(customers, "original_customer_id")
    counted = orders.groupBy(F.col("customer.zip_code_prefix")).agg(F.count("*").alias("orders"))
    return places.join(counted, "zip_code_prefix", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between all unit vectors of a and b."""
    return np.arccos(np.clip(a @ b.T, -1, 1))


def _best_member(points: np.ndarray, weights: np.ndarray) -> int:
    """The member of a region with the least weighted distance to all others."""
    if not weights.any():
        return 0
    centre = weights @ points
    for _ in range(20):  # towards the point of least distance, which may be no member
        pull = weights / np.maximum(np.linalg.norm(points - centre / max(np.linalg.norm(centre), 1e-12), axis=1), 1e-6)
        centre = pull @ points
    near = np.argsort(-(points @ centre), kind="stable")[:CANDIDATES]
    return int(near[np.argmin(weights @ _angles(points, points[near]))])


def _settled(points: np.ndarray, weights: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, float]:
    """In turn gives each point to its nearest depot and moves each depot to the best place of its region, while that helps."""
    best, total = chosen, np.inf
    while True:
        angles = _angles(points, points[chosen])
        now = float(weights @ angles.min(axis=1))
        if now >= total * (1 - 1e-9):
            return best, total
        best, total = chosen, now
        region = angles.argmin(axis=1)
        region[chosen] = np.arange(len(chosen))  # also where two depots share a place
        members = [np.flatnonzero(region == i) for i in range(len(chosen))]
        chosen = np.array([m[_best_member(points[m], weights[m])] for m in members])


def search_depots(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> tuple[np.ndarray, float]:
    """Positions of k different points, and the weighted sum of angles from all points to the nearest.

    Starts with points far apart and lets them settle. Then a depot may give way to
    a random place elsewhere, which gets arrangements out of dead ends.
    """
    random, chosen = np.random.default_rng(seed), np.empty(0, dtype=int)
    odds = weights.astype(float)
    while len(chosen) < k:
        odds[chosen] = 0
        if not odds.any():
            odds = np.ones(len(points))
            odds[chosen] = 0
        chosen = np.append(chosen, random.choice(len(points), p=odds / odds.sum()))
        odds = weights * _angles(points, points[chosen]).min(axis=1)
    best, total = _settled(points, weights, chosen)
    while len(others := np.setdiff1d(np.arange(len(points)), best)):
        others = random.permutation(others)[:CANDIDATES]
        angles, new = _angles(points, points[best]), _angles(points, points[others])
        without = [np.delete(angles, i, axis=1).min(axis=1, initial=np.pi) for i in range(k)]
        costs = np.array([weights @ np.minimum(nearest[:, None], new) for nearest in without])
        leaves, comes = np.unravel_index(costs.argmin(), costs.shape)
        moved, now = _settled(points, weights, np.where(np.arange(k) == leaves, others[comes], best))
        if now >= total * (1 - 1e-9):
            break
        best, total = moved, now
    return best, total


def plan_depots(b: Build, k: int = 10, starts: int = STARTS) -> DataFrame:
    """k zip prefixes as depots, with the orders nearest to each and their mean distance in km.

    All places become depots if there are fewer than k. Orders whose customer has
    no place are left out. Equal distances go to the lowest zip.
    """
    spark, path = b.spark, new_run_dir(b.spark, "orders_by_place")
    orders_by_place(b).write.parquet(path)
    stored = spark.read.parquet(path)
    places = stored.orderBy("zip_code_prefix").toPandas()
    lat, lng = np.radians(places["lat"].to_numpy()), np.radians(places["lng"].to_numpy())
    points = np.column_stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])
    weights, k = places["orders"].to_numpy(), min(k, len(places))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                chosen, total = search_depots(points, weights, k, seed)
                yield pd.DataFrame({"seed": [seed], "total": [total], "chosen": [chosen.tolist()]})

    if not k:
        return spark.createDataFrame([], f"{DEPOT_DDL}, orders bigint, avg_distance_km double")
    found = spark.range(0, starts, numPartitions=starts).mapInPandas(search, "seed long, total double, chosen array<int>")
    best = places.iloc[found.orderBy("total", "seed").first()["chosen"]]
    depots = [(int(z), float(y), float(x)) for z, y, x in zip(best["zip_code_prefix"], best["lat"], best["lng"])]
    ways = [
        F.struct(great_circle_km(F.col("lat"), F.col("lng"), F.lit(y), F.lit(x)).alias("km"), F.lit(z).alias("zip_code_prefix"))
        for z, y, x in depots
    ]
    nearest = stored.where("orders > 0").select("orders", F.array_min(F.array(*ways)).alias("way"))
    served = nearest.groupBy("way.zip_code_prefix").agg(
        F.sum("orders").alias("orders"), (F.sum(F.col("orders") * F.col("way.km")) / F.sum("orders")).alias("avg_distance_km")
    )
    return (
        spark.createDataFrame(depots, DEPOT_DDL)
        .join(served, "zip_code_prefix", "left")
        .withColumn("orders", F.coalesce("orders", F.lit(0)))
    )
