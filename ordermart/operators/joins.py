"""Joins against lookup tables whose size is known.

A lookup (original ID to display ID) has one row per key. When its row count
is under a limit it is broadcast, which also removes any skew from a hot key
on the fact side. Above the limit it is joined by shuffle, and adaptive
execution's skew-join handling splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import broadcast_row_limit, new_run_dir
from ordermart.sources.tables import write_parquet_table


def attach_by_key(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    take: dict[str, str],
    lookup_rows: int | None,
    how: str = "left",
) -> DataFrame:
    """Adds lookup columns (`take`: lookup column -> new name) matched on one key.

    `lookup` must hold each `lookup_key` at most once, so no row multiplies.
    `lookup_rows` is its exact row count, or None when unknown (then no
    broadcast is forced and adaptive execution decides from runtime sizes).
    """
    side = lookup.select(
        F.col(lookup_key).alias("__lk"), *[F.col(src).alias(dst) for src, dst in take.items()]
    )
    limit = broadcast_row_limit(df.sparkSession)
    if lookup_rows is not None and lookup_rows <= limit:
        side = F.broadcast(side)
    joined = df.join(side, df[key] == side["__lk"], how)
    return joined.drop("__lk")


def exceptions(keys: DataFrame) -> DataFrame:
    """Keys that few rows of a large table have, such as those that break a rule.

    They are stored and counted first. If they are few indeed they are broadcast, so
    a join with them leaves the large table where it is instead of shuffling it.
    """
    spark = keys.sparkSession
    path = new_run_dir(spark, "exceptions")
    write_parquet_table(keys, path)
    found = spark.read.schema(keys.schema).parquet(path)
    return F.broadcast(found) if found.count() <= broadcast_row_limit(spark) else found
