"""Top-k selections.

A global top-k is `orderBy(...).limit(k)`, which Spark runs as a per-task
top-k followed by a merge of at most k rows per task. A top-k per group uses
`row_number` over a window partitioned by the group; Spark places a
per-task group limit before the shuffle, so each group ships at most k rows
per task however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in `order` (which must be total), numbered 1..k in `rank`."""
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so an unpartitioned window is bounded here.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of every group in `order`, numbered 1..k per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
