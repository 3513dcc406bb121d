"""Dense global numbering without a single-partition window.

`row_number()` over an unpartitioned window sends every row to one task. Here
rows are range-partitioned on the sort key (Spark samples the key to pick
balanced bounds), sorted within each partition, and numbered locally; a
small table of per-partition counts then gives each partition its offset.
The placed rows are written as a table in the shared checkpoint folder
first, so the count pass and the offset pass read the very same positions
even when executors are lost and tasks rerun.

The counts table has one row per partition and group, a size fixed by the
partition count, so it is brought to the driver to compute offsets and then
broadcast; both are safe at any data size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir, remove_run_dir, shuffle_partitions
from ordermart.sources.tables import COMPRESSION

# Target size of one numbering partition; the count follows the data.
TARGET_PARTITION_BYTES_CONF = "ordermart.numbering.targetPartitionBytes"
DEFAULT_TARGET_PARTITION_BYTES = 64 * 1024 * 1024
MAX_PARTITIONS = 100_000

_PART = "__part"
_POS = "__pos"
_TIE = "__tie"
_folders: ContextVar[list[str] | None] = ContextVar("numbering_folders", default=None)


@contextmanager
def working_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that numbering writes within the block, at its end.

    They hold original IDs and texts. Results that are still to be computed read
    them, so everything numbered in the block has to be written in it too.
    """
    folders: list[str] = []
    token = _folders.set(folders)
    try:
        yield
    finally:
        _folders.reset(token)
        for folder in folders:
            remove_run_dir(spark, folder)


def partitions_for(df: DataFrame) -> int:
    """Range partitions for numbering `df`: its estimated size over the target size.

    The estimate is Catalyst's (file sizes scaled by the projected columns), so
    small inputs get one or a few partitions and large ones as many as they
    need, independent of the shuffle-partition setting.
    """
    spark = df.sparkSession
    try:
        target = int(spark.conf.get(TARGET_PARTITION_BYTES_CONF))
    except Exception:
        target = DEFAULT_TARGET_PARTITION_BYTES
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        size = None
    # Inputs without statistics report Long.MaxValue, and what is selected from them
    # a fraction of it; no real table of keys is over a pebibyte.
    if size is None or size >= 2**50:
        return shuffle_partitions(spark)
    return int(min(max(1, -(-size // target)), MAX_PARTITIONS))


def number_rows_with_counts(
    df: DataFrame,
    order_by: list[str],
    out: str = "row_number",
    group: str | None = None,
    partitions: int | None = None,
    tiebreak: bool = True,
    shuffled_by: list[Column] | None = None,
    arrived: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, dict]:
    """`number_rows`, also returning the row count of each group (key None without groups).

    `tiebreak=False` is for keys known to be distinct, such as `dense_keys`.
    Rows can travel in a shorter form: `shuffled_by` then gives the sort key from it, and
    `arrived` the rows to number, made from those of a partition.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or partitions_for(df)
    keys = ([group] if group else []) + list(order_by)
    if tiebreak:
        # Rows equal on every key would all fall into one range partition; a
        # per-row tiebreak lets the range bounds split such a run. It only
        # orders rows that are otherwise equal, and the checkpoint below fixes
        # the outcome.
        df = df.withColumn(_TIE, F.monotonically_increasing_id())
        keys = keys + [_TIE]
    # Position within the partition: monotonically_increasing_id counts rows of
    # a partition in iteration order, which is sorted order right after the sort.
    within = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    dealt = df.repartitionByRange(n, *(shuffled_by or keys))
    placed = (
        (arrived(dealt) if arrived else dealt)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, within)
    )
    # Cut the lineage with a table in the shared checkpoint folder: written by
    # one job (an eager checkpoint() would compute the input twice, once to
    # count and once to save), and read back with partition and position as
    # plain columns, so no later pass depends on how it is partitioned.
    path = f"{checkpoint_dir(spark).rstrip('/')}/ordermart-numbering/{uuid.uuid4().hex}"
    if (folders := _folders.get()) is not None:
        folders.append(path)
    placed.write.parquet(path, compression=COMPRESSION)
    placed = spark.read.parquet(path)
    if tiebreak:
        placed = placed.drop(_TIE)

    gcol = F.col(group) if group else F.lit(None).cast("string")
    # One row per partition and group: bounded by the partition count, not the data.
    counts = (
        placed.groupBy(F.col(_PART), gcol.alias("__group"))
        .agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"))
        .collect()
    )
    offsets, sizes = [], {}
    for row in sorted(counts, key=lambda r: ((r["__group"] or ""), r[_PART])):
        g = row["__group"]
        offsets.append((row[_PART], g, sizes.get(g, 0) - row["__first"]))
        sizes[g] = sizes.get(g, 0) + row["__n"]
    table = spark.createDataFrame(offsets, f"{_PART} int, __group string, __offset long")
    if group:
        joined = placed.join(
            F.broadcast(table), (placed[_PART] == table[_PART]) & (placed[group] == table["__group"])
        ).drop(table[_PART])
    else:
        joined = placed.join(F.broadcast(table.drop("__group")), _PART)
    number: Column = F.col("__offset") + F.col(_POS) + F.lit(1)
    numbered = joined.withColumn(out, number.cast("long")).drop(_PART, _POS, "__offset", "__group")
    return numbered, sizes


def number_rows(
    df: DataFrame,
    order_by: list[str],
    out: str = "row_number",
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds `out`, numbering rows 1..N in `order_by` order (within `group` if given).

    Rows that tie on every `order_by` column get distinct consecutive numbers
    in an unspecified order. The rows are checkpointed; the result is
    deterministic for a given input.
    """
    return number_rows_with_counts(df, order_by, out, group, partitions)[0]


def dense_keys(
    df: DataFrame,
    key: str,
    out: str = "number",
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Distinct non-null values of `key` numbered 1..N in code-point order.

    With `group`, numbering restarts in each group, so several key domains are
    numbered in one shuffle. Duplicates collapse in the map-side partial
    aggregation of `distinct`, so a key held by a third of all rows costs no
    more than any other.
    """
    return dense_keys_with_counts(df, key, out=out, group=group, partitions=partitions)[0]


def dense_keys_with_counts(
    df: DataFrame,
    key: str,
    out: str = "number",
    group: str | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, dict]:
    """`dense_keys`, also returning the number of distinct keys per group."""
    cols = ([group] if group else []) + [key]
    keys = df.where(F.col(key).isNotNull()).select(*cols).distinct()
    return number_rows_with_counts(keys, [key], out=out, group=group, partitions=partitions, tiebreak=False)
