"""Integrity checks as jobs that return the offending rows.

No rows means the check passed. Each check is a grouped count, so it runs as
one shuffle over the keys, with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(c: Column) -> Column:
    """A key value as text: dates as YYYY-MM-DD, numbers in decimal."""
    return c.cast("string")


def duplicate_or_null_keys(df: DataFrame, key: str) -> DataFrame:
    """key, row_count for key values that are null or held by more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """key, row_count for non-null child values found in no parent row.

    Child rows are counted per value before the anti join, so the join sees
    one row per distinct value however skewed the child is.
    """
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_key).alias("__pk")).distinct()
    return counts.join(parents, counts[key] == parents["__pk"], "left_anti")


def bad_text_values(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """table_name, column_name, bad_value for every failing cell.

    `checks` pairs a column name with a boolean expression that is true when
    the cell fails. Cells are filtered inside the array before exploding, so
    only failing cells become rows.
    """
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value"), bad.alias("bad"))
            for name, bad in checks
        ]
    )
    failing = F.filter(cells, lambda s: s["bad"])
    return df.select(F.explode(failing).alias("c")).select(
        F.lit(table).alias("table_name"), F.col("c.column_name"), F.col("c.bad_value")
    )
