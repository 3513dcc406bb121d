"""Columns that are computed once, wherever later expressions use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns as plain values.

    The optimizer may merge a select into what follows it, and then compute a
    column again for each mention, in a lambda even for each element. It
    doesn't merge a generator, here one that gives a single row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
