"""Measure expressions shared by the marts, reports and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(c: Column) -> Column:
    """Two decimals, halves to even, scaling in double precision first.

    0.125 gives 0.12 and 0.545 gives 0.55 (0.545 * 100 is 54.50000000000001),
    which neither `round` nor `bround` reproduces. Apply once, after
    aggregating.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def sum_or_zero(c: Column) -> Column:
    """Sum that ignores nulls and is 0.0 when no value is present."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def guarded_percent(part: Column, whole: Column) -> Column:
    """part / whole * 100, and 0.0 when whole is 0 (ANSI division would raise)."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(part.cast("double") / whole * F.lit(100.0))


def late_flag(late_days: Column) -> Column:
    """1 when the delivery came at least one whole day after the estimate, else 0."""
    return F.when(late_days > 0, F.lit(1)).otherwise(F.lit(0))
