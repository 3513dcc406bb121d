"""Calendar expressions: month keys, day counts and date-dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down, as a double.

    23 hours gives 0 and one hour early gives -1. Subtracting two timestamp_ntz
    values gives an exact day-to-second interval that no session time zone
    touches, so the count is the same in every zone, daylight saving included.
    Null when either side is null.
    """
    seconds = (end - start).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(86400)).cast("double")


def year_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp or date; null with it."""
    return F.date_format(ts.cast("date"), "yyyy-MM")


def date_key(d: Column) -> Column:
    """YYYYMMDD as an integer."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def quarter_label(d: Column) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(d, "EEEE")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number: 2017-01-01 is week 52."""
    return F.weekofyear(d)


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday (weekday() counts Monday as 0)."""
    return F.weekday(d) >= 5
