"""Text-to-value parsing for the raw exports, where every column is text.

Invalid text becomes null instead of failing the job, so a single dirty value
never stops a nightly build; `ordermart.plans.quality` reports such values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in plain decimal-point or exponent form, e.g. 12, -3.5, .5, 7e1.
NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# The one timestamp layout the exports use: YYYY-MM-DD HH:MM:SS, no zone.
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Removes surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def parse_number(c: Column | str) -> Column:
    """Text to double; null unless the trimmed text is a decimal or exponent number.

    The pattern check comes first so that forms Spark's cast would accept but the
    exports never mean ('1d', 'Infinity', 'NaN') become null. So do numbers beyond
    the range of a double, such as '1e400'; one of them would make a sum infinite.
    """
    text = strip_spaces(c)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_whole_number(c: Column | str) -> Column:
    """Text to int: parsed as a number, then rounded half to even ('3.0' gives 3).

    Going through double accepts '1.0' and '7e1'; values outside the int range
    become null rather than failing.
    """
    return F.rint(parse_number(c)).try_cast("int")


def parse_timestamp(c: Column | str) -> Column:
    """Text to timestamp_ntz; null unless written YYYY-MM-DD HH:MM:SS as a real time.

    The layout is checked by pattern, and the calendar by the cast, so
    '2020-02-30 10:00:00' and '17/05/2020 10:00:00' are null. No time zone is
    involved at any point.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_bad_number(c: Column | str) -> Column:
    """True for non-null text that `parse_number` turns into null."""
    c = _col(c)
    return c.isNotNull() & parse_number(c).isNull()


def is_bad_timestamp(c: Column | str) -> Column:
    """True for non-null text that `parse_timestamp` turns into null."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()
