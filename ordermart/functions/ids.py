"""Readable display IDs such as ORD-000001."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_id(prefix: str, number: Column) -> Column:
    """PREFIX-nnnnnn: at least six digits, more when needed (never truncated).

    `format_string` widens past six digits where `lpad` would cut; a null
    number gives a null ID rather than the text 'null'.
    """
    return F.when(number.isNotNull(), F.format_string(f"{prefix}-%06d", number.cast("long")))


def id_number(display_id: Column) -> Column:
    """The number in a display ID."""
    return F.substring_index(display_id, "-", -1).cast("long")


def packed_id(text: Column) -> Column:
    """An original ID as bytes, equal only for equal IDs.

    Exports name most things by hashes in hexadecimal, which take half the space
    as bytes. Other IDs keep their text; the first byte tells which kind it is.
    """
    is_hash = text.rlike(r"\A(?:[0-9a-f]{2})+\z")
    return F.when(is_hash, F.concat(F.expr("X'01'"), F.unhex(text))).otherwise(F.concat(F.expr("X'00'"), text.cast("binary")))


def unpacked_id(packed: Column) -> Column:
    """The original ID that `packed_id` gave."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.expr("X'01'"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
