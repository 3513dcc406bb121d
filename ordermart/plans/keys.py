"""Readable surrogate keys.

Six lookups map each raw hash ID to a display ID such as ORD-000001: the
distinct non-null IDs of a domain numbered from 1 in code-point order. The
order, product and seller domains also take the IDs that child tables name,
so an orphan line still gets an order ID (and the reference check reports it).
All six are numbered in one range-partitioned pass (see
`ordermart.operators.numbering`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ids import packed_id, unpacked_id
from ordermart.operators.numbering import number_rows_with_counts

# Lookup name -> (display prefix, [(raw table, ID column), ...]).
LOOKUP_DOMAINS: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "lookup_order_ids": (
        "ORD",
        [
            ("raw_orders", "order_id"),
            ("raw_order_items", "order_id"),
            ("raw_order_payments", "order_id"),
            ("raw_order_reviews", "order_id"),
        ],
    ),
    "lookup_customer_ids": ("CUST", [("raw_customers", "customer_id")]),
    "lookup_customer_unique_ids": ("UCUST", [("raw_customers", "customer_unique_id")]),
    "lookup_product_ids": ("PROD", [("raw_products", "product_id"), ("raw_order_items", "product_id")]),
    "lookup_seller_ids": ("SELL", [("raw_sellers", "seller_id"), ("raw_order_items", "seller_id")]),
    "lookup_review_ids": ("REV", [("raw_order_reviews", "review_id")]),
}


def lookup_domain(raw, names: list[str]) -> DataFrame:
    """(lookup, original_id) for every ID of the named domains, repeats included."""
    parts = []
    for name in names:
        _, sources = LOOKUP_DOMAINS[name]
        for table, column in sources:
            parts.append(
                raw[table].select(F.lit(name).alias("lookup"), F.col(column).alias("original_id"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns that name few things in many rows; repeats collapse before these are sorted.
_OFTEN_REPEATED = [("raw_order_items", "product_id"), ("raw_order_items", "seller_id")]


def number_lookups(raw, names: list[str]) -> tuple[DataFrame, dict]:
    """(lookup, original_id, number) for the named lookups, and each lookup's size.

    IDs travel packed, and are unpacked where they are sorted, as numbers follow their text.
    """
    parts: dict[bool, DataFrame] = {}
    for name in names:
        for table, column in LOOKUP_DOMAINS[name][1]:
            often = (table, column) in _OFTEN_REPEATED
            ids = raw[table].where(F.col(column).isNotNull()).select(F.lit(name).alias("lookup"), packed_id(F.col(column)).alias("id"))
            parts[often] = parts[often].unionByName(ids) if often in parts else ids
    if True in parts:
        parts[True] = parts[True].distinct()
    found = reduce(DataFrame.unionByName, parts.values())
    text = unpacked_id(F.col("id"))
    return number_rows_with_counts(
        found,
        ["original_id"],
        out="number",
        group="lookup",
        tiebreak=False,
        shuffled_by=[F.col("lookup"), text],
        # Equal IDs are in one partition by now, so this shuffles nothing.
        arrived=lambda ids: ids.select("lookup", text.alias("original_id")).distinct(),
    )
