"""Bounded samples of labelled documents, for fitting classifiers.

A model is fitted on at most `limit` labelled documents, chosen by a hash of
their ID, so the choice is even, repeatable and independent of row order. One
document in five is held out: those whose crc32 of doc_id, written as text, is
divisible by 5 are never learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most `limit` documents that are labelled and not held out.

    `labels` has doc_id and the `label` column of 0 and 1; null labels don't
    count, and of contradicting labels the higher one holds.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
