"""Toxicity scores of documents from logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every weight has a learning rate of its
own, and an L1 penalty holds the weights of uninformative features at exactly
zero. What remains is a short list of weights that goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.samples import held_out, labelled_sample
from ordermart.llm.words import Words, blocks, mix, normal_table

HASH_BITS = 20
STEM_BYTES = 5
SAMPLE_ROWS = 10_000
TOXIC_FROM = 0.5


def hashed_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word, word stem, pair of neighbours and pair with one word between, repeats included.

    A stem is a word's first `STEM_BYTES` bytes: insults come with many endings.
    """
    hashes, owner = words.hashes(), words.texts
    stems = replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES)).hashes()
    texts, found = [owner, owner], [hashes, mix(stems)]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        texts.append(owner[gap:][same])
        found.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same])
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class SparseModel:
    """Weights of the features that have one; a feature counts once per text."""

    start: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        dense = np.zeros(1 << HASH_BITS)
        dense[self.features] = self.weights
        texts, found = hashed_features(words)
        used = dense[found] != 0
        once = np.unique(texts[used] << HASH_BITS | found[used])
        total = self.start + np.bincount(once >> HASH_BITS, dense[once & (1 << HASH_BITS) - 1], len(words.offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_ftrl(
    rows: list[tuple[np.ndarray, int]], passes: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 1.0
) -> SparseModel:
    """FTRL-proximal over (distinct features, label) rows, in the order given.

    Without rows every score is one half.
    """
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)  # the last place is the constant term
    penalty = np.full(len(z), l1)
    penalty[-1] = 0

    def weights(at):
        return np.where(
            np.abs(z[at]) <= penalty[at],
            0.0,
            (np.sign(z[at]) * penalty[at] - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2),
        )

    rows = [(np.append(features, 1 << HASH_BITS), label) for features, label in rows]
    for _ in range(passes):
        for at, label in rows:
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope**2
    final = weights(np.arange(len(z)))
    kept = np.flatnonzero(final[:-1])
    return SparseModel(float(final[-1]), kept, final[kept])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SparseModel:
    """Fits the model on a bounded sample of labelled documents; only hashed features reach Spark's driver."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text", normal_table()):
                texts, found = hashed_features(words)
                once = np.unique(texts << HASH_BITS | found)
                ends = np.searchsorted(once >> HASH_BITS, np.arange(1, rows.num_rows))
                packed = [x.astype("<i4").tobytes() for x in np.split(once & (1 << HASH_BITS) - 1, ends)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("label"), pa.array(packed, pa.binary())],
                    ["doc_id", "label", "features"],
                )

    sample = labelled_sample(docs, labels, "toxic", sample_rows).select("doc_id", "text", "label")
    rows = sample.mapInArrow(work, "doc_id long, label int, features binary").collect()
    rows.sort(key=lambda r: int(mix(np.array([r["doc_id"]]).astype(np.uint64))[0]))  # labels well mixed
    return fit_ftrl([(np.frombuffer(r["features"], dtype="<i4").astype(np.int64), r["label"]) for r in rows])


def toxicity_scores(docs: DataFrame, model: SparseModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; null texts are scored as empty ones."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text", normal_table()):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.scores(words))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, score double"
    )
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxic_from).cast("int").alias("predicted"),
    )


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of the documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity_scores(docs, model)
