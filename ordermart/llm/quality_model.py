"""Quality scores of documents from a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and the model is a lookup table per
feature, plus a small grid for each of a few pairs of features. The tables are
learned by boosting shallow trees on one feature at a time, in turn, and then
on pairs. A score is the sum of the looked-up values, passed through the
logistic function, so every decision can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.samples import held_out, labelled_sample
from ordermart.llm.words import Words, blocks, mix

FEATURES = [
    "words",
    "word_bytes",
    "longest_word",
    "upper_case",
    "digits",
    "marks",
    "exclamations",
    "other_punctuation",
    "beyond_ascii",
    "line_breaks",
    "distinct_words",
    "repeated_neighbours",
]
SAMPLE_ROWS = 10_000
KEEP_FROM = 0.3


def text_features(words: Words) -> np.ndarray:
    """One row of FEATURES per text; shares are of the text's bytes or words. Empty texts have zeros."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[ord("0") : ord("9") + 1] = 2
    kinds[[ord(c) for c in "#*$%&|<>"]] = 3
    kinds[ord("!")] = 4
    kinds[[ord(c) for c in "\"'(),-./:;=?@[\\]^_`{}~+"]] = 5
    kinds[128:] = 6
    kinds[ord("\n")] = 7
    texts = len(words.offsets) - 1
    sizes = np.diff(words.offsets)
    spread = np.repeat(np.arange(texts, dtype=np.int64) * 8, sizes) + kinds[words.data]
    shares = np.bincount(spread, minlength=texts * 8).reshape(texts, 8)[:, 1:] / np.maximum(sizes, 1)[:, None]

    out = np.zeros((texts, len(FEATURES)))
    owner, count = words.texts, np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    out[:, 0] = words.counts
    out[:, 1] = np.bincount(owner, lengths, texts) / count
    np.maximum.at(out[:, 2], owner, lengths)
    out[:, 3:10] = shares
    hashes = words.hashes()
    found = np.sort(mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))) << np.uint64(21) | owner.astype(np.uint64))
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    out[:, 10] = np.bincount((found[new] & np.uint64((1 << 21) - 1)).astype(np.int64), minlength=texts) / count
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    out[:, 11] = np.bincount(owner[same], minlength=texts) / count
    return out


def _best_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over ordered bins: Newton steps per bin, from sums of gradients and weights."""
    bins = len(gradient)
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    first, last = np.triu_indices(bins + 1)
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    best = np.argmax(gain(0, first) + gain(first, last) + gain(last, bins))
    out = np.zeros(bins)
    for a, b in ((0, first[best]), (first[best], last[best]), (last[best], bins)):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return out


def _best_quarters(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree that cuts each of two features once: Newton steps on the grid."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(s):
        low = s[:-1, :-1]
        return [low, s[:-1, -1:] - low, s[-1:, :-1] - low, s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + low]

    gains = sum(a**2 / (b + 1.0) for a, b in zip(quarters(g), quarters(h)))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    steps = [a[i, j] / (b[i, j] + 1.0) for a, b in zip(quarters(g), quarters(h))]
    out = np.empty_like(gradient, dtype=float)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = steps
    return out


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]  # bin borders of each feature
    coarse: list[np.ndarray]  # fewer borders, for pairs
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, k], side="right")]
        for (i, j), grid in zip(self.pairs, self.grids):
            total += grid[
                np.searchsorted(self.coarse[i], features[:, i], side="right"),
                np.searchsorted(self.coarse[j], features[:, j], side="right"),
            ]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.1
) -> AdditiveModel:
    """Cyclic boosting: every round adds one shallow tree to each feature's table, then the same for pairs.

    Without rows every score is one half; with labels of one kind only,
    scores lean to that kind.
    """
    cuts = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
    edges, coarse = cuts(32), cuts(8)
    start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(edges, coarse, start, [np.zeros(len(e) + 1) for e in edges], [], [])
    if not len(labels):
        return model
    score = np.full(len(labels), start)

    def slopes(cell: np.ndarray, shape: tuple) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        size = int(np.prod(shape))
        return np.bincount(cell, labels - p, size).reshape(shape), np.bincount(cell, p * (1 - p), size).reshape(shape)

    bins = [np.searchsorted(e, x, side="right") for e, x in zip(edges, features.T)]
    for _ in range(rounds):
        for cell, table in zip(bins, model.tables):
            step = rate * _best_tree(*slopes(cell, table.shape))
            table += step
            score += step[cell]

    few = [np.searchsorted(e, x, side="right") for e, x in zip(coarse, features.T)]
    grids = {}
    for i, j in combinations(range(features.shape[1]), 2):
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        if min(shape) > 1:
            cell = few[i] * shape[1] + few[j]
            g, h = slopes(cell, shape)
            grids[i, j] = (float((g**2 / (h + 1)).sum()), cell, shape)
    model.pairs = sorted(grids, key=lambda p: -grids[p][0])[:pairs]
    model.grids = [np.zeros(grids[p][2]) for p in model.pairs]
    for _ in range(rounds // 3):
        for p, grid in zip(model.pairs, model.grids):
            step = rate * _best_quarters(*slopes(grids[p][1], grid.shape))
            grid += step
            score += step.ravel()[grids[p][1]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fits the model on a bounded sample of labelled documents; only their features reach Spark's driver."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                features = pa.array(list(text_features(words)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column("label"), features], ["label", "features"])

    sample = labelled_sample(docs, labels, "quality", sample_rows).select("text", "label")
    rows = sample.mapInArrow(work, "label int, features array<double>").collect()
    features = np.array([r["features"] for r in rows]).reshape(len(rows), len(FEATURES))
    order = np.lexsort(features.T)
    return fit_additive_model(features[order], np.array([r["label"] for r in rows], dtype=float)[order])


def quality_scores(docs: DataFrame, model: AdditiveModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; null texts are scored as empty ones."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                scores = pa.array(model.scores(text_features(words)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, score double"
    )
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, model: AdditiveModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of `docs`, with all their columns, that score at least `keep_from`."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                yield rows.filter(pa.array(model.scores(text_features(words)) >= keep_from))

    return docs.mapInArrow(work, docs.schema)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_scores(docs, model)
