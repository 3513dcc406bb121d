"""Ranked lexical search turned round: documents stream through an index of the queries.

Queries are few and documents many, so the inverted index is built over the
queries' terms and sent to all tasks. Each document is cut into terms once; only its
counts of terms that some query has are kept. Then each document's counts go
through the index, which gives its score for all queries at once, and every task
keeps the best documents of each query in a heap of fixed size. The heaps are
merged at the end, so no task ever holds all documents that match a query.

A term weighs more the fewer documents have it, and counts less the longer the
document is compared with the average. Scores are whole numbers, so they don't
depend on the order in which they are added up.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import Stored
from ordermart.llm.words import normal_table
from ordermart.operators.topk import top_k_per_group

BEST = 20
# Query texts that one pass over the documents takes; more are dealt over several passes.
INDEX_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20
# Scores, and additions to them, that a task holds at once.
SCORES = 1 << 21

_TABLE = normal_table().tobytes()


def term_runs(text: str) -> Iterator[list[bytes]]:
    """The text's terms in order, in runs of about a megabyte.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII;
    only A-Z are lower-cased.
    """
    data, at = text.encode().translate(_TABLE), 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK_BYTES)
        end = end if end >= 0 else len(data)
        yield data[at:end].split()
        at = end


class QueryIndex:
    """Terms of some queries, and which queries hold each, how often."""

    def __init__(self, texts: list[str | None]):
        self.size = len(texts)
        postings = defaultdict(list)
        for query, text in enumerate(texts):
            for term, times in Counter(chain.from_iterable(term_runs(text or ""))).items():
                postings[term].append((query, times))
        self.terms = {term: k for k, term in enumerate(postings)}
        self.first = np.cumsum([0, *map(len, postings.values())])
        self.queries, self.times = np.array([p for found in postings.values() for p in found], dtype=np.int64).reshape(-1, 2).T

    def scores(self, documents: np.ndarray, terms: np.ndarray, parts: np.ndarray, count: int) -> np.ndarray:
        """Score of each of `count` documents for each query; `parts` is what a term adds to its document's score."""
        out = np.zeros(count * self.size, dtype=np.int64)
        held = self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(held)
        cuts = np.searchsorted(ends, np.arange(SCORES, ends[-1], SCORES)) if len(ends) else []
        for some in np.split(np.arange(len(terms)), cuts):
            times = held[some]
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = np.repeat(self.first[terms[some]], times) + within
            np.add.at(out, np.repeat(documents[some], times) * self.size + self.queries[at], np.repeat(parts[some], times) * self.times[at])
        return out.reshape(count, self.size)


def count_terms(docs: DataFrame, index) -> DataFrame:
    """(doc_id, n, terms, tf) per document: all its terms counted, and the counts of those that `index` (broadcast) has."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, counts = 0, Counter()
                for run in term_runs(text.as_py() or ""):
                    n += len(run)
                    counts.update(filter(known.__contains__, run))
                rows.append((n, [known[t] for t in counts], list(counts.values())))
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), types)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "terms", "tf"])

    types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, n long, terms array<int>, tf array<int>"
    )


def _best_of_block(docs: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """(query, doc_id, score): for each of `texts`, by position, its best documents of every task."""
    index = docs.sparkSession.sparkContext.broadcast(QueryIndex(texts))
    counted = Stored(count_terms(docs, index), "term-counts")
    total = counted.df.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, length = total[0], total[1] or 0
    weights = np.zeros(len(index.value.terms), dtype=np.int64)
    for term, held_by in counted.df.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by + 1)))
    weights = docs.sparkSession.sparkContext.broadcast(weights)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = index.value, weights.value
        heaps = [[] for _ in range(queries.size)]
        least = np.ones(queries.size, dtype=np.int64)  # scores below can't get into the heap
        step = max(1, SCORES // max(1, queries.size))
        for whole in batches:
            for first in range(0, whole.num_rows, step):
                batch = whole.slice(first, step)
                ids = batch.column("doc_id").to_pylist()
                norms = np.array([75 + 25 * n * documents // length for n in batch.column("n").to_pylist()])
                held = batch.column("terms").value_lengths().to_numpy()
                terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
                row = np.repeat(np.arange(len(ids)), held)
                parts = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * norms[row]))
                scores = queries.scores(row, terms, parts, len(ids))
                for k, query in np.argwhere(scores >= least).tolist():
                    # Of equal scores the smaller ID is better; a null ID comes last.
                    entry = (int(scores[k, query]), float("-inf") if ids[k] is None else -ids[k])
                    heap = heaps[query]
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == best:
                        least[query] = heap[0][0]
        found = [(query, None if i == float("-inf") else -i, score) for query, heap in enumerate(heaps) for score, i in heap]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*found)], ["query", "doc_id", "score"])

    kept = Stored(counted.df.where("size(terms) > 0").mapInArrow(work, "query long, doc_id long, score long"), "best-documents")
    counted.discard()
    return kept.df


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the `best` documents of each row of `items` (item_id, text).

    Only documents with a score above 0 are listed; equal scores are ranked by
    ascending doc_id. Null and empty texts have no terms: as items they find
    nothing, as documents they are never found and don't count as documents.
    Equal rows of `items` count as one, and so do rows with an equal ID: their texts
    are taken together. Repeated documents are ranked each for itself, null document
    IDs last. Items that exceed INDEX_BYTES in all are dealt over several passes.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // INDEX_BYTES) or 1
    out = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        texts = defaultdict(list)
        for item_id, text in block:
            texts[item_id].append(text or "")
        if texts:
            ids = spark.createDataFrame([(q, i) for q, i in enumerate(texts)], "query long, item_id long")
            found = _best_of_block(docs, [" ".join(t) for t in texts.values()], best)
            out = out.unionByName(found.join(F.broadcast(ids), "query").drop("query"))
    ranked = top_k_per_group(out, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents of the documents table for each item of the benchmark table."""
    return best_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
