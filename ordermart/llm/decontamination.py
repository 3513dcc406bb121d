"""Finds benchmark items inside documents: size-partitioned MinHash containment search, then an exact check.

A test item is short and a document may be long, so the two are never alike as
wholes. Items are therefore partitioned by size. For each size class, documents
are cut into windows twice as long as the class's largest item, each half a
window apart, so that some window holds any copy of an item whole and is like
it in size. Window and item have `HASHES` MinHash values each; an equal value
makes the document a candidate. Classes reach from one size to at most a quarter
more, so a window that holds four fifths of an item's shingles has 8 in 27 of
all shingles of both in common, and goes unnoticed less than once in a million
times. That is for items whose shingles are all different; what an item repeats
at its end is left out of the search.

For every candidate the share of the item's distinct shingles that the whole
document contains is then counted exactly, on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.words import Words, blocks, mix, normal_table

HASHES = 40
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Items that go to all tasks at a time: about 40 MB with their signatures.
ITEMS_AT_ONCE = 20_000

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the first of each text's (and the number of all)."""
    at, hashes = words.runs(words.hashes(), size)
    return hashes, np.searchsorted(at, words.firsts)


def size_class(shingles: int) -> int:
    """The number of shingles of the largest item in the class of an item with this many."""
    largest = 1
    while largest < shingles:
        largest = max(largest + 1, largest * 5 // 4)
    return largest


def _exact_shingles(words: Words, text: int, size: int) -> set[bytes]:
    first, last = words.firsts[text], words.firsts[text + 1]
    data = words.data.tobytes()
    found = [data[a:b] for a, b in zip(words.starts[first:last], words.ends[first:last])]
    return {b" ".join(found[k : k + size]) for k in range(len(found) - size + 1)}


class ItemIndex:
    """MinHash values and exact shingles of a block of items, by size class."""

    def __init__(self, items: list[tuple[int, str | None]], size: int):
        batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
        self.size, self.shingles = size, {}
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        start = 0
        for rows, words in blocks(batch, "text", normal_table()):
            hashes, firsts = _shingles(words, size)
            for k in range(rows.num_rows):
                own = hashes[firsts[k] : firsts[k + 1]]
                if len(own):
                    self.shingles[start + k] = _exact_shingles(words, k, size)
                    new = int(np.unique(own, return_index=True)[1].max()) + 1  # all later ones are repeats
                    found.setdefault(size_class(new), []).append(
                        (np.array([mix(own * s).min() for s in _SEEDS]), start + k)
                    )
            start += rows.num_rows
        self.ids = [i for i, _ in items]
        # For each class and hash function: the values in order, and whose they are.
        self.classes = {}
        for c, signed in found.items():
            values, owners = np.array([v for v, _ in signed]), np.array([i for _, i in signed])
            order = np.argsort(values, axis=0)
            # Most values of documents are told apart by their last 16 bits alone.
            endings = np.zeros((HASHES, 1 << 16), dtype=bool)
            endings[np.arange(HASHES), values & np.uint64(0xFFFF)] = True
            self.classes[c] = [(values[order[:, h], h], owners[order[:, h]], endings[h]) for h in range(HASHES)]

    def candidates(self, hashes: np.ndarray, firsts: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs with an equal MinHash value in some window."""
        out = set()
        if not len(hashes):
            return out
        counts, windows = np.diff(firsts), {}
        for half in self.classes:
            halves = -(-counts // half)
            owner = np.repeat(np.arange(len(counts)), halves)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(halves) - halves, halves)
            windows[half] = owner, firsts[owner] + place * half, np.flatnonzero(owner[1:] == owner[:-1])
        for h, seed in enumerate(_SEEDS):
            valued = mix(hashes * seed)
            for half, index in self.classes.items():
                # Minima of half windows, then of each two that follow each other.
                owner, begins, same = windows[half]
                least = np.minimum.reduceat(valued, begins)
                joined = least.copy()
                joined[same] = np.minimum(least[same], least[same + 1])
                values, owners, endings = index[h]
                met = np.flatnonzero(endings[joined & np.uint64(0xFFFF)])
                low, high = (np.searchsorted(values, joined[met], side=side) for side in ("left", "right"))
                for k in np.flatnonzero(high > low):
                    out.update((int(owner[met[k]]), int(i)) for i in owners[low[k] : high[k]])
        return out


def contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, item_id, containment) for each document and item of which it contains enough.

    `docs` has doc_id and text, `items` item_id and text. Words are compared
    without case and ASCII punctuation. containment is the share of the item's
    distinct shingles found in the document. Null texts and texts shorter than
    a shingle match nothing. Items go through the tasks in blocks of bounded
    size, so any number of them can be searched.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, containment double"

    def search(block: list[tuple[int, str | None]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, shingle_words)
            for batch in batches:
                for rows, words in blocks(batch, "text", normal_table()):
                    found, text, own = [], None, set()
                    for k, item in sorted(index.candidates(*_shingles(words, shingle_words))):
                        if k != text:
                            text, own = k, _exact_shingles(words, k, shingle_words)
                        wanted = index.shingles[item]
                        if (share := len(wanted & own) / len(wanted)) >= containment:
                            found.append((rows.column("doc_id")[k].as_py(), index.ids[item], share))
                    columns = list(zip(*found)) or [(), (), ()]
                    types = (pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=t) for c, t in zip(columns, types)], ["doc_id", "item_id", "containment"]
                    )

        return docs.mapInArrow(work, schema)

    found, block = spark.createDataFrame([], schema), []
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS_AT_ONCE:
            found, block = found.union(search(block)), []
    return found.union(search(block)) if block else found


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that contain none of `items`."""
    found = contained_items(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the benchmark table that documents contain."""
    return contained_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
