"""Memory of the text helpers."""

import tracemalloc

import pyarrow as pa

from ordermart.llm.words import blocks


def test_hashing_words_takes_little_memory_however_large_the_batch():
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 50] * 8000})
    tracemalloc.start()
    words = sum(len(found.hashes()) for _, found in blocks(batch, "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 8000 * 250 and peak < 60e6
