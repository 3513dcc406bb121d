"""Word positions and hashes of many texts at once, as numpy arrays.

Texts arrive in Arrow batches. A batch is cut into blocks of half a megabyte
(a longer text is a block of its own), and each block is handled as one array
of bytes: words are found by comparing neighbouring bytes, and hashed with
prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays made on the way take up to a hundred times this much memory in each Python worker.
BLOCK_BYTES = 1 << 19

# Words are what the characters 0x20 and 0x09 to 0x0D separate.
SPACES = (0x20, *range(0x09, 0x0E))

_ODD = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; grown as longer texts arrive."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def plain_table() -> np.ndarray:
    """Bytes as they are."""
    return np.arange(256, dtype=np.uint8)


def normal_table() -> np.ndarray:
    """A-Z to a-z, other ASCII characters but letters and digits to spaces."""
    table = np.full(256, 0x20, dtype=np.uint8)
    for first, last in (("0", "9"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[128:] = np.arange(128, 256)
    return table


@dataclass
class Words:
    """Words of the texts of one block, in order."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # first byte of each text, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    firsts: np.ndarray  # first word of each text, and the number of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = len(self.data)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_ODD, size), out=sums[1:])
        inverse = _power_table(_INVERSE, size + 1)
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def runs(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of `length` words within one text."""
        n = len(hashes) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        out = np.zeros(n, dtype=np.uint64)
        for k in range(length):
            out = out * np.uint64(_ODD) + hashes[k : k + n]
        texts = self.texts
        at = np.flatnonzero(texts[:n] == texts[length - 1 :])
        return at, mix(out[at])


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    space = np.zeros(256, dtype=bool)
    space[list(SPACES)] = True
    gap = space[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= gap[:-1]
    after = edge[1:].copy()
    after[:-1] |= gap[1:]
    starts = np.flatnonzero(~gap & before)
    ends = np.flatnonzero(~gap & after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def blocks(batch: pa.RecordBatch, column: str, table: np.ndarray | None = None) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The batch in slices of about BLOCK_BYTES of text, with the words of each; null texts count as empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    sizes = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BLOCK_BYTES, side="right")) - 1)
        part = data[sizes[first] : sizes[last]]
        part = part if table is None else table[part]
        yield batch.slice(first, last - first), find_words(part, sizes[first : last + 1] - sizes[first])
        first = last
