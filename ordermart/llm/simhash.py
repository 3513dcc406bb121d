"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are 64 bits wide. To find all pairs within `distance` bits, a
fingerprint is cut into distance // 2 + 1 segments: spread over so few
segments, at least one holds no more than one of the differing bits. For each
bit of each segment, the segment with that bit left out is a signature, so two
segments that differ in at most one bit share a signature. Signatures meet by
an equality shuffle; candidates are verified on the whole fingerprint.

Exact copies collapse first: signatures are made per distinct fingerprint. A
signature group yields links that connect it, not all its pairs. A group
beyond `GROUP_ROWS` is dealt out again by signatures of the bits that it leaves
open, which bounds the size of every group at 2**18 fingerprints for a
distance of 3, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.storage import stored

SEED = 42
GROUP_ROWS = 20_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LANES = np.arange(8, dtype=np.int64) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of a text: bit b is set if it is set in more than half of the shingles' hashes.

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64, count=total)
    # How often each byte value stands in each of the eight places, then the bits in those bytes.
    lanes = np.zeros(2048, dtype=np.int64)
    for first in range(0, total, 1 << 16):
        octets = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        lanes += np.bincount((octets + _LANES).ravel(), minlength=2048)
    counts = (lanes.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, simhash) of every row; the 64 bits are held in a signed long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words_per_shingle) for text in batch.column("text")]
            bits = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, simhash long"
    )


def signature_masks(bits: list[int], distance: int) -> dict[int, int]:
    """For each of `bits`, the mask that keeps the rest of its segment."""
    parts = np.array_split(np.array(bits), distance // 2 + 1)
    return {int(b): sum(1 << int(x) for x in part if x != b) for part in parts for b in part}


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _connecting_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of `values` that pairs within `distance` bits connect.

    Each value takes the ones near it out of those still waiting, so a dense
    group costs a few passes, not a pass for each pair.
    """
    left, right, waiting = [], [], values
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            value = reached.pop()
            near = np.bitwise_count(waiting ^ value) <= distance
            if near.any():
                found = waiting[near]
                left.append(np.full(len(found), value))
                right.append(found)
                reached.extend(found)
                waiting = waiting[~near]
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def _link_groups(distance: int, limit: int | None):
    """Reads rows (variant, part, simhash) sorted by group; gives links, and rows of groups beyond `limit`.

    Links have no variant. Fingerprints of an overfull group come as (simhash, simhash, variant).
    """
    first_bits = np.array([part[0] for part in np.array_split(np.arange(64), distance // 2 + 1)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variant, part, value = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        overfull = None
        for batch in _with_end(batches):
            if batch is not None:
                variant = np.concatenate([variant, batch.column("variant").to_numpy()])
                part = np.concatenate([part, batch.column("part").to_numpy()])
                value = np.concatenate([value, batch.column("simhash").to_numpy().view(np.uint64)])
            if not len(value):
                continue
            left, right, passed = [], [], []
            new = np.flatnonzero((variant[1:] != variant[:-1]) | (part[1:] != part[:-1])) + 1
            edges = np.concatenate([[0], new, [len(value)]])
            if batch is not None:  # the last group may go on in the next batch
                edges = edges[:-1]
            starts, sizes = edges[:-1], np.diff(edges)
            if limit and len(starts):
                # Segments that are equal throughout meet under each of their bits; once is enough.
                bit = variant[: edges[-1]]
                ones = np.add.reduceat((value[: edges[-1]] >> bit.astype(np.uint64)) & np.uint64(1), starts)
                needed = np.isin(variant[starts], first_bits) | (ones > 0) & (ones < sizes)
                # The rest of an overfull group may be equal in a bit in which it differs from earlier rows.
                needed[0] |= (variant[0], part[0]) == overfull
                starts, sizes = starts[needed], sizes[needed]
            pairs = starts[sizes == 2]
            near = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= distance]
            left.append(value[near])
            right.append(value[near + 1])
            for first, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                group = value[first : first + size]
                if limit and ((variant[first], part[first]) == overfull or size > limit):
                    passed.append((variant[first], group))
                else:
                    a, b = _connecting_links(group, distance)
                    left.append(a)
                    right.append(b)
            done = edges[-1]
            variant, part, value = variant[done:], part[done:], value[done:]
            if limit and len(value) > limit:
                overfull = (variant[0], part[0])
                passed.append((variant[0], value))
                # A few copies of one row tell the next batch that the group goes on.
                variant, part, value = variant[:1].repeat(3), part[:1].repeat(3), value[:1].repeat(3)
            a, b = np.concatenate(left + [g for _, g in passed]), np.concatenate(right + [g for _, g in passed])
            variants = [None] * sum(map(len, left)) + [int(v) for v, g in passed for _ in range(len(g))]
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(variants, pa.int32())],
                    ["a", "b", "variant"],
                )

    return work


def _with_end(batches):
    yield from batches
    yield None


def _linked(prints: DataFrame, distance: int, limit: int | None) -> DataFrame:
    """Rows (variant, part, simhash) dealt out by signature and linked within each."""
    return prints.repartition("variant", "part").sortWithinPartitions("variant", "part").mapInArrow(
        _link_groups(distance, limit), "a long, b long, variant int"
    )


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Distinct fingerprints (simhash) to links (a, b) that connect all those within `distance` bits."""
    masks = signature_masks(list(range(64)), distance)
    keep = F.array(*[F.lit(_signed(masks[b])) for b in range(64)])
    signed = distinct.select("simhash", F.posexplode(keep).alias("variant", "keep")).select(
        "variant", F.col("simhash").bitwiseAND(F.col("keep")).alias("part"), "simhash"
    )
    found = stored(_linked(signed, distance, GROUP_ROWS), "near-links")
    overfull = found.where("variant is not null").select("variant", F.col("a").alias("simhash")).distinct()
    links = found.where("variant is null").select("a", "b")
    if overfull.isEmpty():
        return links
    # The segment of bit `variant` is settled; the other bits get signatures of their own.
    pairs = []
    for b, mask in masks.items():
        others = [x for x in range(64) if x != b and not mask >> x & 1]
        pairs += [(b, b * 64 + x, _signed(mask | rest)) for x, rest in signature_masks(others, distance).items()]
    spark = distinct.sparkSession
    second = F.broadcast(spark.createDataFrame(pairs, "variant int, finer int, keep long"))  # at most 64 * 64 rows
    finer = overfull.join(second, "variant").select(
        F.col("finer").alias("variant"), F.col("simhash").bitwiseAND(F.col("keep")).alias("part"), "simhash"
    )
    return links.union(_linked(finer, distance, None).select("a", "b"))


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    `docs` has doc_id and text. Documents belong together if a chain of
    fingerprints, each within `distance` bits of the next, joins them;
    component_id is the smallest doc_id of the group. Null and empty texts
    have fingerprint zero and are linked like any other. Rows with a null
    doc_id are kept and never name a group that has other IDs.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(near_links(distinct.select("simhash"), distance))
    rooted = distinct.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_doc", F.coalesce("root", "simhash").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    members = rooted.join(named, "root").select("simhash", "component_id")
    return prints.join(members, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of `docs` whose doc_id is the smallest of its group; rows with a null doc_id stay.

    A row that comes again with its ID and text stays once. If rows share an ID
    but not their text, they stay or go together: they stay if one of them would.
    """
    groups = simhash_groups(docs, words_per_shingle, distance).where(F.col("doc_id").isNotNull())
    ids = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("redundant"), F.count("*").alias("rows"))
    noted = stored(ids.where("redundant or rows > 1").select("doc_id", "redundant"), "near-duplicates")
    kept = docs.join(noted.where("redundant"), "doc_id", "left_anti").select(docs.columns)
    repeated = noted.where("not redundant")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, three differing bits at most."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words_per_shingle=3, distance=3)
