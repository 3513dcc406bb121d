"""Removes passages that an earlier document has already, found with FM-indexes of shards.

A window of `window` words is repeated if its words also stand in a document
with a smaller ID; every word in a repeated window goes.

Searching each document in an index of all others would take a pass over the
corpus per shard. So only passages that can match come together:

1. Of the short word runs in a window, the one with the smallest hash is its
   anchor. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs. Anchors found in one document only are dropped. Where several
   documents met together have an anchor, two of them vouch for it and the rest
   go elsewhere, so that no task gets all documents with a common phrase.
2. The passages around the other anchors are dealt out by anchor. A task builds
   an FM-index of the distinct passages of its shard.
3. The shard's passages are streamed through the index: a backward search for
   each window gives the rows, and so the first document, that have it.

An anchor with more passages than a shard holds, such as a phrase that a third
of all documents have, would be too much for one task. Its windows are dealt
out one by one: an aggregation finds the first document of each, and a join
takes it back to the others.

Words are compared by 32-bit codes, whole windows thus by 416 bits; windows that
are dealt out one by one are compared by 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.fm_index import FmIndex
from ordermart.llm.storage import stored
from ordermart.llm.words import Words, blocks, mix

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
SHARD_PASSAGES = 20_000
# Common anchors go to all tasks only up to this number (8 MB); beyond it they are joined like any other table.
BROADCAST_ANCHORS = 1_000_000
# Anchors that a task looks at together to find those that others vouch for; about two megabytes of text.
VOUCHED_ROWS = 60_000

_NO_ID = -(1 << 63)


def _anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window's first word in the text, number of windows, hash) of every anchor."""
    at, runs = words.runs(words.hashes(), anchor)
    choices = window - anchor + 1
    none = np.zeros(0, dtype=np.int64)
    if len(runs) < choices:
        return none, none, none, none.astype(np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(runs, choices).argmin(axis=1) + np.arange(len(runs) - choices + 1)
    texts = words.texts[at]
    whole = np.flatnonzero(texts[: len(least)] == texts[choices - 1 :])  # windows that end in the text they begin in
    least = least[whole]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(whole) > 1)
    first = np.flatnonzero(new)
    text = texts[whole[first]]
    return text, at[whole[first]] - words.firsts[text], np.diff(np.append(first, len(least))), runs[least[first]]


def _vouched_for(anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which (anchor, doc) rows have an anchor that other rows here already show to be in two documents."""
    order = np.lexsort((doc, anchor))
    new = np.flatnonzero(np.diff(anchor[order]) != 0) + 1
    starts, ends = np.append(0, new), np.append(new, len(order))
    between = np.repeat(doc[order[starts]] != doc[order[ends - 1]], ends - starts)
    between[starts] = between[ends - 1] = False
    out = np.zeros(len(order), dtype=bool)
    out[order] = between
    return out


def _dealt_out(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """(anchor, doc, passages) of several blocks, with `away` set where others vouch for the anchor."""
    anchor, doc, passages = (np.concatenate(c) for c in zip(*parts))
    spread = (mix(doc.view(np.uint64)) >> np.uint64(34)).astype(np.int32) + 1
    away = np.where(_vouched_for(anchor, doc), spread, 0).astype(np.int32)
    columns = [pa.array(c) for c in (anchor.view(np.int64), doc, passages, away)]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "passages", "away"])


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (anchor, doc) whose anchor more than one document has.

    Rows that others vouch for (away is not 0) pass. The other rows of an
    anchor wait only until a second document comes up.
    """
    waiting: list[pa.RecordBatch] = []
    known = None  # an anchor that was found in two documents
    for batch in batches:
        away = batch.column("away").to_numpy() != 0
        batch = batch.select(["anchor", "doc", "passages"])
        if away.any():
            yield batch.filter(pa.array(away))
            batch = batch.filter(pa.array(~away))
        anchor, doc = batch.column("anchor").to_numpy(), batch.column("doc").to_numpy()
        new = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        starts = np.concatenate([[0], new]) if len(anchor) else new
        ends = np.append(new, len(anchor))[: len(starts)]
        shared = doc[starts] != doc[ends - 1]
        if len(starts):
            if anchor[0] == known:
                shared[0] = True
            elif waiting and waiting[0].column("anchor")[0].as_py() == anchor[0]:
                shared[0] |= waiting[0].column("doc")[0].as_py() != doc[starts[0]]
                if shared[0]:
                    yield from waiting
                elif len(starts) == 1:
                    waiting.append(batch)
                    continue
            known = anchor[-1] if shared[-1] else None
            waiting = [] if shared[-1] else [batch.slice(starts[-1])]
            rows = np.repeat(shared, ends - starts)
            if rows.any():
                yield batch.filter(pa.array(rows))


def _in_text(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of (text, value) pairs."""
    return mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _content(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each passage's words; passages lie end to end in `codes`, and none is empty."""
    places = _ranges(np.zeros(len(sizes), dtype=np.int64), sizes).astype(np.uint64)
    return np.add.reduceat(mix(codes + (places << np.uint64(32))), np.cumsum(sizes) - sizes)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, end to end."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def first_documents(codes: np.ndarray, sizes: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """For each window of each passage, in order, the smallest document that has it.

    `codes` holds the words of distinct passages end to end, `sizes` their
    numbers of words and `docs` the smallest document of each.
    """
    symbols = np.zeros(len(codes) + len(sizes), dtype=np.int64)  # a zero ends every passage
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols[_ranges(begins, sizes)] = np.unique(codes, return_inverse=True)[1] + 1
    index = FmIndex(symbols, window)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    row_docs = np.append(docs[owner[index.positions]], 0)

    windows = sizes - window + 1
    last = _ranges(begins + window - 1, windows)  # where each window ends
    found = np.repeat(docs, windows)
    open_ones = np.arange(len(last))
    low, high = index.start(symbols[last])
    for step in range(1, window):
        # What only the passage itself has needs no longer search.
        several = high - low > 1
        open_ones, low, high = open_ones[several], low[several], high[several]
        if not len(open_ones):
            return found
        low, high = index.extend(symbols[last[open_ones] - step], low, high)
    found[open_ones] = np.minimum.reduceat(row_docs, np.stack([low, high], axis=1).ravel())[::2]
    return found


def _search_shards(window: int):
    """Passages sorted by (anchor, doc) to the windows (doc, version, start, count) that an earlier document has."""

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc = batch.column("doc").to_numpy()
        binary = batch.column("codes")
        offsets = np.frombuffer(binary.buffers()[1], dtype=np.int32)[binary.offset : binary.offset + len(binary) + 1].astype(np.int64) // 4
        codes = np.frombuffer(binary.buffers()[2], dtype="<u4")
        sizes = np.diff(offsets)
        # Equal passages are indexed once; the first of them has the smallest document.
        sums = _content(codes[offsets[0] : offsets[-1]], sizes)
        order = np.lexsort((doc, sums))
        new = np.append(True, sums[order][1:] != sums[order][:-1])
        distinct = order[new]
        passage = np.empty(len(doc), dtype=np.int64)
        passage[order] = np.cumsum(new) - 1
        first = first_documents(codes[_ranges(offsets[distinct], sizes[distinct])], sizes[distinct], doc[distinct], window)

        windows = sizes - window + 1
        begins = np.concatenate([[0], np.cumsum(windows[distinct])[:-1]])
        # From here on a row for each place of a passage, then for each of its windows.
        starts = batch.column("starts").flatten().to_numpy().astype(np.int64)
        at = np.repeat(np.arange(len(doc)), batch.column("starts").value_lengths().to_numpy())
        doc, windows, version = doc[at], windows[at], batch.column("version").to_numpy()[at]
        owner = np.repeat(np.arange(len(doc)), windows)
        earlier = first[_ranges(begins[passage[at]], windows)] < doc[owner]
        place = starts[owner] + _ranges(np.zeros(len(doc), dtype=np.int64), windows)
        place, owner = place[earlier], owner[earlier]
        heads = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(owner) != 0))) if len(place) else place
        counts = np.diff(np.append(heads, len(place)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (doc[owner[heads]], version[owner[heads]], place[heads].astype(np.int32), counts.astype(np.int32))],
            ["doc", "version", "start", "count"],
        )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= SHARD_PASSAGES:
                whole = pa.concat_batches(waiting)
                anchor = whole.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may have more passages
                if cut:
                    yield search(whole.slice(0, cut))
                waiting, rows = [whole.slice(cut)], len(anchor) - cut
        if rows:
            yield search(pa.concat_batches(waiting))

    return work


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Keyed texts (doc, version, text) to runs (doc, version, start, count) of windows that a smaller doc has too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                text, _, _, hashes = _anchors(words, window, anchor)
                _, once, passages = np.unique(_in_text(text, hashes), return_index=True, return_counts=True)
                if not len(once):
                    continue
                waiting.append((hashes[once], rows.column("doc").to_numpy()[text[once]], passages))
                size += len(once)
                if size >= VOUCHED_ROWS:
                    yield _dealt_out(waiting)
                    waiting, size = [], 0
        if waiting:
            yield _dealt_out(waiting)

    def wanted_anchors(rows: pa.RecordBatch, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        shared = rows.column("shared")
        holders = np.repeat(np.arange(rows.num_rows), shared.value_lengths().to_numpy())
        return np.isin(_in_text(text, hashes), _in_text(holders, shared.flatten().to_numpy().view(np.uint64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                text, start, count, hashes = _anchors(words, window, anchor)
                met = wanted_anchors(rows, text, hashes)
                text, start, sizes, hashes = text[met], start[met], count[met] + window - 1, hashes[met]
                if not len(text):
                    continue
                codes = (words.hashes() >> np.uint64(32)).astype("<u4")[_ranges(words.firsts[text] + start, sizes)]
                # A passage that comes again in its text is sent once, with all its places.
                same = _in_text(text, _content(codes, sizes))
                order = np.argsort(same, kind="stable")
                heads = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
                places = pa.ListArray.from_arrays(np.append(heads, len(order)).astype(np.int32), start[order].astype(np.int32))
                sent = order[heads]
                begins = np.cumsum(sizes) - sizes
                packed = pa.Array.from_buffers(
                    pa.binary(),
                    len(sent),
                    [
                        None,
                        pa.py_buffer(np.append(0, np.cumsum(sizes[sent] * 4)).astype(np.int32)),
                        pa.py_buffer(codes[_ranges(begins[sent], sizes[sent])]),
                    ],
                )
                owners = [rows.column(c).take(pa.array(text[sent])) for c in ("doc", "version")]
                columns = [pa.array(hashes[sent].view(np.int64)), *owners, places, packed]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "version", "starts", "codes"])

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                text, start, count, hashes = _anchors(words, window, anchor)
                met = wanted_anchors(rows, text, hashes)
                text, start = np.repeat(text[met], count[met]), _ranges(start[met], count[met])
                codes = words.hashes()
                at, high = words.runs(codes, window)
                low = words.runs(mix(codes + np.uint64(1)), window)[1]
                place = np.searchsorted(at, words.firsts[text] + start)
                owners = [rows.column(c).take(pa.array(text)) for c in ("doc", "version")]
                columns = [pa.array(start.astype(np.int32)), *(pa.array(c[place].view(np.int64)) for c in (high, low))]
                yield pa.RecordBatch.from_arrays([*owners, *columns], ["doc", "version", "start", "high", "low"])

    shared = stored(
        docs.mapInArrow(find, "anchor long, doc long, passages long, away int")
        .repartition("anchor", "away")
        .sortWithinPartitions("anchor", "doc")
        .mapInArrow(_shared_only, "anchor long, doc long, passages long"),
        "shared-anchors",
    )
    totals = shared.groupBy("anchor").agg(F.sum("passages").alias("passages"))
    common = stored(totals.where(F.col("passages") > SHARD_PASSAGES).select("anchor"), "common-anchors")
    dealt_by_window = common.count()
    if dealt_by_window <= BROADCAST_ANCHORS:
        common = F.broadcast(common)
    rare = shared.join(common, "anchor", "left_anti") if dealt_by_window else shared
    held = rare.groupBy("doc").agg(F.collect_list("anchor").alias("shared"))
    passages = docs.join(held, "doc").mapInArrow(cut, "anchor long, doc long, version int, starts array<int>, codes binary")
    found = (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor", "doc")
        .mapInArrow(_search_shards(window), "doc long, version int, start int, count int")
    )
    if not dealt_by_window:
        return found
    held = shared.join(common, "anchor").groupBy("doc").agg(F.collect_list("anchor").alias("shared"))
    windows = docs.join(held, "doc").mapInArrow(cut_windows, "doc long, version int, start int, high long, low long")
    first = windows.groupBy("high", "low").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    again = windows.join(first, ["high", "low"]).where("doc > first")
    return found.union(again.select("doc", "version", "start", F.lit(1).alias("count")))


def _removed_words(keyed: DataFrame, window: int) -> DataFrame:
    """(doc, removed): runs of repeated windows of all rows with that ID; `_own_places` picks those of one row."""
    return repeated_windows(keyed, window).groupBy("doc").agg(F.collect_list(F.struct("version", "start", "count")).alias("removed"))


def _own_places(removed: Column, version: Column, window: int) -> Column:
    """First word and end of each stretch of repeated windows of a row, in turn; null if there are none."""
    own = F.filter(removed, lambda run: run["version"] == version)
    places = F.flatten(F.transform(own, lambda run: F.array(run["start"], run["start"] + run["count"] + window - 1)))
    return F.when(F.size(places) > 0, places)


def _key() -> tuple[Column, Column]:
    """The document that a row belongs to, and what tells it from rows with the same ID and another text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), F.hash(F.col("text").cast("string"))


def _keyed(docs: DataFrame) -> DataFrame:
    doc, version = _key()
    return docs.select(doc.alias("doc"), version.alias("version"), F.col("text").cast("string"))


def count_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every row of `docs` (doc_id, text).

    Words are what white space separates. The hash is of the words that remain,
    joined by single spaces. Null texts have no words. IDs name documents: rows
    that repeat an ID are one document and don't remove each other's words; a
    null ID comes before all others.
    """
    keyed = _keyed(docs)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                found = []
                for text, gone in zip(rows.column("text"), rows.column("removed")):
                    words = (text.as_py() or "").encode().split()
                    kept = [w for w, stays in zip(words, _staying(len(words), gone.as_py())) if stays] if gone.is_valid else words
                    found.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
                ids = [None if d == _NO_ID else d for d in rows.column("doc").to_pylist()]
                columns = [pa.array(c, type=t) for c, t in zip([ids, *zip(*found)], types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    # Joined by ID alone, so that the texts are dealt out as for the search and need no further shuffle.
    joined = keyed.join(_removed_words(keyed, window), "doc", "left")
    return joined.withColumn("removed", _own_places(F.col("removed"), F.col("version"), window)).mapInArrow(
        work, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def _staying(total: int, removed: list[int]) -> np.ndarray:
    """Whether each of `total` words stays; `removed` has first words and ends in turn."""
    steps = np.zeros(total + 1, dtype=np.int64)
    np.add.at(steps, np.minimum(removed[::2], total), 1)
    np.add.at(steps, np.minimum(removed[1::2], total), -1)
    return np.cumsum(steps)[:total] == 0


def cut_documents(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of `docs` (doc_id, text, further columns) without their repeated passages.

    White space between the words that remain is kept. A column n_chars is set
    to the new length. Texts without repeats, null ones too, stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([_without(text, gone) for text, gone in zip(texts, removed)], dtype=object)

    doc, version = _key()
    removed = _removed_words(_keyed(docs), window).toDF("__passage_doc", "__passage_runs")
    joined = docs.join(removed, doc == F.col("__passage_doc"), "left").withColumn(
        "__passage_words", _own_places(F.col("__passage_runs"), version, window)
    )
    text = F.when(F.col("__passage_words").isNull(), F.col("text")).otherwise(cut("text", "__passage_words"))
    changed = joined.withColumn("text", text).select(docs.columns)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def _without(text: str | None, removed: list[int] | None) -> str | None:
    """The text with only the words that stay, each with the white space before it."""
    if text is None or removed is None:
        return text
    batch = pa.RecordBatch.from_pydict({"text": [text]})
    words = next(iter(blocks(batch, "text")))[1]
    stays, data = _staying(len(words.starts), removed), text.encode()
    begins = np.concatenate([[0], words.ends[:-1]])
    return b"".join(data[a:b] for a, b in zip(begins[stays], words.ends[stays])).decode().strip()


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and hashes of the documents table without 13-word passages that earlier documents have."""
    return count_repeated_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
