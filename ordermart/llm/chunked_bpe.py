"""Byte-pair encoding of long texts in overlapping chunks, side by side.

A byte-level tokenizer first cuts a text into words (pre-tokens), then encodes
each on its own. The cutting runs from the start of the text, so it can't simply
begin anywhere. But two readers that begin at different places soon agree:
once both cut at the same place, they cut alike ever after. So

1. long texts are dealt out in chunks that overlap, and each chunk is cut into
   words from its own beginning;
2. neighbouring chunks are stitched at the first place within their overlap where
   both cut; where they don't meet, as within one endless word, they stay together;
3. the pieces between the stitches are encoded, again side by side, and the
   document's token IDs are read through in order.

Short texts are a single piece and are encoded where they are read. Decoding joins
the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.bpe import WORD_PATTERN
from ordermart.llm.storage import stored

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
# The end of a chunk may split a contraction, whose longest form has three characters.
UNSURE_CHARS = 3
# Runs of white space from this length on exceed the stack of the library's pattern matcher.
WIDE_GAP = 10_000

RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class RankedEncoder:
    """Encodes and decodes with a file of byte-pair ranks: a base64 token and its rank on each line."""

    def __init__(self, ranks: bytes, pattern: str):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.tokens = {rank: token for token, rank in table.items()}
        self.words = regex.compile(pattern)
        self.wide_gap = regex.compile(rf"\s{{{WIDE_GAP}}}")

    def boundaries(self, text: str) -> list[int]:
        """Places at which the text is cut into words, without its two ends.

        White space is cut with a look at what follows, so a piece must not end with it.
        """
        ends = [found.end() for found in self.words.finditer(text)][:-1]
        return [end for end in ends if not text[end - 1].isspace()]

    def encode(self, text: str) -> np.ndarray:
        if not self.wide_gap.search(text):
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
        single = self.encoding._core_bpe.encode_single_piece
        ids = [i for found in self.words.finditer(text) for i in single(found[0].encode())]
        return np.array(ids, dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_encoders: dict[str, RankedEncoder] = {}


def _encoder(ranks: bytes, pattern: str) -> RankedEncoder:
    """The worker's encoder; it stays for later tasks."""
    key = hashlib.sha256(ranks + pattern.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = RankedEncoder(ranks, pattern)
    return _encoders[key]


def _batches(rows: Iterator[tuple], schema: str, types: list[pa.DataType], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few megabytes."""
    names = [c.split()[0] for c in schema.split(", ")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*held), types)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(column[k].as_py() for column in batch.columns)


def stitches(long_texts: DataFrame, encoder, chunk: int, overlap: int) -> DataFrame:
    """(row, cuts): places, rising, at which the text of each row can be taken apart for encoding."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row, at, text[at : at + chunk + overlap]) for row, text in _rows(batches) for at in range(0, len(text), chunk))
        yield from _batches(rows, "row long, start long, text string", [pa.int64(), pa.int64(), pa.string()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            coder = encoder()
            for row, start, text in _rows(batches):
                found = coder.boundaries(text)
                # After a chunk's first two words its cuts no longer depend on where it began.
                sure = found[2:] if start else found
                head = [start + b for b in sure if b < overlap]
                tail = [start + b for b in sure if chunk <= b <= len(text) - UNSURE_CHARS]
                yield row, start, head, tail

        places = pa.list_(pa.int64())
        yield from _batches(rows(), "row long, start long, head array<long>, tail array<long>", [pa.int64(), pa.int64(), places, places])

    chunks = long_texts.select("row", "text").mapInArrow(deal, "row long, start long, text string")
    read = chunks.repartition("row", "start").mapInArrow(cut, "row long, start long, head array<long>, tail array<long>")
    following = F.lead("head").over(Window.partitionBy("row").orderBy("start"))
    met = read.select("row", F.array_min(F.array_intersect("tail", following)).alias("cut"))
    return met.groupBy("row").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """Encodes and decodes every row of `docs` (doc_id, text).

    Gives (doc_id, n_tokens, ids_sha256, decoded_sha256): the checksum of the IDs as
    little-endian 32-bit integers and that of the decoded bytes. Null texts count
    as empty: no tokens. Null IDs and repeated rows stay. Texts longer than
    `chunk` characters are dealt out in chunks.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    encoder = lambda: _encoder(ranks.value, pattern)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            coder = encoder()
            for doc_id, text in _rows(batches):
                ids = coder.encode(text or "")
                yield doc_id, len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

        yield from _batches(rows(), RESULT, result)

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (row, doc_id, start, text[start:end])
            for row, doc_id, text, cuts in _rows(batches)
            for start, end in zip([0, *cuts], [*cuts, len(text)])
        )
        yield from _batches(rows, pieces, [pa.int64(), pa.int64(), pa.int64(), pa.string()])

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder()
        rows = ((row, doc_id, start, coder.encode(text).tobytes()) for row, doc_id, start, text in _rows(batches))
        yield from _batches(rows, encoded, [pa.int64(), pa.int64(), pa.int64(), pa.binary()])

    def read_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            coder, before = encoder(), None
            for row, doc_id, _, ids in _rows(batches):
                if row != before:
                    if before is not None:
                        yield document, n, sums[0].hexdigest(), sums[1].hexdigest()
                    before, document, n, sums = row, doc_id, 0, (hashlib.sha256(), hashlib.sha256())
                n += len(ids) // 4
                sums[0].update(ids)
                sums[1].update(coder.decode(np.frombuffer(ids, dtype="<u4")))
            if before is not None:
                yield document, n, sums[0].hexdigest(), sums[1].hexdigest()

        yield from _batches(rows(), RESULT, result)

    result = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    pieces = "row long, doc_id long, start long, text string"
    encoded = "row long, doc_id long, start long, ids binary"
    # Written once, so that all steps see the same row numbers.
    long_texts = stored(docs.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    apart = long_texts.join(stitches(long_texts, encoder, chunk, overlap), "row").select("row", "doc_id", "text", "cuts")
    spread = apart.mapInArrow(take_apart, pieces).repartition("row", "start").mapInArrow(encode_pieces, encoded)
    joined = spread.repartition("row").sortWithinPartitions("row", "start").mapInArrow(read_through, RESULT)
    return docs.where(~is_long).mapInArrow(encode_whole, RESULT).unionByName(joined)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of the documents table, with the ranks in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
