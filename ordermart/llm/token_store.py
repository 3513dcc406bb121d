"""Token IDs on disk: one zstandard frame per document, all with one shared dictionary.

A document's IDs are written as little-endian integers of two bytes (four for
vocabularies beyond 65,536) and compressed on their own, so a single document
can be read without its neighbours. Short documents compress well all the same,
because the dictionary, trained on a few hundred serialized documents, already
holds the common ID sequences.

The store is a folder with two Parquet tables. `dictionary` has one row: the
dictionary's bytes, their hash and the width of an ID. `blocks` has one row per
run of documents in doc_id order: the frames end to end in `payload`, with an
offset index beside them and the dictionary's hash. Spark's writer commits
blocks whole, on any file system, also when executors are lost.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.bpe import byte_letters
from ordermart.llm.pieces import cut_text, text_blocks
from ordermart.llm.storage import new_folder

END_ID = 2
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 500
SAMPLE_TEXT_CHARS = 20_000
BLOCK_IDS = 1 << 20
# Pieces after which a Python worker begins to forget those that it hasn't met since as many before.
REMEMBERED = 500_000
# Latin letters, a mark, a line break and letters again: byte-level tokenizers always cut between these.
_PLAIN_PIECE = re.compile("({0})([.,;:!?]?)(?:\n({0}))?".format("[A-Za-zÀ-ÖØ-öø-ɏ]+"))

BLOCKS = "part int, first_doc long, last_doc long, before long, doc_ids array<long>, n_tokens array<int>, offsets array<long>, dictionary_hash long, payload binary"


class PieceEncoder(dict):
    """Encodes texts with the tokenizers library, each distinct piece between cuts once.

    Maps a piece that a space comes before to its serialized IDs.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.serialized = [np.array(i, dtype=self.id_type).tobytes() for i in range(self.tokenizer.get_vocab_size())]
        self.tokens_of = self.tokenizer.model.tokenize
        self.older: dict[str, bytes] = {}
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def encode_piece(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, dtype=self.id_type).tobytes()

    def encode_word(self, word: str) -> bytes:
        """For what the tokenizer doesn't cut up any further: asks only its model, in the letters of the vocabulary."""
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.serialized[token.id] for token in self.tokens_of(spelled)])

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = self.older.get(piece) or self.encode_new(piece)
        return found

    def encode_new(self, piece: str) -> bytes:
        plain = _PLAIN_PIECE.fullmatch(piece)
        if plain:
            word, mark, after = plain.groups()
            found = self[word] if mark or after else self.encode_word(f" {word}")
            if mark:
                found += self.encode_word(mark)
            if after:
                found += self.encode_word("\n") + self.encode_word(after)
        else:
            found = self.encode_piece(f" {piece}")
        return found

    def encode(self, text: str) -> bytes:
        """The text's IDs, serialized."""
        if len(self) > REMEMBERED:
            self.older = self.copy()
            self.clear()
        first, rest = cut_text(text)
        return self.encode_piece(first) + b"".join(map(self.__getitem__, rest))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(vocabulary: str) -> PieceEncoder:
    """The worker's encoder; it stays for later tasks."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary from serialized documents; their plain bytes when they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary_samples(docs: DataFrame) -> list[str]:
    """Texts of about `SAMPLE_DOCUMENTS` documents of moderate length, chosen by a hash of their ID."""
    rows = docs.count()
    share = int(2**31 * min(1.0, SAMPLE_DOCUMENTS / max(rows, 1)))
    chosen = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < share) & (F.length("text") <= SAMPLE_TEXT_CHARS))
    return [r["text"] for r in chosen.select("text").limit(2 * SAMPLE_DOCUMENTS).collect() if r["text"]]


def write_token_store(docs: DataFrame, vocabulary_path: str, path: str, end_id: int = END_ID) -> None:
    """Encodes `docs` (doc_id, text) into a new store at `path`, in ascending doc_id order.

    `end_id` is appended to every document. Null texts count as empty: they
    have the end ID alone. Null IDs come first; rows with equal IDs stay apart.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with open(vocabulary_path, encoding="utf-8") as file:
        content = file.read()
    encoder = PieceEncoder(content)
    end = encoder.serialized[end_id]
    width = len(end)
    samples = [encoder.encode(text) + end for text in _dictionary_samples(docs)]
    dictionary = train_dictionary(samples)
    digest = xxhash.xxh64_intdigest(dictionary) >> 1
    spark.createDataFrame([(digest, width, bytearray(dictionary))], "hash long, id_bytes int, content binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")
    vocabulary = spark.sparkContext.broadcast(content)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        part, before, ids, sizes, frames = TaskContext.get().partitionId(), 0, [], [], []

        def block():
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            known = [i for i in ids if i is not None]
            row = [part, min(known, default=None), max(known, default=None), before, ids, sizes, offsets, digest, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(row, types)], names)

        for batch in batches:
            for first, last, texts in text_blocks(batch.column("text").to_pylist()):
                doc_ids = batch.column("doc_id").slice(first, last - first).to_pylist()
                for doc_id, text in zip(doc_ids, texts):
                    found = encoder.encode(text) + end
                    ids.append(doc_id)
                    sizes.append(len(found) // width)
                    frames.append(packer.compress(found))
                if sum(sizes) >= BLOCK_IDS:
                    yield block()
                    before, ids, sizes, frames = before + sum(sizes), [], [], []
        if ids:
            yield block()

    names = [c.split()[0] for c in BLOCKS.split(", ")]
    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), longs, pa.list_(pa.int32()), longs, pa.int64(), pa.binary()]
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(work, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None, keep_ids: bool = True) -> DataFrame:
    """Documents of a store: (doc_id, start, n_tokens, ids_crc32), and token_ids if `keep_ids`.

    `start` counts the IDs of all documents before, ids_crc32 is the checksum
    of the IDs as little-endian 32-bit integers. With `doc_ids` only blocks
    that may hold them are read, and only their frames are decompressed.
    """
    info = spark.read.parquet(f"{path}/dictionary").first()
    digest, width, dictionary = info["hash"], info["id_bytes"], bytes(info["content"])
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # A row for each part that was written, however many documents it has.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    start, starts = 0, []
    for row in sorted(totals.collect()):
        starts.append((row["part"], start))
        start += row["n"]
    if doc_ids is not None:
        wanted = F.lit(False)
        for i in doc_ids:
            wanted = wanted | F.lit(i).between(F.col("first_doc"), F.col("last_doc"))
        blocks = blocks.where(wanted)
    placed = blocks.join(F.broadcast(spark.createDataFrame(starts, "part int, start long")), "part").select(
        (F.col("start") + F.col("before")).alias("start"), "doc_ids", "n_tokens", "offsets", "dictionary_hash", "payload"
    )
    only = None if doc_ids is None else set(doc_ids)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
        for batch in batches:
            for k in range(batch.num_rows):
                if batch.column("dictionary_hash")[k].as_py() != digest:
                    raise ValueError("a block was written with another dictionary")
                ids, offsets = batch.column("doc_ids")[k].as_py(), batch.column("offsets")[k].as_py()
                sizes, payload = batch.column("n_tokens")[k].as_py(), batch.column("payload")[k].as_buffer()
                start, rows = batch.column("start")[k].as_py(), []
                for doc_id, a, b, size in zip(ids, offsets, offsets[1:], sizes):
                    if only is None or doc_id in only:
                        found = np.frombuffer(unpacker.decompress(payload[a:b]), dtype=f"<u{width}").astype("<u4")
                        rows.append((doc_id, start, len(found), zlib.crc32(found), *[found.view("<i4")] * keep_ids))
                    start += size
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["token_ids"] * keep_ids
    types = [pa.int64()] * 4 + [pa.list_(pa.int32())] * keep_ids
    return placed.mapInArrow(work, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * keep_ids)


def stored_tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents table as a token store and reads it back as positions, lengths and checksums."""
    path = new_folder(spark, "tokens")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_store(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_store(spark, path, keep_ids=False)
