"""Byte-pair encoding that works out shared word beginnings once.

The encoding of a word is settled by the last token of each of its beginnings:
the last token of `beginning` is the one token that ends it and may stand
after the last token of what comes before. So the distinct words of a block
are put into a trie and walked depth-first, with the last token of every
beginning on the path kept on a stack. A word costs only the bytes that it
doesn't share with the word before; its tokens are read off backwards. An
Aho-Corasick automaton of the vocabulary names the tokens that end at a byte.

Whether two tokens may stand side by side follows from the merge ranks: while
each is built, no merge across their border may come first.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.pieces import cut_text, text_blocks

# How a byte-level tokenizer splits text into words: English contractions, then
# letters, digits or other characters with the space before them, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces and words that a Python worker remembers; beyond it, it forgets those not met for long.
REMEMBERED = 600_000


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for the 256 bytes.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class BytePairCoder:
    """Encodes and decodes with a byte-level BPE vocabulary file's content (JSON text)."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in vocab.items() if t not in self.special}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.endings = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), i))  # a character for each byte
        self.endings.make_automaton()
        self.ranks, self.parts = {}, {}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = (to_bytes(t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[left + right]
            self.ranks[self.ids[left], self.ids[right]] = rank
            self.parts.setdefault(whole, (rank, self.ids[left], self.ids[right]))
        self.pattern = regex.compile(WORD_PATTERN)
        self.splitter = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.decimal = {i: f"{i}," for i in self.tokens}
        self.edges: tuple[dict, dict] = ({}, {})
        # Learned from texts: which tokens may stand side by side (by left << 32 | right), and the IDs of words and pieces.
        self.neighbours: dict[int, bool] = {}
        self.known: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens at the left (0) or right (1) edge while `token` is built, with the rank at which each is merged away."""
        found = self.edges[side].get(token)
        if found is None:
            found = self.edges[side][token] = [(token, float("inf"))]
            if token in self.parts:
                rank, *parts = self.parts[token]
                inner = self._edge(parts[side], side)
                found += [(parts[side], rank), *inner[1:]]
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' bytes together gives just these two; anything may follow nothing (-1)."""
        ranks, free = self.ranks, True
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = ranks.get((a, b))
                # Of merges with equal rank the leftmost comes first: one inside `left` wins, one inside `right` loses.
                if rank is not None and rank < a_until and rank <= b_until:
                    free = False
        self.neighbours[left << 32 | right] = free
        return free

    def encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its token IDs, in the depth-first order of their trie."""
        last = [(0, -1)]  # length and ID of the last token of each beginning of the word at hand
        before, neighbours = "", self.neighbours
        for word in sorted(w.decode("latin-1") for w in words):  # the order in which a depth-first walk meets them
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            settled = shared
            for end, token in self.endings.iter(word):  # at each end, longer tokens first
                if end < settled:
                    continue
                length, right = token
                left = last[end + 1 - length][1]
                fits = neighbours.get(left << 32 | right)
                if fits or fits is None and self.may_follow(left, right):
                    last.append(token)
                    settled += 1
            before, found, end = word, [], len(word)
            while end:
                length, token = last[end]
                found.append(token)
                end -= length
            found.reverse()
            yield word.encode("latin-1"), found

    def learn(self, pieces: set[str]) -> dict[str, str]:
        """Each piece's token IDs; pieces that aren't known yet are encoded, all of their words in one trie."""
        if len(self.known) > REMEMBERED // 2:
            self.older, self.known = self.known, {}
        if len(self.neighbours) > 2 * REMEMBERED:
            self.neighbours = {}
        known, new = self.known, self.unknown(pieces)
        # Most pieces are one word: a space and letters.
        cut = {p: [p] if p[:1] == " " and p[1:].isalpha() else self.pattern.findall(p) for p in new}
        decimal, tokens = self.decimal, self.tokens
        for word, ids in self.encode_words([w.encode() for w in self.unknown({w for found in cut.values() for w in found})]):
            if b"".join([tokens[i] for i in ids]) != word:
                raise ValueError(f"the tokens of {word!r} decode to something else")
            known[word.decode()] = "".join([decimal[i] for i in ids])
        for piece, found in cut.items():
            if len(found) != 1:
                known[piece] = "".join([known[w] for w in found])
        return known

    def unknown(self, pieces: set[str]) -> list[str]:
        """Pieces that have to be encoded; those that were known earlier become known again."""
        known, older, new = self.known, self.older, []
        for piece in pieces.difference(known):
            found = older.get(piece)
            if found is None:
                new.append(piece)
            else:
                known[piece] = found
        return new

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Each text's token IDs in decimal, a comma after each, and the text that they decode to.

        Every word's tokens were decoded when it was learned, and gave the word.
        """
        cut = []
        for text in texts:
            at, parts = 0, []
            for found in self.splitter.finditer(text):
                parts += [cut_text(text[at : found.start()]), found[0]]
                at = found.end()
            cut.append([*parts, cut_text(text[at:])])
        plain, spaced = set(), set()
        for parts in cut:
            for part in parts[::2]:
                plain.add(part[0])
                spaced.update(part[1])
        known = self.learn(plain | {f" {p}" for p in spaced})
        after_space = {p: known[f" {p}"] for p in spaced}
        for text, parts in zip(texts, cut):
            found = []
            for k, part in enumerate(parts):
                if k % 2:
                    found.append(f"{self.special[part]},")
                else:
                    found.append(known[part[0]])
                    found += map(after_space.__getitem__, part[1])
            yield "".join(found), text


_coders: dict[str, BytePairCoder] = {}


def _coder(vocabulary: str) -> BytePairCoder:
    """The worker's coder; it stays for later tasks."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairCoder(vocabulary)
    return _coders[key]


def encode_texts(docs: DataFrame, vocabulary_path: str, keep_ids: bool = False) -> DataFrame:
    """Encodes and decodes every row's text.

    Gives (doc_id, n_tokens, ids_sha256, decoded_sha256), with keep_ids also
    token_ids. ids_sha256 is of the decimal IDs joined by commas.
    Null texts count as empty: no tokens. The vocabulary file has to be a plain
    byte-level BPE; it is read once and sent to the workers.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            for first, last, texts in text_blocks(batch.column("text").to_pylist()):
                rows = []
                for ids, decoded in coder.encode(texts):
                    sums = [hashlib.sha256(part.encode()).hexdigest() for part in (ids[:-1], decoded)]
                    listed = [np.fromstring(ids, dtype=np.int32, sep=",")] if keep_ids else []
                    rows.append([ids.count(","), *sums, *listed])
                columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), *columns], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    types = [pa.int64(), pa.string(), pa.string()]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        names, schema, types = names + ["token_ids"], schema + ", token_ids array<int>", types + [pa.list_(pa.int32())]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of the documents table, with the vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
