"""Chunked encoding against the tokenizer library on whole texts, and as an exact round trip."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ordermart.llm import chunked_bpe
from ordermart.llm.bpe import WORD_PATTERN

SCHEMA = "doc_id long, text string, row long, start string, cuts int"


@pytest.fixture(scope="module")
def ranks_path(vocabulary):
    return os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(8)
    parts = ["don't", "we'll", "''street", "12345", "日本語", "🎉🎉", "naïve", "...", "\n\n", "   ", "\t", "a", "'s's's", "<|endoftext|>", "   ", "x" * 40]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " ", ""]) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    return [None, "", " ", "one", *mixed, "letters" * 300, "'" * 900 + "st", " " * 1500 + "end", "1a" * 500, "'s" * 700, mixed[0]]


def expected(library, rows):
    out = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        sums = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, dtype="<u4").tobytes(), library.decode_bytes(ids))]
        assert library.decode_bytes(ids) == (text or "").encode()
        out.append((doc_id, len(ids), *sums))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk,overlap", [(1 << 15, 1 << 10), (200, 40), (64, 16)])
def test_chunks_give_what_whole_texts_give(spark, ranks_path, library, chunk, overlap):
    rows = list(enumerate(made_up_texts())) + [(None, "no ID " * 50), (3, "twice " * 90), (3, "twice " * 90)]
    docs = spark.createDataFrame([(i, t, 7, "", 0) for i, t in rows], SCHEMA)
    found = chunked_bpe.encode_texts(docs, ranks_path, chunk=chunk, overlap=overlap)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(library, rows)


def test_long_texts_are_taken_apart(spark, ranks_path):
    with open(ranks_path, "rb") as file:
        coder = chunked_bpe.RankedEncoder(file.read(), WORD_PATTERN)
    texts = spark.createDataFrame([(1, "plain words of a text " * 100), (2, "x" * 2000)], "row long, text string")
    cuts = {r["row"]: r["cuts"] for r in chunked_bpe.stitches(texts.coalesce(1), lambda: coder, 200, 40).collect()}
    assert len(cuts[1]) == 10 and cuts[2] == []


def test_endless_white_space(ranks_path):
    with open(ranks_path, "rb") as file:
        coder = chunked_bpe.RankedEncoder(file.read(), WORD_PATTERN)
    text = "a" + " " * 300_000 + "b" + "\n" * 20_000
    assert coder.decode(coder.encode(text)) == text.encode()
    assert len(coder.encode(" " * 9_999 + "b")) == len(coder.encode(" " * 9_999 + "b" + " " * 20_000)) - len(coder.encode(" " * 20_000))


def test_empty_table(spark, ranks_path):
    assert chunked_bpe.encode_texts(spark.createDataFrame([], SCHEMA), ranks_path).count() == 0
