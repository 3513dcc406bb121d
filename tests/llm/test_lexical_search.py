"""Ranked search against scoring every document for every item, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

from ordermart.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, n long, score string, query int, terms string"
ITEMS = "item_id long, text string, rank int, doc_id int"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    known = [c for _, c in counts if c]
    n, length = len(known), sum(sum(c.values()) for c in known)
    held = Counter(t for c in known for t in c)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        found.sort()
        out += [(item_id, rank, f[2], -f[0]) for rank, f in enumerate(found[:best], 1)]
    return sorted(out, key=str)


def made_up_docs():
    rng = random.Random(3)
    words = [f"word{k}" for k in range(60)] + ["Ärger", "ärger", "日本", "X1", "x1", "l'eau", "a_b", "naïve gap"]
    docs = [(k, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(1, 90)))) for k in range(150)]
    copies = [(1000 - k, docs[0][1]) for k in range(40)]
    odd = [(2000, None), (2001, ""), (2002, " .,;\x7f "), (None, docs[1][1]), docs[3], (2003, "word1 " * 5000 + "word2")]
    return docs + copies + odd, words


def made_up_items(words):
    rng = random.Random(4)
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)]
    return items + [(100, "word1 word1 word2"), (101, None), (102, ""), (103, "unseen"), (None, "word5 日本")]


def run(spark, docs, items, best=20):
    rows = [(i, t, 1, "", 2, "") for i, t in docs]
    found = lexical_search.best_documents(
        spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame([(i, t, 0, 0) for i, t in items], ITEMS), best
    )
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_ranks_as_scoring_all_pairs_does(spark, monkeypatch):
    docs, words = made_up_docs()
    items = made_up_items(words)
    assert run(spark, docs, items) == expected(docs, items, 20)
    assert run(spark, docs, items + items[:2], best=3) == expected(docs, items, 3)  # repeated items count once
    # Small limits: several passes over the documents, and scores added up in small parts.
    monkeypatch.setattr(lexical_search, "INDEX_BYTES", 500)
    assert run(spark, docs, items) == expected(docs, items, 20)


def test_scores_are_added_up_in_parts(monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORES", 3)
    import numpy as np

    index = lexical_search.QueryIndex(["a b b", "b c", None, "a a a"])
    at = [index.terms[t] for t in (b"a", b"b", b"c", b"b")]
    found = index.scores(np.array([0, 0, 1, 1]), np.array(at), np.array([10, 1, 5, 7]), 2)
    assert found.tolist() == [[12, 1, 0, 30], [14, 12, 0, 0]]


def test_long_texts_are_cut_into_runs_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "CHUNK_BYTES", 7)
    text = "Some words, of Different length: " * 9 + "x" * 50
    runs = list(lexical_search.term_runs(text))
    assert len(runs) > 5 and [t.decode() for run in runs for t in run] == terms(text)


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")]) == []
    assert run(spark, [(1, "a")], []) == []
