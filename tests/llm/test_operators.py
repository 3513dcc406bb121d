"""Each operator against a plain restatement of its rule, on rows made up for the tests.

The rows hold null and empty texts, repeated rows, a null ID, odd white space and a
text of one long word; the table has further columns named like the operators' own.
"""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm import (
    bpe,
    decontamination,
    licenses,
    page_text,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash,
    token_store,
    toxicity_model,
)
from ordermart.llm.components import connected_components

WORDS = "river stone market under quiet letter winter garden signal copper ladder minute harbor violet engine".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, simhash string, doc long, score string, removed int"


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "."]) for _ in range(size))


PASSAGE = prose(900, 40)
TEXTS = [
    (1, prose(1, 120)),
    (2, prose(1, 120)),
    (3, prose(1, 119) + " changed"),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "one"),
    (8, "Two words  here\r\n\u0085 end <|endoftext|> x 日本 🎉"),
    (9, prose(9, 30) + "\n" + PASSAGE + " " + prose(10, 30)),
    (10, PASSAGE + "\n\n" + prose(11, 50)),
    (11, "x" * 5000),
    (12, "same " * 200),
    (13, "same " * 300),
    (14, "Released under the MIT License.\n" + prose(14, 60)),
    (None, prose(15, 60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", 0, "a", 1, "b", 2) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_simhash_groups(docs, empty):
    def expected(text):
        words = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    found, prints = by_id(simhash.simhash_groups(docs)), {i: expected(t) for i, t in TEXTS}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    groups = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and groups[a] is not groups[b]:
                joined = groups[a] | groups[b]
                groups.update(dict.fromkeys(joined, joined))
    smallest = lambda group: min((i for i in group if i is not None), default=None)
    assert {i: r["component_id"] for i, r in found.items()} == {i: smallest(g) for i, g in groups.items()}
    assert simhash.simhash_groups(empty).count() == 0


def test_overfull_signature_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    rng = random.Random(3)
    center = rng.getrandbits(64)
    values = {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "simhash long"), 3)
    found = {r["node"] % 2**64: r["root"] for r in connected_components(links).collect()}
    groups = {v: v for v in values}

    def root(v):
        while groups[v] != v:
            v = groups[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                groups[root(a)] = root(b)
    want = Counter(frozenset(v for v in values if root(v) == r) for r in {root(v) for v in values})
    got = Counter(frozenset(v for v in found if found[v] == r) for r in set(found.values()))
    assert got == Counter({g: n for g, n in want.items() if len(g) > 1})


def test_overfull_signature_groups_that_span_batches_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    rng = random.Random(4)
    # Each value has one partner, which differs in bit 40 and in two of the lower 32 bits.
    values = [rng.getrandbits(32) for _ in range(50)]
    partners = [v ^ (1 << 40 | 0b11 << rng.randrange(31)) for v in values]
    rows = spark.createDataFrame([(v,) for v in values[:25] + partners + values[25:]], "simhash long").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = {frozenset(r) for r in simhash.near_links(rows, 3).select("a", "b").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {frozenset(pair) for pair in zip(values, partners)}


def test_bpe_and_token_store_agree_with_the_library(spark, docs, empty, vocabulary, tmp_path):
    library = Tokenizer.from_file(vocabulary)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS}
    found = by_id(bpe.encode_texts(docs, vocabulary, keep_ids=True))
    assert {i: r["token_ids"] for i, r in found.items()} == ids
    for i, r in found.items():
        assert r["n_tokens"] == len(ids[i])
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids[i])).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids[i], skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_texts(empty, vocabulary).count() == 0

    token_store.write_token_store(docs, vocabulary, str(tmp_path / "store"))
    stored, start = by_id(token_store.read_token_store(spark, str(tmp_path / "store"))), 0
    for i in sorted(ids, key=lambda i: (i is not None, i)):
        want = [*ids[i], 2]
        assert (stored[i]["start"], stored[i]["token_ids"]) == (start, want)
        assert stored[i]["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    some = by_id(token_store.read_token_store(spark, str(tmp_path / "store"), [3, 7]))
    assert {i: r["start"] for i, r in some.items()} == {i: stored[i]["start"] for i in (3, 7)}
    token_store.write_token_store(empty, vocabulary, str(tmp_path / "none"))
    assert token_store.read_token_store(spark, str(tmp_path / "none")).count() == 0


def test_repeated_passages(docs, empty):
    order = sorted(TEXTS, key=lambda t: (t[0] is not None, t[0]))
    first, want = {}, {}
    for at, (_, text) in enumerate(order):
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), at)
    for at, (i, text) in enumerate(order):
        words = words_of(text)
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < at for j in range(13)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        want[i] = (len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest(), kept)
    found = by_id(repeated_passages.count_repeated_words(docs))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: w[:3] for i, w in want.items()}
    cut = by_id(repeated_passages.cut_documents(docs))
    assert {i: words_of(r["text"]) for i, r in cut.items()} == {i: w[3] for i, w in want.items()}
    assert cut[4]["text"] is None and cut[9]["text"] == dict(TEXTS)[9]
    assert repeated_passages.count_repeated_words(empty).count() == 0


def test_passages_around_a_common_phrase_never_meet_in_one_task(spark, docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 20)
    search_shards = repeated_passages._search_shards

    def bounded(window):
        search = search_shards(window)

        def work(batches):
            batches = list(batches)
            assert max(Counter(a for b in batches for a in b.column("anchor").to_pylist()).values(), default=0) <= 20
            yield from search(iter(batches))

        return work

    monkeypatch.setattr(repeated_passages, "_search_shards", bounded)
    rows = [(i, f"{prose(i, 30)} a{i} {PASSAGE} z{i} {prose(1000 + i // 2, 20)}") for i in range(60)]
    found = by_id(repeated_passages.count_repeated_words(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["n_removed"] for i, r in found.items()} == {i: 40 * (i > 0) + 20 * (i % 2) for i in range(60)}
    test_repeated_passages(docs, docs.limit(0))


def test_rows_that_share_an_id_keep_their_own_words(spark):
    rows = [(1, PASSAGE), (2, f"{PASSAGE} {prose(50, 20)}"), (2, f"{prose(51, 60)} {PASSAGE}"), (2, prose(52, 70)), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted((i, (t or "").removesuffix(PASSAGE).removeprefix(PASSAGE).strip() if i == 2 else t or "") for i, t in rows)
    assert sorted((r["doc_id"], r["text"] or "") for r in repeated_passages.cut_documents(docs).collect()) == want
    counts = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in repeated_passages.count_repeated_words(docs).collect())
    assert counts == [(1, 40, 0), (2, 60, 40), (2, 70, 0), (2, 100, 40), (3, 0, 0), (3, 0, 0)]


def test_two_documents_vouch_for_an_anchor_that_many_have():
    anchor = np.array([7] * 1000 + [8] * 3 + [9, 10, 10], dtype=np.uint64)
    doc = np.array([*range(1000), 5, 5, 5, 1, 1, 2])
    away = repeated_passages._vouched_for(anchor, doc)
    assert (anchor[away] == 7).all() and away.sum() == 998 and not away[[0, 999]].any()


def test_contained_items(spark, docs, empty):
    near = PASSAGE.upper().replace(".", "!").split()
    items = [(1, PASSAGE), (2, " ".join(near[:-3])), (3, prose(77, 30)), (4, None), (5, "too few words"), (6, PASSAGE + prose(78, 60))]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(9, 1), (10, 1), (9, 2), (10, 2)}
    assert decontamination.contained_items(empty, items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_contained_items_as_comparing_all_pairs_does(spark):
    shingles = lambda t: {tuple(w[k : k + 5]) for w in [re.findall("[a-z]+", (t or "").lower())] for k in range(len(w) - 4)}
    rng = random.Random(3)
    items = [(k, prose(200 + k, size)) for k, size in enumerate([5, 6, 8, 9, 12, 13, 20, 21, 36, 37, 38, 68, 69, 70, 132, 133, 300])]
    items += [(90, "again " * 40), (91, "first second third fourth " + "again " * 40)]
    docs = [(1000, None), (1001, "")]
    for k in range(120):
        words = items[k % len(items)][1].split()
        for _ in range(k // 30):  # each changed word spoils five shingles at most
            words[rng.randrange(len(words))] = "changed"
        docs.append((k, " ".join([prose(300 + k, rng.randrange(400)), *words, prose(500 + k, rng.randrange(400))])))
    want = {}
    for d, text in docs:
        for i, item in items:
            share = len(shingles(item) & shingles(text)) / len(shingles(item))
            if share >= 0.8:
                want[d, i] = share
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contained_items(*tables).collect()}
    assert found == want and 40 < len(want)


@pytest.mark.parametrize("size", [17, 33, 65])
def test_items_of_any_size_are_candidates(size):
    rng = np.random.default_rng(size)
    seeds, missed = decontamination._SEEDS, 0
    largest = decontamination.size_class(size)
    assert size <= largest <= 1.25 * size
    for _ in range(3000):
        item = rng.integers(1 << 63, size=size, dtype=np.uint64)
        window = np.append(item[size // 5 :], rng.integers(1 << 63, size=2 * largest - size + size // 5, dtype=np.uint64))
        least = [decontamination.mix(part[:, None] * seeds).min(axis=0) for part in (item, window)]
        missed += not (least[0] == least[1]).any()
    assert missed == 0


def test_quality_rule_counts(docs, empty):
    found = by_id(quality_rules.judged_documents(docs))
    for i, text in TEXTS:
        words = words_of(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
        assert tuple(found[i])[1:7] == want, i
        assert not (failed and found[i]["kept"])
    assert found[1]["kept"]
    assert quality_rules.judged_documents(empty).count() == 0


def test_licenses(spark, docs, empty):
    rows = licenses.found_licenses(docs).collect()
    assert [(r["doc_id"], r["license"], r["likeness"]) for r in rows] == [(14, "MIT", 1.0)]
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT")
    quoted = spark.createDataFrame([(1, mit.replace("Software", "Program", 2)), (2, mit[: len(mit) // 3])], "doc_id long, text string")
    assert [(r["doc_id"], r["license"]) for r in licenses.found_licenses(quoted).collect()] == [(1, "MIT")]
    assert licenses.found_licenses(empty).count() == 0


def test_licenses_within_long_documents(spark):
    rows = [(k, f"{prose(k, 300)}\n\n{text.strip().replace('. ', f'.{chr(10) * 2}')}\n\n{prose(k + 100, 300)}") for k, (_, text) in enumerate(licenses.TEMPLATES)]
    rows.append((99, prose(99, 50) + ". (c) 2024 Acme Ltd. All rights reserved."))  # an invented notice
    found = {(r["doc_id"], r["license"]): r["likeness"] for r in licenses.found_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: found.get((k, name)) for k, (name, _) in enumerate(licenses.TEMPLATES)} == dict.fromkeys(range(len(licenses.TEMPLATES)), 1.0)
    assert found[99, "all-rights-reserved"] == 1.0


def _most_alike(text: str, template: str) -> float:
    """The highest Dice coefficient of the template and any run of lines, by trying all runs."""
    pairs = lambda t: (lambda w: Counter(zip(w, w[1:])))(re.findall(r"[a-z0-9]+", t.lower()))
    lines, want, best = text.split("\n"), pairs(template), 0.0
    for a in range(len(lines)):
        for b in range(a, len(lines)):
            own = pairs(" ".join(lines[a : b + 1]))
            best = max(best, 2 * (own & want).total() / max(own.total() + want.total(), 1))
    return best


def test_licenses_as_trying_all_runs_does(spark):
    rng = random.Random(5)
    templates = [("a", prose(60, 25)), ("b", prose(61, 12)), ("c", "one two one two one two"), ("d", "same same same same"), ("e", "single")]
    texts = []
    for k in range(60):
        words = re.findall("[a-z]+", prose(70 + k, 30) + " " + templates[k % 4][1] + " " + prose(170 + k, 10))
        for _ in range(k % 7):  # from exact copies to changed ones
            words[rng.randrange(28, len(words) - 8)] = "changed"
        texts.append((k, "".join(w + rng.choice("  \n") for w in words).strip()))
    found = licenses.found_licenses(spark.createDataFrame(texts, "doc_id long, text string"), templates).collect()
    want = {(k, name): best for k, text in texts for name, template in templates[:4] if (best := _most_alike(text, template)) >= 0.8}
    assert {(r["doc_id"], r["license"]): r["likeness"] for r in found} == pytest.approx(want)
    assert 0 < len(want) < 60


def test_licenses_in_texts_of_many_short_lines(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT")
    lines = "\n".join(f"of the {k}" for k in range(20_000))
    rows = [(1, f"{lines}\n{mit}"), (2, "\n\n".join(f"Copyright holder {k}\n{mit}" for k in range(300)))]
    found = licenses.found_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("license = 'MIT'").collect()
    assert {r["doc_id"] for r in found} == {1, 2} and min(r["likeness"] for r in found) > 0.99


def _labelled(spark, spoil, label):
    rows = [(i, spoil(prose(i, 80)) if i % 4 == 0 else prose(i, 80)) for i in range(800)] + [(800, None), (801, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bad = [(i, int((i % 4 == 0) == (label == "toxic"))) for i in range(800)] + [(3, None), (9000, 1)]
    return docs, spark.createDataFrame(bad, f"doc_id long, {label} int")


@pytest.mark.parametrize(
    "label, spoil, score",
    [
        ("quality", lambda t: t.upper() + "!!", lambda d, x: quality_model.quality_scores(d, quality_model.train_quality_model(d, x))),
        ("toxic", lambda t: t + " you wretched fool", lambda d, x: toxicity_model.toxicity_scores(d, toxicity_model.train_toxicity_model(d, x))),
    ],
)
def test_classifiers_on_held_out_rows(spark, empty, label, spoil, score):
    docs, labels = _labelled(spark, spoil, label)
    rows = by_id(score(docs, labels))
    assert len(rows) == 802 and all(0 <= r["score"] <= 1 for r in rows.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    held = [i for i, r in rows.items() if r["held_out"] and i < 800]
    right = sum(rows[i]["predicted"] == int((i % 4 == 0) == (label == "toxic")) for i in held)
    assert right / len(held) > 0.95
    assert score(docs, labels.limit(0)).count() == 802
    assert score(empty, labels).count() == 0


def test_page_text(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p>First  <b>bold</b><br>line<p>Second</p><div class='comments'>Nice!</div></article>"
    pages = [
        (1, "http://a.example/x/1", f"<html><head><title>t</title></head><body><nav>Menu</nav>{article}<footer>f</footer>"),
        (2, "http://b.example/n/1", "<body><div>Shop news</div><p>Own words of page one</p><div>Call us now</div><script>var a='<p>'</script>"),
        (3, "http://b.example/n/2", "<body><div>Shop news</div><p>Quite another text</p><div>Call us now</div>"),
        (4, None, None),
        (5, "no url", ""),
        (6, "http://c.example/", "plain text &lt;3 <a href='x"),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages.coalesce(1)).collect()}
    assert found == {
        1: "A & B\n\nFirst bold line\n\nSecond", 2: "Own words of page one", 3: "Quite another text", 4: "", 5: "", 6: "plain text <3",
    }
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_page_text_amid_long_menus_and_copies(spark):
    page = lambda words: f"<body><div>{prose(1, 60)}</div><p>{words}</p><div>{prose(2, 60)}</div>"
    texts = {k: f"Short article {k}" for k in range(3)} | {k: "Copied article" for k in range(10, 30)}
    pages = [(k, f"http://a.example/n/{k + 100}", page(words)) for k, words in texts.items()]
    # The same long article twice, with another date, beside another page.
    pages += [(k, f"http://b.example/n/{k}", f"<div>Menu</div><p>{prose(3, 90)}</p><p>Day {k}</p>") for k in (50, 51)]
    pages.append((52, "http://b.example/n/52", f"<div>Menu</div><p>{prose(4, 90)}</p>"))
    texts |= {k: f"{prose(3, 90)}\n\nDay {k}" for k in (50, 51)} | {52: prose(4, 90)}
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {r["page_id"]: r["text"] for r in found.collect()} == texts


@pytest.mark.parametrize("source,text", [
    ("<html><head><title>T</title><body><p>Without an end of the head", "Without an end of the head"),
    ("<head><meta charset=x><p>Nor a body", "Nor a body"),
    ("<p>Before<svg/> and <svg><text>no</text></svg>after <svg>an icon", "Before and after an icon"),
    ("<article><p>Text<article class='comment'>Nice!</article><div id='comment-list'>More</div></article>", "Text"),
    ("<article><p class='related-work'>Work</p><div class='ad-free'>Free</div><div class='related-posts'>x</div></article>", "Work\n\nFree"),
    ("a < b, 3<4 <a title='x > y'>link</a> <a title=don't>two</a> <a b=\"c>three", "a < b, 3<4 link two three"),
    ("<p>Cut off</p><a href='x", "Cut off"),
    ("<p>Start</p>" + "<a " * 400_000, "Start"),
    ("<p>Start</p>" + "<a b='" * 200_000 + "'>end", "Start\n\nend"),
    ("<p>Start</p>" + "<svg>" * 200_000 + "end", "Start\n\nend"),
], ids=lambda v: v[:30])
def test_text_is_kept_whatever_is_left_out_of_the_markup(source, text):
    began = time.process_time()
    found = page_text.main_text(page_text.page_lines(source), [])
    assert found.replace("\n\n", " ") == text.replace("\n\n", " ")
    assert time.process_time() - began < 5


def test_shared_lines_with_doubtful_names_go(spark):
    page = lambda own: page_text.page_lines(f"<article><p>{own}</p><p>Said twice</p><p class='related-work'>See also</p></article>")
    assert page_text.main_text(page("One"), [page("Two")]) == "One\n\nSaid twice"


def test_common_lines_are_longest():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(page_text.common_lines(a, b)) == best[-1][-1]


def test_pipeline_keeps_clean_documents(spark, vocabulary, tmp_path):
    rows = [(i, prose(i, 100), "en", "s", 0) for i in range(40)] + [(50, prose(3, 100), "en", "s", 0), (51, PASSAGE, "en", "s", 0), (52, None, "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert set(range(40)) <= set(kept) and not {50, 51} & set(kept)


@pytest.fixture(scope="module")
def side_tables(spark, vocabulary, tmp_path_factory):
    folder = tmp_path_factory.mktemp("side")
    spark.createDataFrame([(i, 1) for i in (1, 2, 3, 9, 10)], "doc_id long, quality int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_tables(spark, docs, empty, side_tables, name, stage):
    names = "simhash doc version removed redundant item_id label score".split()  # names that operators use inside
    odd = docs.union(docs).select("doc_id", "text", "n_chars", *(F.lit(k).alias(n) for k, n in enumerate(names)))
    kept = stage(spark, odd, side_tables)
    if name != "encoding":
        assert kept.columns == odd.columns
        assert all(tuple(r)[3:] == tuple(range(len(names))) for r in kept.collect())
    ids = Counter(r["doc_id"] for r in kept.collect())
    times = 1 if name == "near_duplicates" else 2
    gone = {"near_duplicates": {2, 3, 5, 6, 13}, "decontamination": {9, 10}}.get(name, set())
    assert ids == {i: 2 if i is None else times for i, _ in TEXTS if i not in gone} or name == "quality"
    assert stage(spark, odd.limit(0), side_tables).count() == 0
