"""Benchmark passages against a plain search."""

import hashlib
import re

from cinelake.llm import decontamination
from cinelake.llm.decontamination import contamination, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            w = words_of(item)
            n = min(size, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(ids)))
    return sorted(out, key=str)


ITEMS = [
    (7, "One two, three four five six seven eight nine TEN eleven twelve."), (10, "alpha beta"), (9, None), (8, " ... "),
    (11, "one two three four five six seven eight nine ten"), (12, "É-a é-a b c"), (13, "a a a a a a a a a a a a"), (None, "gamma delta"),
]
DOCS = [
    (1, None), (2, ""), (3, "?!"), (4, "x ONE-two three four five six seven eight nine ten. eleven TWELVE y alpha! beta"), (5, "alpha  \n beta"), (5, "alpha x beta"),
    (6, "two three four five six seven eight nine ten eleven twelve " * 3), (8, "é a É a b c É A é a b c"), (9, "a " * 30 + "b"), (10, "Gamma delta"),
    (None, "so alpha beta"), (None, "no"), (12, "w " * 60_000 + "alpha beta " + "v " * 10), (5, "alpha  \n beta"), (14, "one two three four five six seven eight nine"),
]


def _found(make_docs, spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    return [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(make_docs(DOCS), items).collect()]


def test_equals_plain_search(spark, make_docs):
    want = [(d, n, h, [i for i in ids if i != "None"]) for d, n, h, ids in expected(DOCS, ITEMS)]
    assert sorted(_found(make_docs, spark), key=str) == sorted(want, key=str)


def test_shuffled_windows_give_the_same(spark, make_docs, monkeypatch):
    broadcast = sorted(_found(make_docs, spark), key=str)
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert sorted(_found(make_docs, spark), key=str) == broadcast


def test_cuts_passages_and_drops_documents(spark, make_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = make_docs([(1, None), (2, "Keep this: alpha, Beta. And, this!"), (3, "alpha beta"), (4, "(no hit) É"), (5, " a b alpha beta"), (6, "so alpha beta, so alpha beta so?")])
    left = without_passages(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: None, 2: "Keep this: And, this!", 4: "(no hit) É", 5: " a b "}
    assert {r.doc_id: r.text for r in without_passages(docs, items, most=0.7).collect()}[6] == "so so so?"


def test_empty_tables(spark, make_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination(make_docs([]), nothing).collect() == []
    assert [(r.n_hit, r.spans) for r in contamination(make_docs([(1, "a b")]), nothing).collect()] == [(0, [])]


def test_test_tables(spark, sf001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select({"documents": "doc_id", "benchmark": "item_id"}[name], "text").collect()]
    want = [(d, n, h, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), h > 0) for d, n, h, ids in _fast(read("documents"), read("benchmark"))]
    assert sorted(map(tuple, decontamination.contaminated_documents(spark, sf001).collect())) == sorted(want)


def _fast(docs, items):
    """The same as ``expected`` for items of ten words and more, by one dictionary of windows."""
    windows = {}
    for item_id, text in items:
        w = words_of(text)
        for i in range(len(w) - 9):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item_id))
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for i in range(len(words) - 9):
            if found := windows.get(tuple(words[i : i + 10])):
                hit.update(range(i, i + 10))
                ids |= found
        yield doc_id, len(words), len(hit), sorted(ids)
