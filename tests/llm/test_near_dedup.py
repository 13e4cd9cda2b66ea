import random
import re

import pytest

from cinelake.llm.graph import components
from cinelake.llm.near_dedup import _marked, near_groups


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def brute(rows, words):
    sets = {}
    for i, text in rows:
        split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(split))
        sets[i] = {tuple(split[j : j + n]) for j in range(len(split) - n + 1)} if n else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(sets, links)
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_equals_all_pairs(make_docs, odd_texts, words):
    """Adds made-up chains of edits: neighbours are similar enough, the ends of a chain are not."""
    rng = random.Random(9)
    rows, at = list(odd_texts), 1000
    for _ in range(12):
        text = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(12):
            text = list(text)
            for _ in range(max(1, len(text) // 45)):
                text[rng.randrange(len(text))] = f"n{rng.randint(0, 10**6)}"
            rows.append((at, " ".join(text)))
            at += 1
    rng.shuffle(rows)
    assert set(map(tuple, near_groups(make_docs(rows), words).collect())) == brute(rows, words)


def test_no_documents(make_docs):
    assert near_groups(make_docs([])).count() == 0


def test_marked_rows_are_those_asked_for_and_few_others(make_docs):
    docs = make_docs([(i, str(i)) for i in range(4000)] + [(8, "again"), (None, "no id")])
    asked = docs.where("doc_id % 8 = 0").select("doc_id")
    found = [(r.doc_id, r.text) for r in _marked(docs, asked).collect()]
    assert len(set(found)) == len(found) < 1200
    assert {(i, str(i)) for i in range(0, 4000, 8)} | {(8, "again")} <= set(found)
    assert not _marked(docs, asked.limit(0)).count()


def test_components_of_long_paths(spark):
    rng = random.Random(1)
    ids = list(range(200))
    rng.shuffle(ids)
    links = [*zip(ids[:80], ids[1:81], strict=True), *zip(ids[90:], ids[91:], strict=False), (5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = smallest_reachable(ids, links)
    assert got == {i: r for i, r in want.items() if i != r}
