import hashlib
import random
from collections import Counter

import pytest

from cinelake.llm import repeats


def brute(rows, window):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[s : s + window] for d in data.values() for s in range(len(d) - window + 1))
    out = set()
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - window + 1):
            if count[d[s : s + window]] > 1:
                gone[s : s + window] = b"\1" * window
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.add((i, len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def digests(docs):
    return repeats.kept_digest(repeats.without_repeats(docs, repeats.find_repeats(docs)))


def test_cut_texts(make_docs):
    """A made-up passage in two texts, and ids that are null or stand for two texts."""
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(100))
    docs = make_docs([(1, f"river {shared} stone"), (2, f"é{shared}"), (3, "light"), (3, "over"), (None, "hill"), (None, None)], lambda i: "s")
    cut = repeats.without_repeats(docs, repeats.find_repeats(docs))
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in cut.collect())
    assert kept == [(0, ""), (0, "hill"), (1, "river  stone"), (2, "é"), (3, "light"), (3, "over")]


def rows(rng):
    """Made-up texts: shared passages of many lengths, copies with edits, periodic texts."""
    words = ["river", "é", "of", "stone", "日本", "and", "light", "x"]
    say = lambda n: " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n))
    passages = [say(n) for n in (20, 28, 30, 33, 40, 90)]
    texts = [say(rng.randint(1, 60)) + rng.choice(["", " "]) + rng.choice(passages) + rng.choice(["", "."]) + say(rng.randint(0, 60)) for _ in range(60)]
    for _ in range(25):
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    return list(enumerate([*texts, texts[3], None, "", "ab" * 300, "a" * 199, "a" * 200, "a" * 200, "q" * 201, passages[5], passages[5] * 2]))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_counting_every_window(make_docs, monkeypatch, seed):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)
    docs = rows(random.Random(seed))
    assert set(map(tuple, digests(make_docs(docs)).collect())) == brute(docs, 200)


def test_long_texts_are_hashed_in_segments(make_docs, monkeypatch):
    docs = [(i, t) for i, t in rows(random.Random(3))]
    docs.append((500, "".join(t or "" for _, t in docs)))
    want = brute(docs, 200)
    monkeypatch.setattr(repeats, "SEGMENT", 700)
    assert set(map(tuple, digests(make_docs(docs)).collect())) == want


def test_no_documents(make_docs):
    assert digests(make_docs([])).count() == 0
