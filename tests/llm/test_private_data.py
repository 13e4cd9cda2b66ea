"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cinelake.llm.private_data import _with_entities, find_private_data, sanitised, span_digest

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind != "phone" or 8 <= len(digits) <= 15:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def texts():
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y.z.com_u@v.w", "@", "a@b", "é", "🙂", " ", ".", "1.2.3.4", "256.1.1.1", "001.02.3.0004", "1.2.3.4.5.6.7.8.9", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "41111111111111110", "+49 (30) 1234-567", "+1 2", "++3 55 66 77 88 9", "7", "-", "word", "+", "\n"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    return list(enumerate([None, "", *made, made[0], "a" * 30_000 + "@", "9" * 30_000, "a.b@c.de " * 500]))


def test_spans_equal_plain_patterns(make_docs):
    rows = texts()
    got = {r.doc_id: r for r in span_digest(find_private_data(make_docs(rows))).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want = brute(text)
        r = got[i]
        assert [s for s in r.spans.split(",") if s and not s.startswith("term")] == want
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in want) for k in PLAIN]


def test_terms_that_give_an_entity_away_are_hidden(make_docs):
    rng = random.Random(2)
    common = ["river", "stone", "light", "over"]
    plain = [(i, " ".join(rng.choices(common, k=12))) for i in range(300)]
    told = [(1000 + i, f"{rng.choice(common)} Zorblat {rng.choice(common)} at zed@ex.org over") for i in range(4)]
    docs = make_docs(plain + told)
    found = find_private_data(docs)
    clean = {r.doc_id: r.text for r in sanitised(docs, found).collect()}
    assert all(clean[i] == t for i, t in plain)
    for i, text in told:
        assert clean[i] == text.replace("Zorblat", "[...]").replace("zed@ex.org", "[email]")


def test_terms_far_from_the_entity_are_hidden_everywhere(make_docs):
    rng = random.Random(3)
    common = ["river", "stone", "light", "over"]
    some = lambda n: " ".join(rng.choices(common, k=n))
    plain = [(i, some(12)) for i in range(300)]
    told = [(1000 + i, f"Zorblat {some(9)}, {some(30 + i)} zed@ex.org {some(300)} zorblat {some(3)}") for i in range(4)]
    docs = make_docs([*plain, *told, (None, told[0][1]), (1000, some(5))])
    rows = sanitised(docs, find_private_data(docs)).collect()
    assert len(rows) == 306
    hide = lambda text: text.replace("Zorblat", "[...]").replace("zorblat", "[...]").replace("zed@ex.org", "[email]")
    assert sorted(r.text for r in rows if "[" in r.text) == sorted(hide(text) for _, text in [*told, told[0]])


def test_words_that_share_a_text_by_chance_stay(make_docs):
    rng = random.Random(4)
    rows = [(i, f"{' '.join(rng.choices('abcdefghijkl', k=9))} word{chr(97 + i % 26)}{chr(97 + i // 26)}" + " office@ex.org" * (i % 3 == 0)) for i in range(300)]
    rows += [(i + 1000, text + " more") for i, text in rows[:60]]
    assert all("term" not in r.spans for r in span_digest(find_private_data(make_docs(rows))).collect())


def test_a_text_with_very_many_addresses(make_docs):
    text = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255} é" for i in range(100_000))
    docs = make_docs([(1, text), (2, text + " end"), (3, "none")])
    found = find_private_data(docs)
    spans = {r.doc_id: r for r in span_digest(found).collect()}
    assert spans[1].base_sha256 == spans[2].base_sha256 == hashlib.sha256(",".join(brute(text)).encode()).hexdigest()
    clean = {r.doc_id: r.text for r in sanitised(docs, found).collect()}
    assert clean[1] == " ".join(["[ip] é"] * 100_000)


def test_no_documents(make_docs):
    assert span_digest(find_private_data(make_docs([]))).count() == 0


def test_only_texts_with_entities_are_looked_at_again(make_docs):
    rows = make_docs([(1, "plain words"), (2, "write to ann@example.org"), (3, "10.0.0.999")]).withColumn("version", F.xxhash64("text"))
    assert {r.doc_id: r.holder for r in _with_entities(rows).collect()} == {1: None, 2: "write to ann@example.org", 3: None}
