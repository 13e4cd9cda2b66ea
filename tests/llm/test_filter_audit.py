"""The filter audit against applying every order of filters to every document."""

import re
from collections import defaultdict
from itertools import permutations

from cinelake.llm.filter_audit import audit, document_filter_audit, failure_counts, packed_outcomes

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, labels):
    """Rows by part, order and step, from one simulated run for each part and order. ``docs``: id, text, source."""
    docs = [(i, t or "", s or "") for i, t, s in docs]
    smallest = {}
    for i, t, _ in docs:
        smallest[t] = min(i, smallest.get(t, i))
    parts = defaultdict(list)
    for i, t, s in docs:
        w = SPACE.findall(t)
        fails = {f for f, bad in {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": i > smallest[t]}.items() if bad}
        parts[s].append((fails, *labels.get(i, (0, 0))))
    rows = {}
    for part, members in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                shapley[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in m[0] for m in members) - len(gone), sum(m[0] == {f} for m in members),
                    sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def found(df):
    rows = df.collect()
    out = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_equals_applying_every_order(spark, make_docs, odd_texts):
    prose = " ".join(f"w{i}" for i in range(210))
    made = [prose, prose, prose + " #", prose + " #", "LOUD " + prose, ("A B " * 150), ("A B " * 150), ("a b " * 150) + "|", prose + " x"]
    texts = [*odd_texts, *((100 + i, t) for i, t in enumerate(made))]
    labels = {i: (i % 2, int(i % 3 == 0)) for i, _ in texts if i % 5}
    docs = make_docs(texts, source=lambda i: [None, "", "a", "b"][i % 4])
    counts = failure_counts(docs, _labels(spark, [(i, *v) for i, v in labels.items()]))
    assert found(audit(counts, "ABCDE")) == expected([(r.doc_id, r.text, r.source) for r in docs.collect()], labels)


def test_test_tables(spark, sf001):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert found(document_filter_audit(spark, sf001)) == expected(docs, labels)


def test_counters_do_not_overflow(spark):
    """Made-up counts of ten billion billion documents fill a field without touching the next."""
    many = 2**61
    counts = spark.createDataFrame([("p", 1, many, 0, many), ("p", 3, many, many, 0), ("p", 0, 5, 0, 0)], "part string, mask long, all long, good long, toxic long")
    rows = found(audit(counts, "AB"))
    assert rows["p", "AB", 1][:2] == (5, 2 * many) and rows["p", "AB", 2][:3] == (5, 0, many)
    assert rows["p", "BA", 1][:2] == (many + 5, many) and rows["p", "BA", 2] == (5, many, many, many, 0, many, 3 * many)


def test_fields_hold_single_outcomes():
    packed = packed_outcomes("ABCDE")
    assert packed[0] == 0 and len(packed) == 32
    assert all(p.bit_count() == 120 for p in packed[1:])  # removed exactly once in each order


def test_null_and_repeated_ids(spark, make_docs):
    counts = failure_counts(make_docs([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")], source=lambda i: "s"), _labels(spark, [(None, 1, 1), (3, 1, None), (3, 0, 0)]))
    assert {r["mask"]: (r["all"], r["good"], r["toxic"]) for r in counts.collect()} == {1: (2, 1, 0), 17: (3, 1, 0)}


def test_empty_tables(spark, make_docs):
    assert audit(failure_counts(make_docs([]), _labels(spark, [])), "ABCDE").collect() == []
