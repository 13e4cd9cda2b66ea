import re
from collections import defaultdict

import pytest

from cinelake.llm.mixing import mix_sources


def targets(sizes, share=1.5):
    """Share the words by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        got = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_} | {s: 2 * sizes[s] for s in full}
        above = {s for s in open_ if got[s] > 2 * sizes[s]}
        if not above:
            return got
        full |= above


@pytest.mark.parametrize("sources", [["a", "b", "c"], ["a"], [None, "Z", "a", "é"], ["x", None]])
def test_targets_caps_and_reruns(make_docs, sources):
    # One source holds most rows; every tenth text has no words.
    source = lambda i: sources[i % len(sources)] if i % 4 == 0 else sources[0]
    rows = [(i, None if i % 20 == 0 else " ".join(["w"] * (i * 7 % 50))) for i in range(600)]
    got = mix_sources(make_docs(rows, source)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows}
    of, taken = defaultdict(int), defaultdict(int)
    for i in size:
        of[source(i)] += size[i]
    want = targets(of)
    assert sorted(r.doc_id for r in got) == sorted(size)
    for r in got:
        s = source(r.doc_id)
        assert (r["size"], r.source_size) == (size[r.doc_id], of[s])
        assert r.target == pytest.approx(want[s])
        assert r.taken <= 2 * r["size"] and r.taken == r.copies * r["size"]
        taken[s] += r.taken
    for s in of:
        assert taken[s] == pytest.approx(want[s], abs=5)
    assert sorted(got) == sorted(mix_sources(make_docs(rows[::-1], source)).collect())


def test_no_documents_and_no_words(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    assert {r.taken for r in mix_sources(make_docs([(1, None), (2, "")])).collect()} == {0}


def test_a_document_as_long_as_all_others_together(make_docs):
    """Sources of made-up texts: 200 short ones and one with as many words as all of them. Half the words are wanted, or less, or more."""
    rows = [(i, "w " * (20000 if i % 201 == 200 else 100)) for i in range(201 * 3)]
    docs = make_docs(rows, lambda i: f"s{i // 201}").cache()
    for seed in range(3):
        for share in (0.2, 0.5, 0.9):
            got = mix_sources(docs, share=share, seed=seed).groupBy("target").agg({"taken": "sum"}).collect()
            assert all(abs(taken / target - 1) < 0.02 for target, taken in got), (seed, share, got)
