import hashlib
import re
from collections import defaultdict

from cinelake.llm.exact_dedup import copy_groups


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(norm.encode()).hexdigest()) for norm, g in groups.items() for _, i in g}


def test_groups_equal_a_dictionary_of_texts(make_docs, odd_texts):
    assert set(map(tuple, copy_groups(make_docs(odd_texts)).collect())) == expected(odd_texts)


def test_a_group_that_spans_partitions_keeps_one_row(make_docs):
    rows = [(i, "same text" + " " * (i % 5)) for i in range(900)] + [(1000 + i, f"other {i}") for i in range(30)]
    got = copy_groups(make_docs(rows))
    assert set(map(tuple, got.collect())) == expected(rows)


def test_no_documents(make_docs):
    assert copy_groups(make_docs([])).count() == 0
