import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm.language_model import draw_tables, score_texts



def held_out():
    return F.col("doc_id") >= 5000


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_base_scores_equal_plain_counts(make_docs, odd_texts):
    rows = odd_texts + [(5000 + i, t) for i, t in odd_texts[::3]] + [(6000, "never seen river")]
    count = Counter(w for i, t in rows if i < 5000 for w in tokens(t))
    total = sum(count.values())
    got = {r.doc_id: r for r in score_texts(make_docs(rows), held_out()).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        own, r = tokens(text), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i >= 5000, len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))


def test_probabilities_of_all_texts_add_up_to_one(make_docs):
    """Made-up language of two words; ``u`` stands for all unknown words."""
    rng = random.Random(3)
    train = [(i, " ".join(rng.choices("ab", [3, 1], k=rng.randint(0, 2)))) for i in range(300)]
    every = [" ".join(x) for n in range(8) for x in itertools.product("abu", repeat=n)]
    got = score_texts(make_docs(train + list(enumerate(every, 5000))), held_out()).where("held_out").collect()
    total = sum(10**r.score for r in got)
    assert 0.97 < total < 1 + 1e-5


def test_context_helps_on_held_out_texts(make_docs):
    """Made-up texts in which most words determine the next one."""
    rng = random.Random(8)
    follows = {i: rng.randrange(200) for i in range(200)}

    def text():
        at, out = rng.randrange(200), []
        for _ in range(30):
            out.append(f"w{at}")
            at = follows[at] if rng.random() < 0.8 else rng.randrange(200)
        return " ".join(out)

    got = score_texts(make_docs([(i, text()) for i in range(1500)] + [(5000 + i, text()) for i in range(100)]), held_out()).where("held_out").collect()
    assert sum(r.score for r in got) > 0.95 * sum(r.base_score for r in got)


def test_table_counts_follow_the_seating_process():
    """With a discount of zero, tables are a sum of independent choices with a known mean."""
    rng = np.random.default_rng(1)
    for n in (3, 40, 2000):
        mean = sum(2.0 / (2.0 + i) for i in range(n))
        assert draw_tables(np.full(4000, n), np.full(4000, 2.0), 0.0, rng).mean() == pytest.approx(mean, rel=0.03)


def test_no_documents(make_docs):
    assert score_texts(make_docs([]), held_out()).count() == 0
    assert score_texts(make_docs([(5000, "a b"), (5001, None)]), held_out()).count() == 2


def test_every_word_has_a_context_of_its_own(make_docs):
    """Made-up texts of two words, in which each of 600 first words is always followed by the same second one."""
    pairs = [f"first{i} second{i}" for i in range(600)]
    mixed = [f"first{i} second{(i + 7) % 600}" for i in range(600)]
    rows = list(enumerate(pairs * 5)) + list(enumerate(pairs + mixed, 5000))
    got = {r.doc_id - 5000: r.score for r in score_texts(make_docs(rows), held_out()).where("held_out").collect()}
    assert all(got[i] > -math.log10(600) - 0.7 for i in range(600))
    assert all(got[i] > got[600 + i] + 2 for i in range(600))
