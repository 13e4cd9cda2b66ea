"""Small made-up document tables for the text operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id long, bucket string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs; the columns after n_chars clash with names that the operators use."""

    def build(rows, source=lambda i: f"s{(i or 0) % 3}"):
        return spark.createDataFrame(
            [(i, t, "en", source(i), None if t is None else len(t), 1, "x") for i, t in rows], SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with the awkward cases: null, empty, blank, copies, very long and non-ASCII ones."""
    rng = random.Random(5)
    words = ["ab", "The", "river", "Éa", "日本", "x1", "of", "stone", "a.b", "🙂", "tall", "light"]
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    long = " ".join(rng.choices(words, k=30_000))
    texts = [None, "", " \n\t", None, "", *plain, *plain[:9], plain[0].replace(" ", "\n"), plain[1] + "  ", long, long, long + " end", "x" * 50_000, "a b"]
    return list(enumerate(texts))
