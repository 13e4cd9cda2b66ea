import random
import zlib

from cinelake.llm.quality import score_documents, train


def test_scores_held_out_texts_right(spark, make_docs):
    """Made-up texts: good ones read like sentences, bad ones are shouted or repeat one word."""
    rng = random.Random(4)
    words = ["river", "stone", "of", "the", "light", "tall", "and", "over"]
    good = lambda: ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(6)) + "."
    bad = lambda: rng.choice([" ".join(rng.choices(words, k=40)).upper() + "!!", " ".join([rng.choice(words)] * 50)])
    rows = [(i, good() if i % 4 else bad()) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows[:800]] + [(5000, None)], "doc_id long, quality int")
    docs = make_docs(rows + [(2000, None), (2001, "")])
    got = score_documents(docs, train(docs, labels)).collect()
    held = [r for r in got if r.doc_id < 1200 and r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in held) > 0.97 * len(held)
    assert len(got) == 1202 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)


def test_without_labels_or_documents(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = make_docs([(1, "a b"), (2, None)])
    assert {r.score for r in score_documents(docs, train(docs, none)).collect()} == {0.5}
    assert score_documents(make_docs([]), train(make_docs([]), none)).count() == 0
