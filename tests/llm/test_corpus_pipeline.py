import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, make_docs, tmp_path):
    """Made-up corpus: sentences, shouted texts, copies and near copies."""
    rng = random.Random(7)
    words = [a + b for a in ("ri", "sto", "li", "ta", "o", "a") for b in ("ver", "ne", "ght", "ll", "nd")]
    good = lambda: ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(8)) + "."
    rows = [(i, good() if i % 5 else " ".join(rng.choices(words, k=40)).upper() + "!!") for i in range(800)]
    clean = [i for i, _ in rows if i % 5]
    text = dict(rows)
    rows += [(1000 + i, text[i] + " ") for i in clean[:20]] + [(2000 + i, text[i] + " River.") for i in clean[20:40]] + [(3000, None)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.schema == docs.schema
        docs = spark.createDataFrame(out.collect(), out.schema)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    after_quality, after_copies, after_near, _ = left
    assert after_quality >= set(clean) and len([i for i in after_quality if i < 800 and i % 5 == 0]) < 5
    # Of equal texts the longer original stays; near copies leave the smaller id.
    assert after_copies & {*clean, *range(1000, 2000)} == {*clean[20:], *(1000 + i for i in clean[:20])}
    assert after_near & set(range(2000, 3000)) == set() and after_near >= set(clean[20:])
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.count() == docs.count() and encoded.where("n_tokens > 0").count() > 500
    assert encoded.where("octet_length(ids) = 4 * n_tokens").count() == docs.count()
