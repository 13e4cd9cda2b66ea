import math
import random

from pyspark.sql import functions as F

from cinelake.llm import topk


def brute(rows, k=5):
    ok = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in ok if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(ok[q], ok[c], strict=False)), c) for c in ok if c != q)[:k]
        out |= {(q, n, c, -s) for n, (s, c) in enumerate(best, 1)}
    return out


def search(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    return set(map(tuple, topk.top_matches(topk.quantised(table), F.col("vec_id") % 50 == 0).collect()))


def test_equals_all_pairs_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 2)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 70)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-64, 64) / 64 * (rng.random() < 0.6) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[50][1]) for i in range(40)]  # ties
    rows += [(400, None), (401, []), (402, [None] * 8), (450, [float("nan")] * 8), (403, [math.inf] + [0.0] * 7), (404, [1.0, 1.0])]
    assert search(spark, rows) == brute(rows)


def test_few_or_no_candidates(spark):
    for rows in ([], [(0, [1.0])], [(0, [1.0]), (1, [0.5]), (2, [0.5])]):
        assert search(spark, rows) == brute(rows)
