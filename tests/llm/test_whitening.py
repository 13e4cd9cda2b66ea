"""Whitening against a plain eigendecomposition of the covariance."""

import math

import numpy as np
import pytest

from cinelake.llm import whitening
from cinelake.llm.whitening import Spectrum, integer_vectors, secular_roots, whiten, whitened_embeddings


def expected(x):
    """Eigenvalues by falling size and the vectors projected on unit eigenvectors, scaled, of integer rows ``x``."""
    c = x - x.sum(0) / len(x)
    vals, vecs = np.linalg.eigh(c.T @ c / len(x))
    order = np.argsort(-vals)[:8]
    return vals[order], c @ vecs[:, order] / np.sqrt(vals[order]), vals.sum()


def test_secular_roots_are_eigenvalues():
    rng = np.random.default_rng(1)
    d, z = np.sort(rng.normal(size=12)) * 10, rng.normal(size=12)
    roots, gaps = secular_roots(d, z)
    assert np.allclose(roots, np.linalg.eigvalsh(np.diag(d) + np.outer(z, z)), rtol=1e-12)
    assert np.allclose(gaps, d[:, None] - roots, atol=1e-12)


@pytest.mark.parametrize("kind", ["plain", "low rank", "repeated", "one column", "constant columns", "few"])
def test_updates_equal_the_scatter(kind):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(700, 20)) * 300).astype(int) + 100_000
    x = {"plain": x, "low rank": x[:, :3] @ rng.integers(-3, 4, (3, 20)), "repeated": np.repeat(x[:3], 200, 0), "one column": x[:, :1],
         "constant columns": np.where(np.arange(20) % 3, x, 5), "few": x[:4]}[kind]
    s = Spectrum(np.zeros(x.shape[1], np.int64))
    for at in range(0, len(x), 130):
        s.add(x[at : at + 130])
    c = x - x.mean(0)
    want = c.T @ c
    assert (s.n, s.sums.tolist()) == (len(x), x.sum(0).tolist())
    assert np.allclose(s.vecs.T @ s.vecs, np.eye(x.shape[1]), atol=1e-9)
    assert np.allclose(s.vecs * s.vals @ s.vecs.T, want, atol=1e-9 * max(np.abs(want).max(), 1))


def test_test_tables(spark, sf001, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    keep = [r for r in rows if r.embedding and all(v is not None and math.isfinite(v) for v in r.embedding)]
    x = np.array([[math.floor(1024 * float(v)) + 100_000 for v in r.embedding] for r in keep], dtype=np.int64)
    vals, white, trace = expected(x)
    found = whitened_embeddings(spark, sf001).collect()
    assert len(found) == 8 * len(keep)
    at = {r.vec_id: i for i, r in enumerate(keep)}
    got = np.zeros_like(white)
    for r in found:
        got[at[r.vec_id], r.component - 1] = r.whitened
        assert r.n == len(keep) and r.identity_error < 1e-9 and math.isclose(r.explained, vals[r.component - 1] / trace, rel_tol=1e-9)
    assert np.allclose(got * np.sign((got * white).sum(0)), white, atol=1e-8)
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert {r.vec_id: r.deviation for r in found} == {r.vec_id: int(deviation[i]) for i, r in enumerate(keep)}


SCHEMA = "vec_id long, embedding array<float>, whitened string, n string, x string"


def test_odd_vectors(spark):
    vectors = [[1.0, 2.0], [1.5, 2.0], [1.5, 2.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0], [-3.0, 2.0]]
    rows = spark.createDataFrame([(None if i == 1 else i, v, "a", "b", "c") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    found = whiten(integer_vectors(rows)).collect()
    assert sorted(((r.vec_id, len(r.whitened)) for r in found), key=str) == sorted([(0, 1), (None, 1), (2, 1), (9, 1)], key=str)
    assert all(r.n == 4 and r.explained == [1.0] for r in found)


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [0.1, 0.2], "", "", "") for i in range(5)], SCHEMA)
    assert [(r.whitened, r.deviation) for r in whiten(integer_vectors(same)).collect()] == [([], 0)] * 5
    assert whiten(integer_vectors(same.limit(0))).collect() == []


def test_deviation_beyond_a_long(spark):
    far = spark.createDataFrame([(0, [0]), (1, [3_000_000_000])], "vec_id long, x array<long>")
    assert {int(r.deviation) for r in whiten(far).collect()} == {9 * 10**18}
    farther = spark.createDataFrame([(0, [0, 0]), (1, [3_000_000_000, 3_000_000_000])], "vec_id long, x array<long>")
    assert {int(r.deviation) for r in whiten(farther).collect()} == {18 * 10**18}
