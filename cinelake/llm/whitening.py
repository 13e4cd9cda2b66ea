"""Whitening embeddings by an incremental eigendecomposition.

Each partition keeps the eigenvalues and eigenvectors of the scatter of the vectors it has seen. New vectors are centred
and enter as rank-one updates: the new eigenvalues are the roots of a secular equation, after directions that don't
change are deflated. The partitions' spectra are combined in the same way, a few at a time, until one is left. A last
pass over all vectors takes their covariance in that basis (Rayleigh-Ritz), which brings the eigenvectors to full
precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import prepare, read, written

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
MERGED = 32  # partial results that one task combines

_TINY = np.finfo(float).eps
_SPECTRUM = "part long, n long, sums array<long>, vals array<double>, vecs array<double>"
_MOMENTS = "part long, n long, first array<double>, second array<double>"


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z**2 / (d - x)) = 0`` for ascending, distinct ``d`` and ``z`` without zeros.

    There is one root after each entry of ``d``. Returns ``roots`` and ``gaps[i, j] = d[i] - roots[j]``; the gaps are
    computed from the nearest entry of ``d``, so they keep their precision where a root all but meets one.
    """
    k = len(d)
    right = np.append(d[1:], d[-1] + z @ z)
    width = right - d
    middle = d + width / 2
    above = 1 + (z**2 / (d[:, None] - middle).T).sum(1) < 0  # the root lies in the upper half
    above[-1] = False
    near = np.where(above, np.arange(k) + 1, np.arange(k))
    poles = d[:, None] - d[near]
    low, high = np.where(above, -width / 2, 0.0), np.where(above, 0.0, width)
    for _ in range(70):
        x = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            rising = 1 + (z[:, None] ** 2 / (poles - x)).sum(0) < 0
        low, high = np.where(rising, x, low), np.where(rising, high, x)
    x = np.where(above, low, high)  # the end that isn't the pole itself
    return d[near] + x, poles - x


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of the scatter of some integer vectors, with their exact sums."""

    def __init__(self, sums: np.ndarray, n: int = 0, vals: np.ndarray | None = None, vecs: np.ndarray | None = None):
        self.n, self.sums = n, sums
        self.vals = np.zeros(len(sums)) if vals is None else vals
        self.vecs = np.eye(len(sums)) if vecs is None else vecs

    def update(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself to the scatter."""
        d, q, z = self.vals, self.vecs, v @ self.vecs
        tol = 8 * _TINY * max(d[-1], z @ z)
        # Where two eigenvalues agree, a rotation of their vectors leaves one of them out of the update.
        last = None
        for i in np.flatnonzero(z**2 > tol * _TINY):
            if last is not None and d[i] - d[last] <= tol:
                r = np.hypot(z[last], z[i])
                c, s = z[i] / r, z[last] / r
                q[:, [last, i]] = q[:, [last, i]] @ np.array([[c, s], [-s, c]])
                z[last], z[i] = 0.0, r
            last = i
        live = np.flatnonzero(z**2 > tol * _TINY)
        if not len(live):
            return  # too short to change anything
        roots, gaps = secular_roots(d[live], z[live])
        # The weights for which these roots are exact; they give vectors that are orthogonal to working precision.
        apart = d[live][:, None] - d[live]
        np.fill_diagonal(apart, 1.0)
        ratio = -gaps / np.where(np.eye(len(live), dtype=bool), 1.0, -apart)
        weights = np.sqrt(np.abs(ratio.prod(1))) * np.where(z[live] < 0, -1.0, 1.0)
        turned = weights[:, None] / gaps
        turned /= np.linalg.norm(turned, axis=0)
        q[:, live] = q[:, live] @ turned
        d[live] = roots
        order = np.argsort(d, kind="stable")
        self.vals, self.vecs = d[order], q[:, order]

    def merge(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these sums whose centred scatter is ``rows.T @ rows``."""
        if self.n and n:
            between = self.sums / self.n - sums / n
            self.update(between * np.sqrt(self.n / (self.n + n) * n))
        for row in rows:
            self.update(row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        """Add the rows of ``x``. Many rows are first turned into as few as they have columns, with the same scatter."""
        sums = x.sum(0)
        centred = _centred(x, len(x), sums)
        self.merge(len(x), sums, np.linalg.qr(centred, "r") if len(x) > x.shape[1] else centred)

    def row(self, part: int) -> pa.RecordBatch:
        return _row(_SPECTRUM, part, self.n, self.sums, self.vals, self.vecs.ravel())


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n`` without rounding the large common part."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _row(schema: str, part: int, n: int, *arrays: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int64()), pa.array([n], pa.int64()), *(pa.array([a.tolist()], pa.list_(pa.from_numpy_dtype(a.dtype))) for a in arrays)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _combined(parts: DataFrame, schema: str, combine: Callable[[pa.Table], pa.RecordBatch]) -> dict | None:
    """One row from all rows of ``parts``, of which no task reads more than ``MERGED``. None if there are none."""
    parts = written(parts, "whitening-parts")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = parts.withColumn("part", F.floor(F.col("part") / MERGED)).groupBy("part").applyInArrow(lambda t: pa.Table.from_batches([combine(t.sort_by("part"))]), schema)
        last //= MERGED
    found = parts.first()  # a few numbers for each pair of dimensions
    return found and found.asDict()


def _merge_spectra(parts: pa.Table) -> pa.RecordBatch:
    rows = parts.to_pylist()
    d = len(rows[0]["sums"])
    of = lambda r: (np.array(r["vals"]), np.array(r["vecs"]).reshape(d, d))
    whole = Spectrum(np.array(rows[0]["sums"]), rows[0]["n"], *of(rows[0]))
    for r in rows[1:]:
        vals, vecs = of(r)
        whole.merge(r["n"], np.array(r["sums"]), (vecs * np.sqrt(np.maximum(vals, 0))).T)
    return whole.row(rows[0]["part"] // MERGED)


def _merge_moments(parts: pa.Table) -> pa.RecordBatch:
    rows = parts.to_pylist()
    total = lambda c: np.sum([r[c] for r in rows], axis=0)
    return _row(_MOMENTS, rows[0]["part"] // MERGED, sum(r["n"] for r in rows), total("first"), total("second"))


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors along ``axes`` (columns), from one pass over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = axes.shape[1]
        count, first, second = 0, np.zeros(k), np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                y = _centred(_matrix(batch), n, sums) @ axes
                count, first, second = count + len(y), first + y.sum(0), second + y.T @ y
        if count:
            yield _row(_MOMENTS, TaskContext.get().partitionId(), count, first, second.ravel())

    found = _combined(vectors.select("x").mapInArrow(run, _MOMENTS), _MOMENTS, _merge_moments)
    mean = np.array(found["first"]) / n
    return np.array(found["second"]).reshape(len(mean), -1) / n - np.outer(mean, mean)


def integer_vectors(embeddings: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id, x``: components times ``scale``, rounded down, plus ``offset``.

    Vectors that are null, empty or hold null or non-finite entries are left out. So are vectors whose length isn't the
    most frequent one (the larger of two equally frequent).
    """
    c = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)) & (F.size(c) > 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, c).alias("c")).where("c is not null")
    sizes = rows.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("c") == (sizes["size"] if sizes else 0)).select("vec_id", F.transform("c", lambda v: F.floor(v * scale).cast("long") + offset).alias("x"))


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = None
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch)
            seen = seen or Spectrum(np.zeros(x.shape[1], np.int64))
            seen.add(x)
    if seen:
        yield seen.row(TaskContext.get().partitionId())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Integer vectors ``vec_id, x`` of one length on their main axes, scaled to unit variance.

    Returns ``vec_id, n, deviation, whitened, explained, identity_error``, one row for each vector. ``n`` counts the
    vectors, ``deviation`` is the exact sum of ``(n * x - sums)**2`` as a decimal, ``whitened`` and ``explained`` have an
    entry for each component by falling variance, and ``identity_error`` is how far the covariance of the whitened
    vectors is from the identity. Directions without variance can't be scaled and are left out, so equal vectors only
    have no components. The largest entry of each eigenvector is positive, which settles its sign.
    """
    prepare(vectors.sparkSession)
    out = "vec_id long, deviation string, whitened array<double>"
    whole = _combined(vectors.select("x").mapInArrow(_spectra, _SPECTRUM), _SPECTRUM, _merge_spectra)
    n, explained, error = 0, [], 0.0
    sums = scaled = np.zeros((0, 0))
    if whole:
        n, sums = whole["n"], np.array(whole["sums"])
        basis = np.linalg.qr(np.array(whole["vecs"]).reshape(len(sums), -1))[0]
        vals, turned = np.linalg.eigh(_covariance(vectors, n, sums, basis))
        top = np.argsort(-vals)[:components]
        top = top[vals[top] > vals.max() * len(vals) * _TINY * 16]
        axes = basis @ turned[:, top]
        axes *= np.sign(axes[np.abs(axes).argmax(0), np.arange(len(top))])
        scaled, explained = axes / np.sqrt(vals[top]), (vals[top] / vals.sum()).tolist()
        if len(top):
            error = float(np.abs(_covariance(vectors, n, sums, scaled) - np.eye(len(top))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                off = n * x - sums
                if (off.astype(float) ** 2).sum(1).max() > 2.0**62:
                    off = off.astype(object)  # Python's integers have no limit
                y = _centred(x, n, sums) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(map(str, (off * off).sum(1)), pa.string()), pa.array(y.tolist(), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(run, out).select(
        "vec_id", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to eight whitened components of every usable vector of ``embeddings``, one row for each.

    ``deviation`` is null where it exceeds a long.
    """
    found = whiten(integer_vectors(read(spark, tables_dir, "embeddings")))
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error")
