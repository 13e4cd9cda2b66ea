"""A quality classifier learned from trusted good texts and unlabelled text.

The risk of a classifier g on good and bad texts is rewritten so that it needs no bad examples: with the share p of
good texts, it is p * E[good, loss(g)] plus the larger of zero and E[all, loss(-g)] - p * E[good, loss(-g)] (the
non-negative unbiased risk of positive-unlabelled learning). The model adds up one learned weight for each feature's
bin; the loss is one minus the sigmoid of that sum, which is bounded, so no single text dominates the risk.

Features describe how a whole text is written, not what it is about: character classes, repetition, words and lines.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import lower_ascii, prepare, read, texts, uniform

# Rows that the fit uses at most, of trusted positives and of unlabelled texts: a sample by hash of the id.
SAMPLE = 12_000
BINS = 24
STEPS = 400
THRESHOLD = 0.3

_GROUPS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".,;:?'\"()-", "shout": b"!",
           "other": b"#$%&*+/<=>@[\\]^_`{|}~"}
_MEMBER = np.zeros((256, len(_GROUPS)))
for _i, _bytes in enumerate(_GROUPS.values()):
    _MEMBER[list(_bytes), _i] = 1
FEATURES = 14
_BARE = re.compile(rb"[!-/:-@\[-`{-~]+").fullmatch  # a word without letters or digits


def features(text: str) -> list[float]:
    """Numbers that describe how a text is written; an empty text has zeros only."""
    data = text.encode()
    words = lower_ascii(data).split()
    if not words:
        return [0.0] * FEATURES
    n = len(words)
    upper, lower, digit, stop, shout, other = (np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _MEMBER).tolist()
    lines = [x for x in data.split(b"\n") if x.strip()]
    size = len(data)
    return [
        math.log1p(n), upper / (upper + lower + 1), digit / size, stop / size, shout / size, other / size,
        (size - upper - lower - digit - stop - shout - other) / size,
        sum(map(len, words)) / n, math.log1p(max(map(len, words))),
        len(set(words)) / n ** 0.8, sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        len(set(lines)) / len(lines), math.log1p(n / len(lines)),
        sum(map(bool, map(_BARE, words))) / n]


@dataclass
class QualityModel:
    """Bin edges and a weight for each feature and bin."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, rows.T, strict=True)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """A number from 0 to 1 for each row of features: higher for good texts."""
        at = self.bins(rows)
        return 1 / (1 + np.exp(-(self.weights[np.arange(at.shape[1]), at].sum(axis=1) + self.bias)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk by gradient steps; ``prior`` is the share of good texts among all."""
    pool = np.concatenate([good, unlabelled])
    model = QualityModel(np.quantile(pool, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T, np.zeros((pool.shape[1], BINS)), math.log(prior / (1 - prior)))
    columns = np.arange(pool.shape[1])
    sets = [model.bins(x) for x in (good, unlabelled)]
    mean, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, STEPS + 1):
        p_good, p_all = (1 / (1 + np.exp(-(model.weights[columns, b].sum(axis=1) + model.bias))) for b in sets)
        turn_good, turn_all = p_good * (1 - p_good), p_all * (1 - p_all)
        # Below zero the risk of bad texts is noise that the model has fitted: step back from it.
        slopes = (-2 * prior * turn_good, turn_all) if p_all.mean() >= prior * p_good.mean() else (prior * turn_good, -turn_all)
        slope = np.zeros_like(model.weights)
        for at, by in zip(sets, slopes, strict=True):
            for j in columns:
                slope[j] += np.bincount(at[:, j], by / len(at), minlength=BINS)
        slope += 1e-4 * model.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        model.weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def _feature_rows(docs: DataFrame, most: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))], ["features"])

    return np.array([r[0] for r in docs.select("text").mapInArrow(run, "features array<double>").limit(most).collect()], float).reshape(-1, FEATURES)


def _sample(rows: DataFrame, n: int, of: int) -> DataFrame:
    """About ``n`` of ``of`` rows, the same ones each time."""
    return rows.where(uniform("doc_id", F.lit(3)) < n / max(of, 1))


def held_out(folds: int = 5):
    """The rows whose labels the fit never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on good texts among the labelled rows outside the held-out fold, and on unlabelled texts.

    The fit takes a random sample of about ``sample`` texts of either kind, so it costs the same for any corpus; only their
    features leave the tasks. The share of good texts is estimated from all these labels. Without any label there is no
    model.
    """
    prepare(docs.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").where(~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    n_good, n_known = known.select(F.count_if(F.col("quality") == 1), F.count("*")).first()
    if not n_known:
        return None
    rows = texts(docs)
    good = _feature_rows(rows.join(F.broadcast(_sample(known.where("quality = 1"), sample, n_good).select("doc_id").distinct()), "doc_id"), 2 * sample)
    unlabelled = _feature_rows(_sample(rows, sample, docs.count()), 2 * sample)
    if not len(good) or not len(unlabelled):
        return None
    return fit(good, unlabelled, min(max(n_good / n_known, 0.01), 0.99))


def score_documents(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Null and empty texts are scored like a text without features. Without a model every text scores 0.5.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t) for t in batch.column("text").to_pylist()], float).reshape(-1, FEATURES)
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = texts(docs).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``; without a model, all rows."""
    prepare(docs.sparkSession)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t or "") for t in batch.column("text").to_pylist()], float).reshape(-1, FEATURES)
            yield batch.filter(pa.array(model.score(rows) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, tables_dir, "documents")
    return score_documents(docs, train(docs, read(spark, tables_dir, "labels")))
