"""Exact top-k search by exhaustive term-at-a-time accumulation.

Vectors are sparse rows of integer weights. Rows are dealt into blocks of queries and blocks of candidates. For a pair
of blocks, each dimension's postings are scattered, times the queries' weights, into a dense score array; a partition
selection keeps k candidates for each query, and the blocks' selections are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import prepare, read

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192

_FOUND = "query_id long, vec_id long, score long"


def _matrix(weights: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Rows of weights in one array; shorter vectors end in zeros."""
    flat = weights.combine_chunks()
    lengths = flat.value_lengths().to_numpy()
    out = np.zeros((len(flat), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, accumulated one dimension at a time over the candidates that have a weight there."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(queries.shape[1]):
        asked, posted = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        if len(asked) == len(queries) and len(posted) == len(candidates):
            scores += queries[:, term, None] * candidates[None, :, term]
        elif len(asked) and len(posted):
            scores[np.ix_(asked, posted)] += queries[asked, term, None] * candidates[None, posted, term]
    return scores


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            dims = max(int(np.max(t["weights"].combine_chunks().value_lengths().to_numpy())) for t in (queries, candidates))
            asked, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            scores = _scores(_matrix(queries["weights"], dims), _matrix(candidates["weights"], dims))
            kth = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]  # one more: the query itself may be here
            for q, row in enumerate(scores):
                at = np.flatnonzero(row >= kth[q])
                at = at[ids[at] != asked[q]]
                at = at[np.argsort(-row[at], kind="stable")[:k]]  # equal scores stay in order of id
                found.append((np.full(len(at), asked[q]), ids[at], row[at]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other rows for each query row, by inner product.

    ``vectors`` has ``vec_id`` (unique) and integer ``weights``; ``is_query`` is a condition on ``vec_id``. Ties go to
    the smaller id. Vectors may differ in length: missing weights count as zero. Null and empty ones take no part.
    Returns ``query_id, rank, vec_id, score``; fewer than ``k`` rows where there are fewer candidates.
    """
    prepare(vectors.sparkSession)
    rows = vectors.where("vec_id is not null and size(weights) > 0").select("vec_id", "weights")
    asked, every = rows.select(F.count_if(is_query), F.count("*")).first()
    across, down = max(1, math.ceil(asked / QUERY_BLOCK)), max(1, math.ceil(every / CANDIDATE_BLOCK))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where(is_query).withColumn("q", deal(across, 1)).withColumn("c", others(down))
    candidates = rows.withColumn("c", deal(down, 2)).withColumn("q", others(across))
    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(_search(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, weights``: components times ``scale``, rounded down; null where a component is null or not finite."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(usable, F.transform(F.when(usable, x), lambda v: F.floor(v * scale).cast("long"))).alias("weights"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for every fiftieth id."""
    return top_matches(quantised(read(spark, tables_dir, "embeddings")), F.col("vec_id") % 50 == 0)
