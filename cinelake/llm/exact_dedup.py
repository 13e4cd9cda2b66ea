"""Exact deduplication by sorting contents.

Texts are normalised (white space deleted) and range-partitioned by their first bytes and digest; Spark samples the
splitters. Each partition is sorted, which puts equal texts next to each other, and one pass compares every text with
its neighbour in full. The sort key ends in the order of preference, so a group of copies of any size can span
partitions: the runs at partition edges (two at most for each partition) are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import SPACES, prepare, read, texts, written

# Bytes of normalised text in the range key; the digest after them tells longer common beginnings apart, and
# keeps the sampled keys small.
PREFIX = 16

_RUNS = "doc_id long, keep_id long, group_size long, text_sha256 string, part int, edge boolean, first boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one sorted partition with the first id and the length of their run of equal texts."""
    part = TaskContext.get().partitionId()

    def rows(edge: bool) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(ids), 10_000):
            some = ids[at : at + 10_000]
            n = len(some)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(some, pa.int64()), "keep_id": pa.array([ids[0]] * n, pa.int64()),
                "group_size": pa.array([len(ids)] * n, pa.int64()), "text_sha256": pa.array([digest] * n, pa.string()),
                "part": pa.array([part] * n, pa.int32()), "edge": pa.array([edge] * n, pa.bool_()),
                "first": pa.array([at + i == 0 for i in range(n)], pa.bool_())})

    ids: list[int | None] = []
    text, digest, opening = None, "", True
    for batch in batches:
        for doc_id, norm, sha in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "norm", "text_sha256")), strict=True):
            if ids and norm != text:
                yield from rows(opening)
                ids, opening = [], False
            text, digest = norm, sha
            ids.append(doc_id)
    if ids:
        yield from rows(True)


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every document with the copy that stays for its text.

    Texts are equal if they are identical once white space is deleted; null counts as empty, and empty texts equal
    each other. Of equal texts the one with the most characters stays, then the one with the smallest ``doc_id``.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for each input row. Other columns of ``docs``
    are ignored; an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    rows = texts(docs).select(
        "doc_id", (-F.length("text")).alias("shorter"), F.encode(F.translate("text", SPACES, ""), "UTF-8").alias("norm"))
    key = [F.substring("norm", 1, PREFIX), "text_sha256", "shorter", "doc_id"]
    ordered = rows.withColumn("text_sha256", F.sha2("norm", 256)).repartitionByRange(*key).sortWithinPartitions(*key)
    runs = written(ordered.select("doc_id", "norm", "text_sha256").mapInArrow(_runs, _RUNS), "copy-runs")
    # At most two runs of each partition are edges, so this table is as small as the list of partitions.
    spanning = (
        runs.where("edge and first").groupBy("text_sha256")
        .agg(F.min_by("keep_id", "part").alias("whole_id"), F.sum("group_size").alias("whole_size"), F.count("*").alias("parts"))
        .where("parts > 1"))
    keep = F.coalesce("whole_id", "keep_id")
    return runs.join(F.broadcast(spanning), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("whole_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each distinct text of ``documents``."""
    return copy_groups(read(spark, tables_dir, "documents"))
