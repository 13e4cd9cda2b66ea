"""Prepares a training corpus from ``documents``: filter, deduplicate, mix, encode.

Each stage takes the documents that the stage before it kept and returns documents with the same columns; the last one
returns the encoded corpus. Stages pass tables in the shared folder, so a stage is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, exact_dedup, mixing, near_dedup, quality
from cinelake.llm.common import read, written


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` less the ids that ``decisions`` does not keep."""
    return docs.join(written(decisions.where("not kept").select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from ``labels`` and these documents."""
    return quality.good_documents(docs, quality.train(docs, read(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return _without(docs, exact_dedup.copy_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar sets of five-word shingles."""
    return _without(docs, near_dedup.near_groups(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target shares; a document that is taken twice becomes two rows."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies").distinct()
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")
    return docs.join(taken, "doc_id").select(*(docs[c] for c in docs.columns), copies).drop("copy")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document of the mix, with digests of them and of what they decode to."""
    return bpe.round_trip(docs, bpe.vocabulary_text())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
