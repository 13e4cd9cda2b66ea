"""How a set of text filters interact: what each removes in every order they can be applied in.

Every document fails some of the filters, which is a mask of one bit for each filter. A mask fixes at which step the
document goes in each order, so it maps to one big integer: a field of 64 bits for each order and step, 1 where such a
document is removed. The sum of these integers over the documents of a part holds all its counts at once, and no field
can overflow into the next. Documents are counted by mask first, so what is summed in one task never exceeds one row for
each mask.
"""

from __future__ import annotations

import string
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import prepare, read

FIELD = 64  # bits of a counter

_SPACE = r"[\x20\x09-\x0D]+"
_COUNTS = ("all", "good", "toxic")
_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The filters that look at a single text, each with the condition on which a document fails it."""
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {
        "A": F.size(words) < 200,                                      # short
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),  # repetitive
        "C": 100 * capitals > 2 * F.length(text),                      # shouting
        "D": text.rlike("[#$%&*|]"),                                   # markup and symbols
    }


COPY = "E"  # fails where a smaller id has the same text


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, all, good, toxic``: how many documents of each source fail which filters.

    Bit i of ``mask`` is the i-th filter of ABCDE. A null source is the part named by the empty string, a null text is
    empty. Of equal texts only the one with the smallest id passes the copy filter, null ids last; of rows that repeat an
    id and a text, one counts as the first. Documents without a label are neither good nor toxic; repeated labels of an id
    count if any of them does.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.explode(F.array(F.array_remove(F.split(text, _SPACE), ""))).alias("words"))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text"), F.col("words")).values())]
    masked = split.select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "good", "toxic"]
    # Copies are counted before they meet, so a text that a third of all documents share stays a few rows for each task.
    copies = (
        masked.join(known, "doc_id", "left").withColumn("good", F.coalesce("good", F.lit(False))).withColumn("toxic", F.coalesce("toxic", F.lit(False)))
        .groupBy("digest", *kind).agg(F.first("mask").alias("mask"), F.count("*").alias("n"), F.min("doc_id").alias("least")))
    by_id = Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), *kind)
    first = (F.row_number().over(by_id) == 1).cast("long")
    failed = F.struct((F.col("mask") + (1 << len(bits))).alias("mask"), (F.col("n") - F.col("first")).alias("n"))
    passed = F.struct("mask", F.col("first").alias("n"))
    return (
        copies.withColumn("first", first).select(*kind, F.inline(F.array(failed, passed))).where("n > 0")
        .groupBy("part", "mask").agg(F.sum("n").alias("all"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))))


def packed_outcomes(filters: str) -> list[int]:
    """For each mask the integer whose field ``order * steps + step`` is 1 where a document with that mask is removed."""
    steps = len(filters)
    bit = {f: 1 << i for i, f in enumerate(filters)}
    out = []
    for mask in range(1 << steps):
        fields = 0
        for o, order in enumerate(permutations(filters)):
            gone = next((s for s, f in enumerate(order) if mask & bit[f]), None)
            if gone is not None:
                fields |= 1 << FIELD * (o * steps + gone)
        out.append(fields)
    return out


def _audit(filters: str):
    orders, steps = ["".join(p) for p in permutations(filters)], len(filters)

    def run(counts: pa.Table) -> pa.Table:
        rows = counts.to_pylist()
        packed = packed_outcomes(filters)
        lost = {}
        for kind in _COUNTS:
            total = sum(r[kind] * packed[r["mask"]] for r in rows)
            raw = total.to_bytes(len(orders) * steps * FIELD // 8, "little")
            lost[kind] = [int.from_bytes(raw[at : at + FIELD // 8], "little") for at in range(0, len(raw), FIELD // 8)]
        every = sum(r["all"] for r in rows)
        fails = {f: sum(r["all"] for r in rows if r["mask"] >> i & 1) for i, f in enumerate(filters)}
        alone = {f: sum(r["all"] for r in rows if r["mask"] == 1 << i) for i, f in enumerate(filters)}
        shapley = dict.fromkeys(filters, 0)
        for at, n in enumerate(lost["all"]):
            shapley[orders[at // steps][at % steps]] += n
        out = []
        for o, order in enumerate(orders):
            kept = every
            for s, f in enumerate(order):
                removed, good, toxic = (lost[kind][o * steps + s] for kind in _COUNTS)
                kept -= removed
                out.append((rows[0]["part"], order, s + 1, kept, removed, fails[f] - removed, alone[f], good, toxic, shapley[f]))
        names = [c.split()[0] for c in _AUDIT.split(", ")]
        types = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}
        return pa.table([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, zip(*out, strict=True), strict=True)], names)

    return run


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter removes at each step of every order, for each part of ``part, mask, all, good, toxic``.

    One row for each part, order of ``filters`` and step: ``kept`` documents after the step, ``removed`` at it,
    ``redundant`` ones that fail the step's filter but went before, ``unique_fails`` that fail no other filter, the good
    and toxic ones among the removed, and ``shapley``, what the filter removes summed over all orders. An empty table
    has no parts and gives no rows.
    """
    return counts.groupBy("part").applyInArrow(_audit(filters), _AUDIT)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters interact on each source of ``documents``."""
    prepare(spark)
    return audit(failure_counts(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")), "ABCDE")
