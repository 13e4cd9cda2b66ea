"""Finding and removing passages of benchmark items in documents.

Every item gives its windows of ten consecutive words. The set of distinct windows is broadcast, and each window of
every document is looked up in it; the lookup compares the words themselves, so a hit is exact. Hits of a document are
merged into passages, which can be cut from the text.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import prepare, read, written

WINDOW = 10  # words

# More windows than this are joined by a shuffle instead of a broadcast. One takes some 300 bytes in memory.
BROADCAST_WINDOWS = 300_000

# Words are runs of ASCII letters, digits and any characters beyond ASCII; the rest separates them.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_ROW = ["doc_id", "digest"]  # tells rows apart; equal rows have equal hits


def _lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(_lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _with_words(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` and the array ``words``, split once for all later uses."""
    return rows.select(*columns, F.explode(F.array(_words(F.col("text")))).alias("words"))


def _windows(rows: DataFrame, *columns: str, words: int) -> DataFrame:
    """One row ``start, window`` for each run of so many words."""
    starts = F.sequence(F.lit(1), F.size("words") - words + 1)
    return (
        rows.where(F.size("words") >= words).select(*columns, "words", F.explode(starts).alias("start"))
        .select(*columns, "start", F.slice("words", F.col("start"), words).alias("window")))


def item_windows(benchmark: DataFrame, words: int = WINDOW) -> DataFrame:
    """``window, items``: every distinct window with the ids of the items that hold it, as strings.

    An item shorter than a window is one window. Null texts and texts without words have none.
    """
    items = _with_words(benchmark, F.col("item_id").cast("string").alias("item_id"))
    short = items.where(F.size("words").between(1, words - 1)).select("item_id", F.col("words").alias("window"))
    return _windows(items, "item_id", words=words).select("item_id", "window").union(short).groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text, F.octet_length(text)).alias("digest"), text.alias("text"))


def passages(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW) -> DataFrame:
    """The benchmark passages of each document that has any.

    Returns ``doc_id, digest, spans, n_hit, items``: the passages as ``(start, end)`` in words from 0, end exclusive, the
    words in them, and the sorted ids of the items whose windows occur. ``digest`` tells texts of one id apart; repeated
    rows give one row. Items without an id are found but not listed.
    """
    prepare(docs.sparkSession)
    wanted = written(item_windows(benchmark, words), "item-windows")
    lengths = wanted.groupBy(F.size("window").alias("n")).count().collect()  # at most one row for each length of a window
    few = sum(r["count"] for r in lengths) <= BROADCAST_WINDOWS
    rows = _with_words(_rows(docs), *_ROW)

    def hits(n: int) -> DataFrame:
        of_length = wanted.where(F.size("window") == n)
        found = _windows(rows, *_ROW, words=n).join(F.broadcast(of_length) if few else of_length, "window")
        return found.select(*_ROW, (F.col("start") - 1).alias("start"), (F.col("start") - 1 + n).alias("end"), "items")

    found = reduce(DataFrame.union, [hits(n) for n in sorted({words, *(r["n"] for r in lengths)})])
    in_order = Window.partitionBy(*_ROW).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passage = (
        found.withColumn("opens", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
        .withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_ROW, "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("items").alias("items")))
    return passage.groupBy(*_ROW).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"), F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW) -> DataFrame:
    """Every document with its benchmark passages: ``doc_id, n_words, n_hit, spans, items``, one row for each input row.

    Documents without a passage, null and empty texts included, have no spans and no items.
    """
    counted = _with_words(_rows(docs), *_ROW).select(*_ROW, F.size("words").cast("long").alias("n_words"))
    found = passages(docs, benchmark, words).select(F.col("doc_id").alias("id"), F.col("digest").alias("of"), "spans", "n_hit", "items")
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_passages(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` with all benchmark passages cut out; documents of which more than ``most`` is hit are dropped.

    A word goes together with what follows it up to the next word. All columns of ``docs`` stay; only ``text`` changes.
    """
    found = written(passages(docs, benchmark, words).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("spans").alias("_spans"), F.col("n_hit").alias("_hit")), "benchmark-passages")
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text, F.octet_length(text)) == F.col("_digest"))
    n = F.size("_words")
    bound = lambda at, field: F.get(F.col("_spans"), at)[field]
    # What is left lies before the first passage, between two neighbours, and after the last.
    left = F.transform(F.sequence(F.lit(0), F.size("_spans")), lambda i: F.struct(
        F.coalesce(F.when(i > 0, bound(i - 1, "end")), F.lit(0)).alias("start"), F.coalesce(bound(i, "start"), n).alias("end")))
    pieces = F.zip_with("_words", F.slice("_gaps", 2, n), lambda word, gap: F.concat(word, gap))
    cut = F.concat(F.get("_gaps", F.lit(0)), F.array_join(F.transform("_left", lambda s: F.array_join(F.slice("_pieces", s["start"] + 1, s["end"] - s["start"]), "")), ""))
    hit = (
        docs.join(found, row)
        .withColumn("_words", F.array_remove(F.split(text, _BETWEEN), "")).where(F.col("_hit") <= most * n)
        .withColumn("_gaps", F.split(text, _WORD)).withColumn("_pieces", pieces).withColumn("_left", left)
        .withColumn("text", cut).select(docs.columns))
    return docs.join(found, row, "left_anti").union(hit)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is taken from ``benchmark`` items, and a digest of which."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
