"""The versions a title has had: its catalog row after the stored document and after each message.

Replaying a title's messages is a running merge. One film can have a third of all messages, so titles are not replayed
whole: rows are range-partitioned by title and ``seq``, which gives long titles several blocks. Every block is replayed
on its own, and what it needs from the blocks before it (the last value of each field, the last catalog row, the number
of versions) comes from a small table with one row for each block of a title that spans some.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import json as J
from cinelake.operators import normalize as N
from cinelake.schemas import MEDIA_COLUMNS
from cinelake.sources import tables

# The top-level fields that catalog rows are made of.
FIELDS = ["title", "release_date", "genre_ids", "vote_average", "overview", "name", "premiered", "genres", "rating", "summary", "runtime"]

_KEY = ["source", "id"]
_TITLE = [*_KEY, "block"]


def _patches(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """The catalog's fields of each stored document and message; SQL NULL where a field is absent."""
    fields = [J.member(F.col("v"), f).alias(f) for f in FIELDS]
    documents = J.with_parsed(stored.select(*_KEY, "doc"), "doc", "v")
    return documents.select(*_KEY, F.lit(None).cast("bigint").alias("seq"), *fields).union(messages.select(*_KEY, "seq", *fields))


def _in_order() -> Column:
    return F.col("seq").asc_nulls_first()  # the stored document has no seq and comes first


def _before():
    return Window.partitionBy(*_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def _join(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    # A partition holds the end of one title and the start of another at most, so there are two rows for each partition.
    return rows.join(F.broadcast(blocks), _TITLE, "left")


def _catalog_rows(states: DataFrame) -> DataFrame:
    """``source, id, block, seq, row`` of the states that normalization accepts."""

    def of(source: str, reason: Column, columns: list[Column]) -> DataFrame:
        return states.where((F.col("source") == source) & reason.isNull()).select(*_TITLE, "seq", F.struct(*columns).alias("row"))

    return of("tmdb", N.movie_reject_reason(F.col), N.movie_columns(F.col, F.col("id"))).union(
        of("tvmaze", N.show_reject_reason(F.col), N.show_columns(F.col, F.col("id"))))


def title_versions(stored: DataFrame, messages: DataFrame, folder: str, blocks: int | None = None) -> DataFrame:
    """Every version of every title, from ``stored`` documents and accepted ``messages`` (``source, id, seq, v``).

    A title's states are its stored document and the document after each message, in order of ``seq``. States that
    normalization rejects don't count. A version starts at each state whose catalog row differs from the one before.
    Returns the catalog columns, ``version`` from 1, and the ``seq`` it starts at (null for the stored document) and ends
    at (null for the last). ``blocks`` is the number of partitions to deal the rows over.
    """
    spark = stored.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = _patches(stored, messages).repartitionByRange(blocks, *_KEY, _in_order()).withColumn("block", F.spark_partition_id())
    # Written, so that every later step sees the same blocks.
    patches = spark.read.parquet(tables.write_version(dealt, f"{folder}/patches", 0))

    spanning = patches.groupBy(*_KEY).agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first < last").select(*_KEY)
    spanning = F.broadcast(spark.read.parquet(tables.write_version(spanning, f"{folder}/spanning", 0)))

    # The fields' values after each message: the last ones set in the block, or else in an earlier block.
    place = F.coalesce("seq", F.lit(-(1 << 63)))
    carried = patches.join(spanning, _KEY).groupBy(*_TITLE).agg(*(F.max_by(f, F.when(F.col(f).isNotNull(), place)).alias(f) for f in FIELDS))
    carried = carried.select(*_TITLE, *(F.last(f, ignorenulls=True).over(_before()).alias(f"_{f}") for f in FIELDS))
    in_block = Window.partitionBy(*_TITLE).orderBy(_in_order())
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    running = patches.select(*_TITLE, "seq", *(F.last(f, ignorenulls=True).over(so_far).alias(f) for f in FIELDS))
    states = _join(running, carried).select(*_TITLE, "seq", *(F.coalesce(f, f"_{f}").alias(f) for f in FIELDS))

    changes = (
        _catalog_rows(states).withColumn("before", F.lag("row").over(in_block))
        .where(F.col("before").isNull() | ~_same(F.col("row"), F.col("before"))).drop("before")
        .withColumn("place", F.row_number().over(in_block)).withColumn("next", F.lead("seq").over(in_block)))
    changes = spark.read.parquet(tables.write_version(changes, f"{folder}/changes", 0))

    # A block's first change is none if the block before ended with the same row.
    ends = changes.join(spanning, _KEY).groupBy(*_TITLE).agg(
        F.min_by(F.struct("row", "seq", "next"), "place").alias("first"), F.max_by("row", "place").alias("last"), F.max("place").alias("n"))
    by_block = Window.partitionBy(*_KEY).orderBy("block")
    before = F.lag("last").over(by_block)
    ends = ends.withColumn("repeats", (before.isNotNull() & _same(F.col("first.row"), before)).cast("int"))
    starts = F.when(F.col("repeats") == 1, F.col("first.next")).otherwise(F.col("first.seq"))
    ends = ends.withColumn("starts", starts).select(
        *_TITLE, "repeats", F.coalesce(F.sum(F.col("n") - F.col("repeats")).over(_before()), F.lit(0)).alias("earlier"),
        F.first("starts", ignorenulls=True).over(by_block.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    repeats = F.coalesce("repeats", F.lit(0))
    return _join(changes, ends).where(F.col("place") > repeats).select(
        F.col("row.id").alias("id"), (F.coalesce("earlier", F.lit(0)) + F.col("place") - repeats).cast("int").alias("version"),
        F.col("seq").alias("seq_from"), F.coalesce("next", "later").alias("seq_to"), *(F.col(f"row.{c}").alias(c) for c in MEDIA_COLUMNS[1:]))


def _same(a: Column, b: Column) -> Column:
    return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in MEDIA_COLUMNS))
