"""Shared pieces of the text operators: reading documents, writing intermediate tables, packing numbers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import configure, run_folder

# White space that separates words and that normalised text drops: space, and tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Arrow batches of texts stay near this size, whatever the length of single texts.
BATCH_BYTES = 8 << 20

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators: the library's own, and Arrow batches limited by bytes."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{table}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (null becomes empty) of a table of documents."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, and safe when executors are lost.

    The shuffle files of the computation are removed as soon as the table is written, since nothing reads them again.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def chunked(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a column ``chunk`` that deals them evenly into groups of about ``chunk_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(8, math.ceil(total / chunk_bytes))
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n)).cast("int")), n


def uniform(*cols: Column | str) -> Column:
    """A number in (0, 1) that depends on nothing but the values of ``cols``."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def lower_ascii(data: bytes) -> bytes:
    """Lower-case A-Z only."""
    return data.translate(_LOWER)


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES.encode())] = True

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class Rolling:
    """64-bit hashes of any substrings of one text, from prefix sums of a polynomial in an odd base."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, data: bytes):
        n = len(data)
        self.data = np.frombuffer(data, np.uint8)
        powers, self.inverse = self._powers(n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self.sums[1:])

    _kept: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def _powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if cls._kept is None or len(cls._kept[0]) <= n:
            size = max(1 << 17, n + 1)
            base, inverse = np.full(size, cls.BASE, np.uint64), np.full(size, pow(cls.BASE, -1, 1 << 64), np.uint64)
            base[0] = inverse[0] = 1
            cls._kept = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
        return cls._kept

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``, elementwise."""
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + length * _M2)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word of lower-cased UTF-8 bytes."""
    rolling = Rolling(data)
    return rolling.of(*word_bounds(rolling.data))
