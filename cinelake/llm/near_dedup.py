"""Near-duplicate groups by circulant MinHash.

Each text becomes its set of word shingles. A first permutation (the shingles' hash) gives every shingle a position
in a circle, a second one fills the circle with distinct numbers. Coordinate k of the signature is the smallest number
found at the set's positions after turning the circle by k, so two permutations serve all coordinates. Bands of the
signature put similar sets into common buckets; candidate pairs are confirmed on the full shingle sets.

Equal sets are one class from the start. Then every set is compared with one other of its buckets at a time, which joins
most of a large group of near copies with one comparison for each member. Sets that still share a bucket with another
group after that are settled by their rarest shingles: two similar sets must have one of these in common, so no link is
lost, while sets that merely share common passages never meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import lower_ascii, mix, prepare, read, texts, word_hashes, written
from cinelake.llm.graph import components

# At a similarity of 0.8 a pair misses all 48 bands of 6 coordinates with a probability below 1 in a million.
BANDS, ROWS = 48, 6
CIRCLE = 1 << 18
# One bit of each of 256 coordinates estimates the similarity to within 0.04 (one standard deviation).
SKETCH = 256
SLACK = 0.2

# Sets are compared with one other for so many rounds before the rarest shingles decide.
ROUNDS = 2
# Shingles are counted in so many cells. Cells can be shared, which makes a shingle seem more common; no link depends on it.
CELLS = 1 << 20
# Ids are marked in up to so many words of 64 bits, which every task gets.
MARK_WORDS = 1 << 20

_SIGNED = "doc_id long, n_shingles long, set_id array<long>, sketch array<long>, bands array<long>"


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of the word shingles; a text with fewer words is one shingle."""
    hashes = word_hashes(lower_ascii(text.encode()))
    size = min(words, len(hashes))
    if not size:
        return hashes
    joined = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        joined = mix(joined + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(joined)


class CirculantMinHash:
    def __init__(self, seed: int = 11):
        circle = np.random.default_rng(seed).permutation(CIRCLE).astype(np.uint32)
        turned = np.concatenate([circle, circle[: BANDS * ROWS]])
        self.turns = np.lib.stride_tricks.sliding_window_view(turned, BANDS * ROWS)  # row p: what turning brings to p
        self.band_salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = (shingles >> np.uint64(46)).astype(np.int64)
        out = np.full(BANDS * ROWS, CIRCLE, np.uint32)
        for at in range(0, len(places), 1024):
            np.minimum(out, self.turns[places[at : at + 1024]].min(axis=0), out=out)
        return out

    def bands(self, signature: np.ndarray) -> np.ndarray:
        keys = self.band_salts
        for column in signature.reshape(BANDS, ROWS).T:
            keys = mix(keys + column.astype(np.uint64))
        return keys.view(np.int64)


def _sign(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash()
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                shingles = shingle_hashes(text, words)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                signature = minhash.signature(shingles)
                set_id = np.array([mix(shingles).sum(), mix(~shingles).sum()], np.uint64).view(np.int64)
                sketch = np.packbits((mix(signature[:SKETCH].astype(np.uint64)) & np.uint64(1)).astype(bool)).view(np.int64)
                rows.append((len(shingles), set_id, sketch, minhash.bands(signature)))
            if rows:
                sizes, *arrays = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(a, pa.list_(pa.int64())) for a in arrays)],
                    [c.split()[0] for c in _SIGNED.split(", ")])

    return run


def _shingle_set(text: str, words: int) -> set[tuple[bytes, ...]]:
    split = lower_ascii(text.encode()).split()
    size = min(words, len(split))
    return set(zip(*(itertools.islice(split, i, None) for i in range(size)), strict=False))


def _confirm(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ours = None, set()
        for batch in batches:
            linked = []
            for a, one, other in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b")), strict=True):
                if a != last:  # rows of one hub follow each other
                    last, ours = a, _shingle_set(one, words)
                theirs = _shingle_set(other, words)
                common = len(ours & theirs)
                linked.append(100 * common >= percent * (len(ours) + len(theirs) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is among ``ids`` (one column), and some others.

    Ids are marked as single bits of a small table, about eight bits for each. A join that follows shuffles few texts
    that it does not need.
    """
    words = min(ids.count() // 8 + 1, MARK_WORDS)
    place = f"pmod(xxhash64(doc_id), {64 * words}L)"
    word, bit = F.expr(f"{place} div 64").alias("word"), F.expr(f"int({place} % 64)")
    marks = ids.toDF("doc_id").select(word, bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    return rows.withColumn("word", word).join(F.broadcast(marks), "word").where(F.getbit("marks", bit) == 1).select(rows.columns)


def _links(pairs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (``a, b``) whose full shingle sets are similar enough; ``sets`` has their texts."""
    pairs = written(pairs, "near-pairs")
    one, other = (_marked(sets, pairs.select(x)).toDF(x, f"text_{x}") for x in "ab")
    both = (
        pairs.join(other, "b").join(one, "a")
        .sortWithinPartitions("a").select("a", "b", "text_a", "text_b"))
    return written(both.mapInArrow(_confirm(words, percent), "a long, b long"), "near-links")


def _cells(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many sets have a shingle in each cell, for one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                np.add.at(counts, (shingle_hashes(text, words) % np.uint64(CELLS)).astype(np.int64), 1)
        filled = np.flatnonzero(counts)
        for at in range(0, len(filled), 50_000):
            some = filled[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["cell", "n"])

    return run


def _rarest(words: int, percent: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rarest shingles of each set with their ranks: as many as a similar set can lack, and one more.

    A similar set that is no larger has one of them among fewer of its own, those marked ``short``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rare, rank, short = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                shingles = shingle_hashes(text, words)
                n = len(shingles)
                long = n - (percent * n + 99) // 100 + 1
                few = n - (2 * percent * n + 99 + percent) // (100 + percent) + 1
                order = np.lexsort((shingles, common[(shingles % np.uint64(CELLS)).astype(np.int64)]))[:long]
                rare.append(shingles[order].view(np.int64))
                ids.append(np.full(len(order), doc_id))
                rank.append(np.arange(len(order)))
                short.append(rank[-1] < few)
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, rare, rank, short)], ["doc_id", "shingle", "rank", "short"])

    return run


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two documents are linked if their sets of distinct ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100 (A-Z lower-cased; a shorter text is one shingle). Returns ``doc_id, n_shingles, component_id,
    kept`` for each row: the smallest id reachable over links, and whether it is the row's own. Null, empty and blank
    texts have no shingles, are linked with nothing and stay.
    """
    prepare(docs.sparkSession)
    rows = texts(docs)
    signed = written(rows.mapInArrow(_sign(words), _SIGNED), "near-signed")
    classes = written(
        signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "near-classes")
    signed = signed.join(classes, "set_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    alone = signed.where("doc_id = class_id and set_id is not null").select("doc_id", "n_shingles", "sketch", "bands")

    members = alone.select("doc_id", F.explode("bands").alias("bucket")).repartition("bucket")  # once for both uses
    hubs = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = written(members.join(hubs, "bucket"), "near-shared")
    facts = written(
        alone.join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", "sketch"), "near-facts")
    # Only these texts are ever compared.
    compared = facts.select("doc_id").distinct()
    # Not a semi join: that would be moved before the one with the marks, and shuffle every text.
    sets = written(_marked(rows, compared).join(compared, "doc_id").dropDuplicates(["doc_id"]), "near-texts")

    def similar(n_a: str, sketch_a: str, n_b: str, sketch_b: str) -> Column:
        """Whether two set sizes allow the similarity and the sketches do not rule it out."""
        differ = sum(F.bit_count(F.col(sketch_a)[i].bitwiseXOR(F.col(sketch_b)[i])) for i in range(SKETCH // 64))
        return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) & (1 - 2 * differ / SKETCH >= percent / 100 - SLACK)

    def linked(pairs: DataFrame) -> DataFrame:
        one, other = (facts.toDF(x, f"n_{x}", f"sketch_{x}") for x in "ab")
        hopeful = pairs.join(one, "a").join(other, "b").where(similar("n_a", "sketch_a", "n_b", "sketch_b"))
        return _links(hopeful.select("a", "b"), sets, words, percent)

    groups = components(linked(shared.where("hub < doc_id").groupBy(F.col("doc_id").alias("b")).agg(F.min("hub").alias("a"))))
    for turn in range(ROUNDS):
        labelled = shared.join(groups, F.col("doc_id") == F.col("id"), "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
        mixed = labelled.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min_by("doc_id", F.struct("group", F.xxhash64("doc_id", F.lit(turn)))).alias("hub")).where("low < high").drop("high")
        apart = written(labelled.join(mixed, "bucket"), "near-apart")
        if turn == ROUNDS - 1:
            break
        # Each set meets the member of another group that most of its buckets name.
        met = apart.where("group > low").groupBy(F.col("doc_id").alias("b")).agg(F.mode("hub", True).alias("a"))
        groups = components(groups.union(linked(met)))  # what is joined already stays so: one link from each member

    rest = written(apart.select("doc_id", "group").distinct(), "near-rest")
    left = sets.join(rest, "doc_id", "left_semi")
    common = np.zeros(CELLS, np.int32)
    for cell in left.select("text").mapInArrow(_cells(words), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
        common[cell["cell"]] = min(cell["n"], 2**31 - 1)
    rare = written(left.mapInArrow(_rarest(words, percent, common), "doc_id long, shingle long, rank long, short boolean").join(rest, "doc_id").join(facts.drop("sketch"), "doc_id"), "near-rare")
    one, other = (rare.toDF(x, "shingle", f"rank_{x}", f"short_{x}", f"group_{x}", f"n_{x}") for x in "ab")
    larger = (F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") > F.col("b")))
    # If this is the rarest shingle they share, they share no more than what either has after it.
    most = F.least(F.col("n_a") - F.col("rank_a"), F.col("n_b") - F.col("rank_b"))
    enough = most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    met = one.join(other.where("short_b"), "shingle").where(larger & enough & (F.col("group_a") != F.col("group_b")))
    more = linked(met.select("a", "b").distinct())
    if not more.isEmpty():
        groups = components(groups.union(more))
    return (
        signed.join(groups, F.col("class_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on two-word shingles."""
    return near_groups(read(spark, tables_dir, "documents"), words=2)
