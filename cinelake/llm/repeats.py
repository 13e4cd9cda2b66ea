"""Removing long byte strings that occur more than once in a corpus.

The suffixes of all texts are ordered by their first ``window`` bytes only, most significant digit first, as in a radix
sort that stops at a fixed depth: groups that are still equal there are exactly the repeated windows. Two facts keep
the sort small.

* Sparse suffixes. The window's 41-byte string with the smallest hash is its anchor. Equal windows have equal anchors
  at equal offsets, so one anchor stands for the run of windows that share it, about 80 of them.
* Digits of falling size. A pass looks at blocks of 160, 16 and then single windows. All windows of a block share a
  core; a core that occurs once ends the block. If every block with that core is also equal in full, all its windows
  are repeated and the block ends too. Only the others are divided for the next pass.

Texts are dealt into chunks. A chunk asks once for each of its distinct cores, so a passage that any number of
documents share costs one row for each chunk, and the answers come back to the chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import Rolling, among, chunked, mix, prepare, read, texts, written

BLOCKS = (160, 16, 1)  # windows in a block, pass by pass; each size divides the one before
CHUNK_BYTES = 8 << 20
SEGMENT = 1 << 20      # bytes of a long text hashed at once

_ASKED = "chunk int, bucket int, cores binary, wholes binary, times binary"
_ANSWERED = "chunk int, equal binary, divided binary"
_STATE = "doc_id long, version long, n_bytes long, removed array<array<bigint>>, text string, covered binary, blocks binary"


def _hashes(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of substrings, whose starts rise but for small steps, without hashing a long text at once."""
    if len(data) <= 2 * SEGMENT:
        return Rolling(data).of(start, end)
    out = np.zeros(len(start), np.uint64)
    part = start // SEGMENT
    for p in np.unique(part):
        at = np.flatnonzero(part == p)
        low, high = int(start[at].min()), int(end[at].max())
        out[at] = Rolling(data[low:high]).of(start[at] - low, end[at] - low)
    return out


def _anchors(data: bytes, window: int) -> np.ndarray:
    """Rows ``anchor, offset, low, high``: each anchor with offset 0 and its first and last window."""
    reach = BLOCKS[0]
    core = window - reach + 1
    found = []
    for at in range(0, len(data) - window + 1, SEGMENT):
        part = data[at : at + SEGMENT + window - 1]
        places = np.arange(len(part) - core + 1)
        # The hash in the high bits and the place in the low ones: the minimum is the leftmost smallest hash.
        value = (Rolling(part).of(places, places + core) & ~np.uint64((1 << 24) - 1)) | places.astype(np.uint64)
        padded = np.full(-(-len(value) // reach) * reach, ~np.uint64(0))
        padded[: len(value)] = value
        rows = padded.reshape(-1, reach)
        left = np.minimum.accumulate(rows, axis=1).ravel()
        right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - window + 1
        anchor = (np.minimum(right[:n], left[reach - 1 : reach - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        found.append(np.stack([anchor[first] + at, np.zeros_like(first), first + at, np.append(first[1:], n) - 1 + at], axis=1))
    blocks = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    new = np.flatnonzero(np.diff(blocks[:, 0], prepend=-1))  # an anchor can serve windows of two segments
    blocks, last = blocks[new], np.append(new[1:], len(blocks)) - 1
    if len(new):
        blocks[:, 3] = np.concatenate(found)[last, 3]
    return blocks


def _divide(blocks: np.ndarray, size: int, smaller: int) -> np.ndarray:
    """The parts, ``smaller`` windows each, of blocks of ``size`` windows; parts without windows of their own go."""
    parts = np.repeat(blocks, size // smaller, axis=0)
    parts[:, 1] += np.tile(np.arange(0, size, smaller), len(blocks))
    parts[:, 2] = np.maximum(parts[:, 2], parts[:, 0] - parts[:, 1] - smaller + 1)
    parts[:, 3] = np.minimum(parts[:, 3], parts[:, 0] - parts[:, 1])
    return parts[parts[:, 2] <= parts[:, 3]]


def _keys(data: bytes, blocks: np.ndarray, level: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each block, hashes of its core and of all bytes of its windows, cut at the ends of the text."""
    last = blocks[:, 0] - blocks[:, 1]
    first = last - BLOCKS[level] + 1
    start, end = np.maximum(first, 0), np.minimum(last + window, len(data))
    cut = (start - first).astype(np.uint64) * np.uint64(1009) + (last + window - end).astype(np.uint64)
    cores = mix(_hashes(data, last, first + window) + (blocks[:, 1] * 10 + level).astype(np.uint64))
    return cores, mix(_hashes(data, start, end) + cut) | np.uint64(1)


def _blocks(row: dict, data: bytes, level: int, window: int) -> np.ndarray:
    """The blocks of a pass: all of the text's in the first one, then the parts of those still open."""
    if row["blocks"] is None:
        return _anchors(data, window)
    return _divide(np.frombuffer(row["blocks"], np.int32).reshape(-1, 4).astype(np.int64), BLOCKS[level - 1], BLOCKS[level])


def _joined(covered: np.ndarray) -> np.ndarray:
    """Ranges of windows, first and last, in order and without gaps between neighbours."""
    covered = covered[np.argsort(covered[:, 0])]
    if not len(covered):
        return covered
    last = np.maximum.accumulate(covered[:, 1])
    new = np.flatnonzero(np.concatenate([[True], covered[1:, 0] > last[:-1] + 1]))
    return np.stack([covered[new, 0], last[np.append(new[1:], len(covered)) - 1]], axis=1)


def _merged(cores: np.ndarray, wholes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each core, in order: its whole (zero if there are several) and whether it occurs once or more often."""
    order = np.argsort(cores)
    cores, wholes, times = cores[order], wholes[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], cores[1:] != cores[:-1]])) if len(cores) else np.zeros(0, np.int64)
    if not len(first):
        return cores, wholes, times
    low, high = np.minimum.reduceat(wholes, first), np.maximum.reduceat(wholes, first)
    return cores[first], np.where(low == high, low, np.uint64(0)), np.minimum(np.add.reduceat(times.astype(np.int64), first), 2).astype(np.uint8)


def _rows(table: pa.Table) -> Iterator[dict]:
    for batch in table.to_batches():
        yield from batch.to_pylist()


def _ask(level: int, window: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        found = []
        for row in _rows(table.select(["text", "blocks"])):
            data = row["text"].encode()
            if len(blocks := _blocks(row, data, level, window)):
                found.append(_keys(data, blocks, level, window))
        cores, wholes = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.uint64)] * 2
        cores, wholes, times = _merged(cores, wholes, np.ones(len(cores), np.uint8))
        digit = (cores >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)  # the most significant digit
        first = np.flatnonzero(np.concatenate([[True], digit[1:] != digit[:-1]])) if len(cores) else []
        spans = list(zip(first, [*first[1:], len(cores)], strict=True)) if len(cores) else []
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(spans), pa.int32()),
            "bucket": pa.array([int(digit[a]) for a, _ in spans], pa.int32()),
            **{name: pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for name, x in (("cores", cores), ("wholes", wholes), ("times", times))}})

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Tell every chunk which of its cores occur more than once, and whether their blocks are all equal."""
    rows = table.select(["chunk", "cores", "wholes", "times"]).to_pylist()
    join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    cores, wholes, times = _merged(join("cores", np.uint64), join("wholes", np.uint64), join("times", np.uint8))
    equal, divided = cores[(times > 1) & (wholes > 0)], cores[(times > 1) & (wholes == 0)]
    out = []
    for row in rows:
        asked = np.frombuffer(row["cores"], np.uint64)
        ours = [asked[among(asked, x)].tobytes() for x in (equal, divided)]
        if any(ours):
            out.append((row["chunk"], *ours))
    columns = list(zip(*out, strict=True)) or [[], [], []]
    return pa.table([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["chunk", "equal", "divided"])


def _removed(covered: np.ndarray, window: int) -> list[list[int]]:
    """Start and end of the maximal removed runs; ``covered`` holds first and last repeated windows."""
    if not len(covered):
        return []
    covered = covered[np.argsort(covered[:, 0])]
    ends = np.maximum.accumulate(covered[:, 1] + window)
    new = np.flatnonzero(np.concatenate([[True], covered[1:, 0] > ends[:-1]]))
    return np.stack([covered[new, 0], ends[np.append(new[1:], len(covered)) - 1]], axis=1).tolist()


def _settle(level: int, window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        equal, divided = (np.sort(np.frombuffer(b"".join(answers[c].to_pylist()), np.uint64)) for c in ("equal", "divided"))
        out = []
        for row in _rows(table.select(["doc_id", "version", "text", "covered", "blocks"])):
            data = row["text"].encode()
            blocks = _blocks(row, data, level, window)
            covered = np.frombuffer(row["covered"] or b"", np.int32).reshape(-1, 2).astype(np.int64)
            rest = blocks[:0]
            if len(blocks) and len(answers):
                cores, _ = _keys(data, blocks, level, window)
                covered = np.concatenate([covered, blocks[among(cores, equal)][:, 2:]])
                rest = blocks[among(cores, divided)]
            if len(rest):
                out.append((row["doc_id"], row["version"], len(data), None, row["text"], _joined(covered).astype(np.int32).tobytes(), rest.astype(np.int32).tobytes()))
            else:
                out.append((row["doc_id"], row["version"], len(data), _removed(covered, window), None, None, None))
        types = [pa.int64()] * 3 + [pa.list_(pa.list_(pa.int64())), pa.string()] + [pa.binary()] * 2
        columns = list(zip(*out, strict=True)) or [[]] * len(types)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in _STATE.split(", ")])

    return run


def find_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Find every byte that a string of ``window`` bytes covers which also starts anywhere else.

    Texts count as UTF-8 bytes, matches stay within documents, and overlapping matches count. Returns ``doc_id, version,
    n_bytes, removed`` for each row: a hash of the text, its length, and start and end (exclusive) of the maximal runs of
    such bytes, in order. Null and empty texts have no bytes; texts shorter than ``window`` stay whole. ``window`` must be
    longer than 160.
    """
    prepare(docs.sparkSession)
    rows = texts(docs).withColumns({"version": F.xxhash64("text"), "covered": F.lit(None).cast("binary"), "blocks": F.lit(None).cast("binary")})
    done = []
    for level in range(len(BLOCKS)):
        dealt, n = chunked(rows, CHUNK_BYTES)
        groups = dealt.select("chunk", "doc_id", "version", "text", "covered", "blocks").groupBy("chunk")
        answers = groups.applyInArrow(_ask(level, window, n), _ASKED).groupBy("bucket").applyInArrow(_answer, _ANSWERED)
        state = written(groups.cogroup(answers.groupBy("chunk")).applyInArrow(_settle(level, window), _STATE), "repeats")
        done.append(state.where("text is null").select("doc_id", "version", "n_bytes", "removed"))
        rows = state.where("text is not null").select("doc_id", "version", "text", "covered", "blocks")
    return done[0].union(done[1]).union(done[2])


def without_repeats(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: each row of ``docs`` with the bytes that stay once the runs in ``found`` are cut.

    A cut can divide a character, so ``kept`` is binary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
                data, edges = text.encode(), [0, *(edge for span in removed for edge in span), None]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_bytes", "removed")), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    # Equal texts have equal runs, so rows that repeat an id and a text need one of them.
    rows = texts(docs).withColumn("version", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["version"] == found["version"])
    joined = rows.join(found.dropDuplicates(["doc_id", "version"]), same).select(rows["doc_id"], "text", "n_bytes", "removed")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, removed array<array<bigint>>, kept binary")


def kept_digest(cut: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: how much was cut from each row, and a digest of the rest."""
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without its repeated strings of 200 bytes."""
    docs = read(spark, tables_dir, "documents")
    return kept_digest(without_repeats(docs, find_repeats(docs)))
