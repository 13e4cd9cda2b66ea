"""Field profile of schemaless JSON documents: which fields occur, how often, and with which types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Count columns and the Python types that the JSON parser gives for them.
KINDS = {"nulls": type(None), "booleans": bool, "integers": int, "decimals": float, "strings": str, "lists": list, "objects": dict}
_NAME = {kind: name for name, kind in KINDS.items()}
# Distinct counters held by a task before it passes them on.
HELD = 100_000


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Only the kind of a number matters, so its digits are not converted.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant)


def _fields(text: str) -> Iterator[tuple[str, str]]:
    """Path and kind of each field of a JSON object; nothing for other text."""
    try:
        document = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return
    open_objects = [("", document)] if isinstance(document, dict) else []
    while open_objects:
        above, found = open_objects.pop()
        for key, value in found.items():
            path = above + key.replace("~", "~0").replace("/", "~1")
            yield path, _NAME[type(value)]
            if isinstance(value, dict):
                open_objects.append((path + "/", value))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[tuple[str, str, str]] = Counter()

    def rows() -> pa.RecordBatch:
        sources, paths, kinds = zip(*held, strict=True)
        # A lone surrogate in a key has no UTF-8 form and becomes a question mark.
        paths = [p.encode(errors="replace").decode() for p in paths]
        return pa.RecordBatch.from_arrays(
            [pa.array(sources, pa.string()), pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(held.values(), pa.int64())],
            ["source", "path", "kind", "n"])

    for batch in batches:
        for source, text in zip(batch.column("source").to_pylist(), batch.column("doc").to_pylist(), strict=True):
            held.update((source, *field) for field in _fields(text or ""))
            if len(held) > HELD:
                yield rows()
                held.clear()
    if held:
        yield rows()


def field_profile(documents: DataFrame) -> DataFrame:
    """One row per source and field path of the JSON objects in ``documents`` (``source, doc``).

    A path joins the keys from the top with ``/``; inside a key ``~`` is written ``~0`` and ``/`` is written ``~1``.
    Lists are not entered; the last value of a repeated key counts.  ``docs`` is the number of documents with the field,
    split over the columns of ``KINDS`` by the type of its value.  Each task counts before the shuffle.
    """
    counted = documents.select("source", "doc").mapInArrow(_count, "source string, path string, kind string, n long")
    by_kind = (F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in KINDS)
    return counted.groupBy("source", "path").agg(F.sum("n").alias("docs"), *by_kind)
