"""Encoding documents with a word-level BPE vocabulary, and decoding ids back to text.

No piece of this vocabulary spans white space, so a text's ids are its words' ids in order. Every task keeps a table
of the distinct words it has met, encodes each of them once, and joins the ids back by position. Decoding joins ids
with the table of pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import prepare, read, texts

VOCABULARY = "word_bpe_49k.json"

# Texts are split into words so many bytes at a time, as words take ten times the memory of their text.
BATCH_BYTES = 1 << 20

# Distinct words a task remembers before it starts a new table; bounds memory, never the result.
TABLE_WORDS = 100_000


class WordTable:
    """Distinct words with their ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
        if len(self.ids) > TABLE_WORDS:
            self.ids = {}
        new = list({w for words in split for w in words}.difference(self.ids))
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.ids.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, found, strict=True))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


class PieceTable:
    """The piece of each id. Decoding needs no tokenizer."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        pieces = {i: piece for piece, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
        self.pieces = [pieces.get(i, "") for i in range(max(pieces, default=-1) + 1)]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def vocabulary_text(folder: str | None = None) -> str:
    """The vocabulary file's content, which travels to the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _mapped(rows: DataFrame, vocabulary: str, schema: str, start: Callable[[str], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """``rows`` with further columns, the last ones of ``schema``, from the function that ``start`` makes for a task."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, of fixed size
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = start(shared.value)
        for batch in batches:
            if batch.num_rows:
                new = columns(batch)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[: -len(new)]), *new], names)

    return rows.mapInArrow(run, schema)


def _encode(vocabulary: str) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    words = WordTable(vocabulary)
    return lambda batch: [pa.array(words.encode(batch.column("text").to_pylist()), pa.binary())]


def _decode(vocabulary: str) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    pieces = PieceTable(vocabulary)
    return lambda batch: [pa.array([pieces.decode(ids or b"") for ids in batch.column("ids").to_pylist()], pa.string())]


def _encode_and_decode(vocabulary: str) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    words, pieces = WordTable(vocabulary), PieceTable(vocabulary)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = words.encode(batch.column("text").to_pylist())
        return [pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())]

    return columns


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every document, packed as little-endian unsigned 32-bit numbers.

    Null and empty texts, and texts of white space only, have no ids. Repeated rows are each encoded.
    """
    prepare(docs.sparkSession).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return _mapped(texts(docs), vocabulary, "doc_id long, ids binary", _encode)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, text`` for each row of ``doc_id, ids``: the pieces of the ids, with a space between two."""
    prepare(encoded.sparkSession)
    return _mapped(encoded.select("doc_id", "ids"), vocabulary, "doc_id long, ids binary, text string", _decode)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256``: every document's ids, and digests of them and of their text.

    One Python worker for each task encodes and decodes.
    """
    prepare(docs.sparkSession).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    both = _mapped(texts(docs).select("doc_id", "text"), vocabulary, "doc_id long, ids binary, decoded string", _encode_and_decode)
    return both.select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    return round_trip(read(spark, tables_dir, "documents"), vocabulary_text()).drop("ids")
