"""Scoring texts with a hierarchical Pitman-Yor language model.

Every token is a customer in the restaurant of its context, the token before it; every token that occurs has a restaurant
of its own. All of them share one parent, which serves single tokens and has a uniform base. A table in a context
restaurant is a customer of the parent.

Two tables hold the model, both in buckets of packed numbers: the tokens with their counts, and the pairs of neighbouring
tokens. A pair seen once has one table whatever the draw, so only repeated pairs are kept, and single ones that texts
to be scored ask for. A Gibbs sweep draws the number of tables of every repeated pair from its full conditional. Then each
bucket of pairs tells the buckets of tokens how many customers share a table, and hears how many tables the restaurants
of its contexts have and how well its tokens are known to the parent. No bucket holds all pairs of a frequent token, and
only sums over the corpus reach the driver. Predictions are averages over the last sweeps.

Texts are scored in chunks: a chunk asks the buckets once for each of its distinct tokens and pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import chunked, lower_ascii, mix, prepare, read, texts, word_hashes, written

SWEEPS, BURN_IN = 3, 1
STRENGTH = 1.0
EXACT = 64              # customers up to which a table count is drawn exactly
CHUNK_BYTES = 8 << 20
FLUSH_TOKENS = 3_000_000

_END = np.uint64(0x5DEECE66D1234567)
_SHORT = np.uint64(16)  # tokens of pairs, and pairs, are known by the upper 48 bits of their hashes
_TOKENS = "bucket int, tokens binary, counts binary"
_PAIRS = "bucket int, tokens binary, contexts binary, counts binary, asked binary, once long, twice long"
_SPARE = "bucket int, sender int, tokens binary, spare_tables binary, spare_customers binary"
_STANDING = ("sweep int, bucket int, sender int, tokens binary, counts binary, tables binary, customers binary, parent_tables binary, "
             "all_customers long, all_tables long, once long, twice long")
_ASKED = "chunk int, bucket int, asked binary"
_ANSWERS = "chunk int, bucket int, own binary, counts binary, tables binary, shares binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _tokens(found: list[str]) -> list[np.ndarray]:
    """The tokens of each text and its end."""
    return [np.append(word_hashes(lower_ascii(t.encode())), _END) for t in found]


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one in joined texts; a text begins after the end of another."""
    return np.concatenate([[_END], tokens[:-1]])


def _pair(tokens: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One number for a short token in a short context, itself short."""
    return mix(mix(contexts) + tokens) >> _SHORT


def _pack(short: np.ndarray) -> bytes:
    return np.ascontiguousarray(short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _slices(short: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Sorted short numbers by bucket."""
    bucket = (short >> _SHORT) * np.uint64(buckets) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    yield from ((b, slice(edges[b], edges[b + 1])) for b in range(buckets) if edges[b] < edges[b + 1])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each distinct key begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))[: len(keys)]


def _sum(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values[order], first) if len(first) else values[:0]


def _find(what: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``what`` in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(among, what), max(len(among) - 1, 0))
    return at, among[at] == what if len(among) else np.zeros(len(what), bool)


def _pick(values: np.ndarray, at: np.ndarray, there: np.ndarray, otherwise: float = 0) -> np.ndarray:
    return np.where(there, values[at], otherwise) if len(values) else np.full(len(at), otherwise)


def _longs(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def _table(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    columns = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in columns})


def _counted(count: Callable[[np.ndarray, np.ndarray], list[dict]], schema: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``count`` to the joined tokens of many texts, and to whether each token's text is held out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        out: list[np.ndarray] = []

        def rows() -> Iterator[pa.RecordBatch]:
            yield from _table(count(np.concatenate(held), np.repeat(out, [len(t) for t in held])), schema).to_batches()

        for batch in batches:
            held += _tokens(batch.column("text").to_pylist())
            out += batch.column("held_out").to_pylist()
            if sum(map(len, held)) > FLUSH_TOKENS:
                yield from rows()
                held, out = [], []
        if held:
            yield from rows()

    return run


def _count_tokens(buckets: int) -> Callable[[np.ndarray, np.ndarray], list[dict]]:
    def count(tokens: np.ndarray, held_out: np.ndarray) -> list[dict]:
        found, counts = np.unique(tokens[~held_out], return_counts=True)
        return [{"bucket": b, "tokens": found[at].tobytes(), "counts": counts[at].astype(np.int64).tobytes()}
                for b, at in _slices(found >> _SHORT, buckets)]

    return count


def _merge_tokens(table: pa.Table) -> pa.Table:
    tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint64)
    order, first = _groups(tokens)
    counts = _sum(_longs(b"".join(table["counts"].to_pylist())), order, first)
    return _table([{"bucket": table["bucket"][0].as_py(), "tokens": tokens[order][first].tobytes(), "counts": counts.tobytes()}], _TOKENS)


def _count_pairs(buckets: int) -> Callable[[np.ndarray, np.ndarray], list[dict]]:
    def count(tokens: np.ndarray, held_out: np.ndarray) -> list[dict]:
        contexts, tokens = _before(tokens) >> _SHORT, tokens >> _SHORT
        pairs = _pair(tokens, contexts)
        order, first = _groups(pairs)
        asked = _sum(held_out.astype(np.int64), order, first)
        counts = np.diff(np.append(first, len(order))) - asked
        at = order[first]
        return [{"bucket": b, "tokens": _pack(tokens[at[s]]), "contexts": _pack(contexts[at[s]]), "counts": counts[s].astype(np.uint32).tobytes(),
                 "asked": np.packbits(asked[s] > 0).tobytes()} for b, s in _slices(pairs[at], buckets)]

    return count


def _merge_pairs(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    tokens, contexts = (_unpack(b"".join(r[c] for r in rows)) for c in ("tokens", "contexts"))
    asked = np.concatenate([np.unpackbits(np.frombuffer(r["asked"], np.uint8), count=len(r["tokens"]) // 6) for r in rows])
    order, first = _groups(_pair(tokens, contexts))
    counts = _sum(np.frombuffer(b"".join(r["counts"] for r in rows), np.uint32).astype(np.int64), order, first)
    kept = (counts > 1) | ((counts == 1) & (_sum(asked.astype(np.int64), order, first) > 0))
    at = order[first][kept]
    return _table([{"bucket": rows[0]["bucket"], "tokens": _pack(tokens[at]), "contexts": _pack(contexts[at]), "counts": counts[kept].tobytes(),
                    "once": int(np.count_nonzero(counts == 1)), "twice": int(np.count_nonzero(counts == 2))}], _PAIRS)


@dataclass
class Totals:
    """What all buckets share: sums over the corpus, after each sweep for the parent."""

    tokens: int
    words: int
    discount: float
    parent_discount: float = 0.5
    customers: list[int] = field(default_factory=list)
    tables: list[int] = field(default_factory=list)

    def base(self, sweep: int) -> float:
        """Weight of a new table in the parent for any one token."""
        return (STRENGTH + self.parent_discount * self.tables[sweep]) / (self.words + 1)

    def parent(self, customers: np.ndarray, tables: np.ndarray, sweep: int) -> np.ndarray:
        """Probability of tokens in the parent restaurant."""
        return (customers - self.parent_discount * tables + self.base(sweep)) / (STRENGTH + self.customers[sweep])


def _stirling(discount: float) -> np.ndarray:
    """Logarithms of the weights of seating c customers at t tables."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0
    t = np.arange(1, EXACT + 1)
    for c in range(1, EXACT):
        stay = np.where(c - t * discount > 0, np.log(np.maximum(c - t * discount, 1e-300)), -np.inf)
        out[c + 1, 1:] = np.logaddexp(out[c, :-1], stay + out[c, 1:])
    return out


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish, given its customers and the weight ``opening`` of a new table."""
    tables = np.minimum(customers, 1).astype(np.int64)
    weights, log_opening = _stirling(discount), np.log(opening)
    some = np.minimum(customers, EXACT)
    order = np.argsort(some, kind="stable")
    edges = np.searchsorted(some[order], np.arange(2, EXACT + 2))
    for c, low, high in zip(range(2, EXACT + 1), edges[:-1], edges[1:], strict=True):
        for a in range(low, high, 20_000):
            at = order[a : min(a + 20_000, high)]
            logits = weights[c, 1 : c + 1] + log_opening[at, None] * np.arange(1, c + 1)
            tables[at] = 1 + np.argmax(logits + rng.gumbel(size=logits.shape), axis=1)
    # Further customers sit down in growing groups, within which the chance of a new table hardly changes.
    many = np.flatnonzero(customers > EXACT)
    seated = np.full(len(many), float(EXACT))
    while len(many):
        after = np.minimum(np.ceil(seated * 1.1), customers[many])
        taken = opening[many] - discount * tables[many]
        new = rng.poisson(opening[many] * np.log((after + taken) / (seated + taken)))
        tables[many] += np.minimum(new, (after - seated).astype(np.int64))
        left = after < customers[many]
        many, seated = many[left], after[left]
    return tables


def _seated(row: dict, told: list[dict], totals: Totals | None, sweep: int) -> tuple[np.ndarray, np.ndarray]:
    """Customers and tables of each pair in a bucket after a sweep, given what the buckets of tokens told after the last one."""
    counts = _longs(row["counts"])
    if not sweep:
        return counts, np.minimum(counts, 1)
    told = sorted(told, key=lambda r: r["sender"])
    tables, customers, parent_tables = (_longs(b"".join(r[c] for r in told)) for c in ("tables", "customers", "parent_tables"))
    tokens, contexts = _unpack(row["tokens"]), _unpack(row["contexts"])
    known = np.unique(np.concatenate([tokens, contexts]))
    word = np.searchsorted(known, tokens)
    shared = totals.parent(customers[word], parent_tables[word], sweep - 1)
    opening = (STRENGTH + totals.discount * tables[np.searchsorted(known, contexts)]) * shared
    return counts, draw_tables(counts, opening, totals.discount, np.random.default_rng([row["bucket"], sweep]))


def _by_token(known: np.ndarray, which: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` for each of the sorted ``known``."""
    return np.bincount(np.searchsorted(known, which), values, len(known)).astype(np.int64)


def _seat(totals: Totals | None, sweep: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Draw the tables of all pairs in a bucket, and tell each of their tokens what is shared."""
    def run(pairs: pa.Table, told: pa.Table) -> pa.Table:
        out = []
        for row in pairs.to_pylist():
            counts, tables = _seated(row, told.to_pylist(), totals, sweep)
            tokens, contexts = _unpack(row["tokens"]), _unpack(row["contexts"])
            known = np.unique(np.concatenate([tokens, contexts]))
            spare_tables, spare_customers = (_by_token(known, which, counts - tables) for which in (contexts, tokens))
            out += [{"bucket": b, "sender": row["bucket"], "tokens": _pack(known[at]), "spare_tables": spare_tables[at].tobytes(),
                     "spare_customers": spare_customers[at].tobytes()} for b, at in _slices(known, buckets)]
        return _table(out, _SPARE)

    return run


def _tally(totals: Totals, sweep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Seat the parent's customers of a bucket of tokens, and tell the buckets of pairs about the tokens they hold."""
    def run(held: pa.Table, spare: pa.Table) -> pa.Table:
        out = []
        for row in held.to_pylist():
            short, counts = np.frombuffer(row["tokens"], np.uint64) >> _SHORT, _longs(row["counts"])
            asked = spare.to_pylist()
            which = _unpack(b"".join(r["tokens"] for r in asked))
            tables, customers = (counts - _by_token(short, which, _longs(b"".join(r[c] for r in asked))) for c in ("spare_tables", "spare_customers"))
            parent_tables = np.ones_like(counts)
            if sweep:
                opening = np.full(len(counts), totals.base(sweep - 1))
                parent_tables = draw_tables(customers, opening, totals.parent_discount, np.random.default_rng([row["bucket"], sweep, 1]))
            standing = {"tables": tables, "customers": customers, "parent_tables": parent_tables}
            out.append({"sweep": sweep, "bucket": row["bucket"], "tokens": row["tokens"], "counts": row["counts"],
                        "all_customers": int(customers.sum()), "all_tables": int(parent_tables.sum()),
                        "once": int(np.count_nonzero(customers == 1)), "twice": int(np.count_nonzero(customers == 2))}
                       | {k: v.tobytes() for k, v in standing.items()})
            for r in asked:
                at = np.searchsorted(short, _unpack(r["tokens"]))
                out.append({"sweep": sweep, "bucket": r["sender"], "sender": row["bucket"]} | {k: v[at].tobytes() for k, v in standing.items()})
        return _table(out, _STANDING)

    return run


def _discount(once: int, twice: int) -> float:
    """The usual estimate of a discount from what was seen once and twice."""
    return min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5


def train(tokens: DataFrame, pairs: DataFrame, buckets: int) -> tuple[Totals, DataFrame]:
    """Run the sweeps; returns the totals, and what is needed to answer for pairs (by bucket) and for tokens (after those)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_longs(c) for c in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_pydict({"tokens": [int(c.sum()) for c in counts], "words": [len(c) for c in counts]})

    sums = lambda df, *columns: [v or 0 for v in df.agg(*(F.sum(c) for c in columns)).first()]
    totals = Totals(*sums(tokens.mapInArrow(count, "tokens long, words long"), "tokens", "words"), _discount(*sums(pairs, "once", "twice")))
    told = tokens.sparkSession.createDataFrame([], _STANDING)
    model = pairs
    for sweep in range(SWEEPS + 1):
        if sweep > BURN_IN:
            model = model.unionByName(told, allowMissingColumns=True)
        spare = pairs.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(_seat(totals, sweep, buckets), _SPARE)
        standing = written(tokens.groupBy("bucket").cogroup(spare.groupBy("bucket")).applyInArrow(_tally(totals, sweep), _STANDING), "language-sweep")
        own, told = standing.where("sender IS NULL"), standing.where("sender IS NOT NULL")
        customers, tables, once, twice = sums(own, "all_customers", "all_tables", "once", "twice")
        totals.customers.append(customers)
        totals.tables.append(tables)
        if not sweep:
            totals.parent_discount = _discount(once, twice)
        if sweep > BURN_IN:
            model = model.unionByName(own.withColumn("bucket", F.col("bucket") + buckets), allowMissingColumns=True)
    return totals, model


def _ask(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        tokens = np.concatenate(_tokens(table["text"].to_pylist()))
        pairs = np.unique(_pair(tokens >> _SHORT, _before(tokens) >> _SHORT))
        known = np.unique(tokens)
        chunk = table["chunk"][0].as_py()
        return _table([{"chunk": chunk, "bucket": b, "asked": _pack(pairs[at])} for b, at in _slices(pairs, buckets)]
                      + [{"chunk": chunk, "bucket": buckets + b, "asked": known[at].tobytes()} for b, at in _slices(known >> _SHORT, buckets)], _ASKED)

    return run


def _answer(totals: Totals, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For pairs, their customers less the discounts, or -1 if the pair is not kept; for tokens, their standing after each sweep."""
    kept = range(BURN_IN + 1, SWEEPS + 1)

    def of_pairs(asked: list[dict], model: list[dict]) -> Iterator[dict]:
        pairs, own = np.zeros(0, np.uint64), np.zeros(0)
        for row in model:
            if row["contexts"] is not None:
                pairs = _pair(_unpack(row["tokens"]), _unpack(row["contexts"]))
                seated = [_seated(row, [r for r in model if r["sweep"] == sweep - 1], totals, sweep) for sweep in kept]
                own = np.mean([counts - totals.discount * tables for counts, tables in seated], axis=0)
        for r in asked:
            yield {"chunk": r["chunk"], "bucket": r["bucket"], "own": _pick(own, *_find(_unpack(r["asked"]), pairs), -1).astype(np.float32).tobytes()}

    def of_tokens(asked: list[dict], model: list[dict]) -> Iterator[dict]:
        rows = {r["sweep"]: r for r in model}
        empty = dict.fromkeys(("tokens", "counts", "tables", "customers", "parent_tables"), b"")
        rows = [rows.get(sweep, empty) for sweep in kept]
        tokens, counts = np.frombuffer(rows[0]["tokens"], np.uint64), _longs(rows[0]["counts"])
        standing = [[_longs(r[c]) for c in ("tables", "customers", "parent_tables")] for r in rows]
        for r in asked:
            at = _find(np.frombuffer(r["asked"], np.uint64), tokens)
            tables, customers, parent_tables = zip(*([_pick(v, *at) for v in values] for values in standing), strict=True)
            shares = [totals.parent(c, t, sweep) for c, t, sweep in zip(customers, parent_tables, kept, strict=True)]
            yield {"chunk": r["chunk"], "bucket": r["bucket"], "counts": _pick(counts, *at).astype(np.int64).tobytes(), "tables": np.array(tables, np.int64).tobytes(),
                       "shares": np.array(shares, np.float32).tobytes()}

    def run(asked: pa.Table, model: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        answer = of_tokens if rows and rows[0]["bucket"] >= buckets else of_pairs
        return _table([*answer(rows, model.to_pylist())] if rows else [], _ANSWERS)

    return run


def _score(totals: Totals) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        found = answers.sort_by("bucket").to_pylist()
        of = lambda column, kind: [np.frombuffer(r[column], kind) for r in found if r[column] is not None]
        own, counts = np.concatenate(of("own", np.float32)), np.concatenate(of("counts", np.int64))
        tables, shares = (np.concatenate([v.reshape(SWEEPS - BURN_IN, -1) for v in of(*c)], axis=1) for c in (("tables", np.int64), ("shares", np.float32)))
        texts_tokens = _tokens(docs["text"].to_pylist())
        sizes = np.array([len(t) for t in texts_tokens])
        tokens = np.concatenate(texts_tokens)
        _, pair = np.unique(_pair(tokens >> _SHORT, _before(tokens) >> _SHORT), return_inverse=True)
        known, token = np.unique(tokens, return_inverse=True)
        context = np.concatenate([[np.searchsorted(known, _END)], token[:-1]])
        # A pair that is not kept was seen once, if the text itself was learned from, or never.
        unkept = np.repeat(np.where(docs["held_out"].to_numpy(zero_copy_only=False), 0, 1 - totals.discount), sizes)
        customers = np.where(own[pair] < 0, unkept, own[pair])
        shared = np.mean([(STRENGTH + totals.discount * t[context]) * s[token] for t, s in zip(tables, shares, strict=True)], axis=0)
        score = np.log10((customers + shared) / (STRENGTH + counts[context]))
        base = np.log10((counts + 1.0) / (totals.tokens + totals.words + 1))[token]
        starts = np.cumsum(sizes) - sizes
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": sizes, "n_known": add((counts[token] > 0).astype(np.int64)), "base_score": add(base), "score": add(score)})

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every document under a model of those that are not ``held_out``.

    A-Z are lower-cased; a text's tokens are its words and one end. ``base_score`` adds up add-one unigram
    probabilities, ``score`` those of the hierarchical model; both give all unknown words together the share of one
    word. Null and empty texts consist of their end. Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``. Perplexity is 10 to the power of ``-score / n_tokens``.
    """
    prepare(docs.sparkSession)
    dealt, n = chunked(texts(docs).withColumn("held_out", F.coalesce(held_out, F.lit(True))), CHUNK_BYTES)
    found = dealt.select("text", "held_out")
    tokens = written(
        found.where("NOT held_out").mapInArrow(_counted(_count_tokens(n), _TOKENS), _TOKENS).groupBy("bucket").applyInArrow(_merge_tokens, _TOKENS),
        "language-tokens")
    pairs = written(
        found.mapInArrow(_counted(_count_pairs(n), _PAIRS), _PAIRS).groupBy("bucket").applyInArrow(_merge_pairs, _PAIRS), "language-pairs")
    totals, model = train(tokens, pairs, n)
    groups = dealt.select("chunk", "doc_id", "text", "held_out").groupBy("chunk")
    # Written, so that the questions and the model are off the disk when texts meet the answers.
    answers = written(
        groups.applyInArrow(_ask(n), _ASKED).groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(_answer(totals, n), _ANSWERS),
        "language-answers")
    scored = groups.cogroup(answers.groupBy("chunk")).applyInArrow(_score(totals), _SCORES)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of all ``documents``; every seventh, by a hash of its id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read(spark, tables_dir, "documents"), held_out)
