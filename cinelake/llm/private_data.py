"""Finding and sanitising personal data.

Patterns find the protected entities: e-mail addresses, IP addresses, payment cards and phone numbers. Hiding them is
not enough when another word of the text gives them away, so the corpus tells how much each word discloses. The
information that term t carries about entity e is log p(t, e) / (p(t) p(e)), with shares of documents; divided by what
there is to know, -log p(e), it is 1 when the term occurs with the entity only. Terms above one threshold are removed,
those above a lower one are replaced by a general word, wherever they stand in a text that holds the entity.

Only an entity that several different texts hold can be told from chance. Entities that occur in the same texts carry
the same information, so they are counted as one: a list of addresses in two texts costs no more than one address.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import prepare, read, texts, written

# Kinds in the order in which their spans are listed. Possessive repeats and the lookbehinds keep long runs of
# characters linear; they do not change what matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"\p{L}[\p{L}\p{N}_'-]{2,}+"

SUPPORT = 2         # different texts that must hold a term together with the entity
REMOVE = 0.8        # share of the entity's information from which a term is removed
GENERALISE = 0.6    # and from which it is replaced by a general word

BLOCK = 64          # matches whose places are summed up together
PAGE = 1024         # code points of a text that are sanitised together

_SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"


def _byte_part(byte: str) -> str:
    return rf"\A0*{byte}(?:\.0*{byte}){{3}}\z"


_IP = _byte_part(r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.split(_digits(value), ""))
    # From the right, every second digit counts double, less 9 if that has two digits.
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(_IP)
    if kind == "card":
        return F.when(size.between(16, 19), _luhn(value)).otherwise(False)
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _located(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches of ``pattern`` in code points: what lies between matches gives their places.

    Widths are summed up in blocks, so that the work does not grow with the square of the matches.
    """
    pieces = F.filter(
        F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda skipped, match: F.struct(
            F.length(skipped).alias("skipped"), (F.length(skipped) + F.length(match)).alias("width"), match.alias("match"))),
        lambda piece: piece["match"].isNotNull())
    width = lambda some: F.aggregate(some, F.lit(0), lambda total, piece: total + piece["width"])

    def in_blocks(pieces: Column) -> Column:
        last = F.greatest(F.floor((F.size(pieces) - 1) / BLOCK), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda block: F.slice(pieces, block * BLOCK + 1, BLOCK))

    def block_starts(blocks: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        add = lambda state, block: F.struct((state["at"] + width(block)).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))
        return F.aggregate(blocks, first, add, lambda state: state["starts"])

    def spans(block: Column, at: Column) -> Column:
        def span(piece: Column, i: Column) -> Column:
            before = at + width(F.slice(block, F.lit(1), i))
            return F.struct(F.lit(kind).alias("kind"), (before + piece["skipped"]).alias("start"), (before + piece["width"]).alias("end"), piece["match"].alias("value"))

        return F.transform(block, span)

    return _let(_let(pieces, in_blocks), lambda blocks: F.flatten(F.zip_with(blocks, block_starts(blocks), spans))).cast(_SPAN)


def entities(text: Column) -> Column:
    """All valid e-mail addresses, IP addresses, cards and phone numbers of a text, by kind and place."""
    marks = {"email": "@", "phone": "+"}
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(_located(text, pattern, number), lambda span: _valid(kind, span["value"]))
        possible = text.contains(marks[kind]) if kind in marks else text.rlike("[0-9]")
        found.append(F.when(possible, spans).otherwise(F.array().cast(_SPAN)))
    return F.concat(*found)


def _with_entities(rows: DataFrame) -> DataFrame:
    """``doc_id, version, base, holder``: entities of each row, and its text if there are any.

    Few texts hold an entity, and only these are looked at again, so the others never cross the network.
    """
    found = rows.withColumn("base", entities(F.col("text")))
    return found.select("doc_id", "version", "base", F.when(F.size("base") > 0, F.col("text")).alias("holder"))


def _disclosing_terms(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``version, terms`` for each text with words that disclose one of its entities, with the places of these words."""
    holders = written(
        found.select("version", F.explode(F.array_distinct(F.transform("base", lambda s: F.concat_ws(":", s["kind"], s["value"])))).alias("entity"))
        .groupBy("version", "entity").agg(F.count("*").alias("n_docs")), "private-holders")
    # Entities with the same holders form one group.
    grouped = (
        holders.groupBy("entity").agg(
            F.count("*").alias("n_texts"), F.sum("n_docs").alias("n_entity"), F.bit_xor("version").alias("one"), F.bit_xor(F.xxhash64("version")).alias("other"))
        .where(F.col("n_texts") >= SUPPORT).select("entity", "n_entity", F.xxhash64("n_texts", "n_entity", "one", "other").alias("group")))
    groups = (
        holders.join(grouped, "entity").select("version", "n_docs", "group", "n_entity").distinct()
        .groupBy("version", "n_docs").agg(F.collect_list(F.struct("group", "n_entity")).alias("groups")))
    holding = found.where(F.col("holder").isNotNull()).select("version", F.col("holder").alias("text"))
    held = written(holding.join(groups, "version").dropDuplicates(["version"]), "private-texts")

    distinct_words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("word")
    pairs = held.select("version", "n_docs", "groups", distinct_words).select("version", "n_docs", "word", F.inline("groups"))
    together = pairs.groupBy("group", "n_entity", "word").agg(F.sum("n_docs").alias("n_pair"), F.count("*").alias("n_texts")).where(F.col("n_texts") >= SUPPORT)
    words = rows.select(distinct_words).groupBy("word").agg(F.count("*").alias("n_word"))
    total = float(found.count())
    information = F.log(F.lit(total) * F.col("n_pair") / F.col("n_word") / F.col("n_entity"))
    # With as many words as texts, one would meet the entity this often by chance.
    chance = F.log(F.lit(total)) if total else F.lit(0.0)
    disclosing = (
        together.join(words, "word").where((F.col("n_entity") < total) & (F.col("n_texts") * information >= chance))
        .withColumn("share", information / F.log(F.lit(total) / F.col("n_entity"))).where(F.col("share") >= GENERALISE)
        .select("group", "word", "share"))
    hidden = written(pairs.join(disclosing, ["group", "word"]).groupBy("version", "word").agg(F.max("share").alias("share")), "private-terms")

    told = hidden.select("version").distinct()
    value = F.when(F.col("share") < REMOVE, F.concat(F.lit("~"), "value")).otherwise(F.col("value"))
    terms = (
        held.join(told, "version", "left_semi").select("version", F.inline(_located(F.col("text"), TERM, len(PATTERNS))))
        .withColumn("word", F.lower("value")).join(hidden, ["version", "word"]).select("version", "kind", "start", "end", value.alias("value")))
    base = found.join(told, "version", "left_semi").dropDuplicates(["version"]).select("version", F.inline("base"))
    # A term that overlaps an entity is hidden with it.
    is_base = F.col("kind") < len(PATTERNS)
    onwards, backwards = (Window.partitionBy("version").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0) for order in (("start", "kind"), (F.desc("start"), "kind")))
    return (
        terms.union(base)
        .withColumn("reached", F.max(F.when(is_base, F.col("end"))).over(onwards))
        .withColumn("next", F.min(F.when(is_base, F.col("start"))).over(backwards))
        .where(~is_base & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end")))
        .groupBy("version").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("terms")))


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id, version, spans`` for each row: entities, and terms anywhere in the text that disclose too much of them.

    ``version`` is a hash of the text. A span has its kind (a place in ``KINDS``), start and end (exclusive) in code
    points, and value; the value of a term that is to be generalised starts with ``~``. Null and empty texts have no
    spans. Null and repeated ids are treated like any other; copies of a text count as documents, but only different
    texts can show that a term discloses an entity.
    """
    prepare(docs.sparkSession)
    rows = texts(docs).withColumn("version", F.xxhash64("text"))
    found = written(_with_entities(rows), "private-found")
    return (
        found.join(_disclosing_terms(rows, found), "version", "left")
        .select("doc_id", "version", F.concat("base", F.coalesce("terms", F.array().cast(_SPAN))).alias("spans")))


def sanitised(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, text`` for each row, with entities and disclosing terms replaced by their kind in brackets.

    General terms become ``[word]``; removed ones leave ``[...]``. Where spans overlap, the first one stands for all.
    Texts are cut into pages, so that one with very many spans takes no longer than as much text in many documents.
    """
    names = F.array(*(F.lit(f"[{k}]") for k in PATTERNS), F.lit("[...]"))
    label = F.when(F.col("value").startswith("~"), F.lit("[word]")).otherwise(F.element_at(names, F.col("kind") + 1))
    earlier = Window.partitionBy("version").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = written(found.where(F.size("spans") > 0).dropDuplicates(["version"]).select("version", "spans"), "private-spans")
    page_of = lambda place: F.floor(place / PAGE).cast("int")
    cuts = (
        spans.select("version", F.inline("spans")).withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .select("version", F.greatest("start", "reached").alias("start"), "end", F.when(F.col("start") >= F.col("reached"), label).otherwise("").alias("label"))
        .where("start < end")
        .select("*", F.explode(F.sequence(page_of(F.col("start")), page_of(F.col("end") - 1))).alias("page"))
        .groupBy("version", "page").agg(F.array_sort(F.collect_list(F.struct(
            F.greatest(F.col("start") - F.col("page") * PAGE, F.lit(0)).alias("start"),
            F.least(F.col("end") - F.col("page") * PAGE, F.lit(PAGE)).alias("end"),
            F.when(F.col("page") == page_of(F.col("start")), F.col("label")).otherwise("").alias("label")))).alias("cuts")))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("piece"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(span["end"].alias("at"), F.concat(state["out"], gap, span["label"]).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(F.col("piece"), state["at"] + 1, F.lit(PAGE)))
    clean = F.aggregate("cuts", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, rest)
    rows = texts(docs).withColumn("version", F.xxhash64("text"))
    cleaned = (
        rows.join(spans.select("version"), "version", "left_semi").dropDuplicates(["version"])
        .select("version", F.posexplode(F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PAGE}}}"), F.lit(0))).alias("page", "piece"))
        .join(cuts, ["version", "page"], "left")
        .groupBy("version").agg(F.array_sort(F.collect_list(F.struct("page", F.coalesce(clean, "piece").alias("piece")))).alias("pages"))
        .select("version", F.array_join("pages.piece", "").alias("cleaned")))
    return rows.join(cleaned, "version", "left").select("doc_id", F.coalesce("cleaned", "text").alias("text"))


def span_digest(found: DataFrame) -> DataFrame:
    """``doc_id``, the number of entities of each kind, a digest of their places, and the places of all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda number: F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    return span_digest(find_private_data(read(spark, tables_dir, "documents")))
