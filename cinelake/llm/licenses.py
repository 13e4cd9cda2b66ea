"""Finding licences by comparing runs of words with licence templates.

Texts and templates are lower-case words, compared by their pairs of neighbouring words with the Dice coefficient. A
licence may stand anywhere in a text, so every run of words is a candidate. With similarity s, a run that has ``found`` of
a template's n pairs and ``others`` besides is similar enough if (2 - s) found - s others >= s n. So each pair found adds
2 - s, each other pair takes s, and the best run has the largest sum. One pass back from a likely end finds its start, one
pass on from there its end.

Runs are sought only in texts that have enough pairs of a template.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import prepare, read, texts
from cinelake.llm.license_texts import TEMPLATES

SIMILARITY = 0.8


def _pairs(text: Column) -> Column:
    """A hash for each pair of neighbouring words, in order."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))


def _numbers(values: list[int]) -> Column:
    """A constant array, made from one string because an array of single constants is slow to plan."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<bigint>")


def _state(**values: Column) -> Column:
    return F.struct(*(v.alias(k) for k, v in values.items()))


def _ends(hits: Column, size: Column, reach: Column, need: Column) -> Column:
    """Likely ends of runs: the last of the ``hits`` before a gap or before one gets out of reach.

    The last ``reach`` places must have ``need`` distinct hits.
    """
    event = lambda at, kind, change: _state(at=at, kind=F.lit(kind), change=change)
    enter = F.transform(hits, lambda h: event(h["at"], 1, (h["at"] - h["before"] >= reach).cast("int")))
    leave = F.transform(F.filter(hits, lambda h: h["after"] - h["at"] >= reach), lambda h: event(h["at"] + reach, 0, F.lit(-1)))
    ended = lambda s: F.when((s["last"] >= 0) & (s["level"] >= need), F.array_append(s["done"], s["last"])).otherwise(s["done"])

    def add(s: Column, e: Column) -> Column:
        hit = e["kind"] == 1
        return _state(done=F.when(hit & (e["at"] - s["last"] <= 1 + size / 50), s["done"]).otherwise(ended(s)), level=s["level"] + e["change"], last=F.when(hit, e["at"]).otherwise(-1))

    return F.aggregate(F.array_sort(F.concat(enter, leave)), _state(done=F.array().cast("array<int>"), level=F.lit(0), last=F.lit(-1)), add, ended)


def _best_run(hits: Column, origin: Column, similarity: float, back: bool) -> Column:
    """The best run from ``origin`` on or back: its other end, and how many pairs of the template and others it has."""
    def add(s: Column, hit: Column) -> Column:
        found = s["found"] + ((hit["after"] > origin) if back else (hit["before"] < origin)).cast("int")
        others = s["others"] + F.abs(hit["at"] - s["at"]) - 1
        total = (2 - similarity) * found - similarity * others
        own = _state(sum=total, at=hit["at"], found=found, others=others)
        return _state(at=hit["at"], found=found, others=others, best=F.when(total > s["best"]["sum"], own).otherwise(s["best"]))

    none = F.lit(0)
    first = _state(at=origin + (1 if back else -1), found=none, others=none, best=_state(sum=F.lit(0.0), at=origin, found=none, others=none))
    return F.aggregate(F.reverse(hits) if back else hits, first, add, lambda s: s["best"])


def _apart(runs: Column) -> Column:
    """Of runs that overlap, the one with most pairs of its template; then the most similar, then the last name."""
    clear = lambda kept, run: ~F.exists(kept, lambda k: (k["start"] <= run["end"]) & (run["start"] <= k["end"]))
    ordered = F.reverse(F.array_sort(runs))
    return F.aggregate(ordered, F.slice(ordered, 1, 0), lambda kept, run: F.when(clear(kept, run), F.concat(kept, F.array(run))).otherwise(kept))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, version, license, similarity, n_passages``: one row for each document and licence found in it.

    A passage is a run of words, anywhere in the text, whose similarity to a template is at least ``similarity``. Pairs
    of the template count once in a run, others each time. Of overlapping passages the one that has most of its template
    counts. ``version`` is a hash of the text, so rows that repeat an id count together only if they are equal. Null and
    empty texts have no licence.
    """
    spark = prepare(docs.sparkSession)
    listed = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(templates)], "template int, text string")
    known = {i: pairs for i, pairs in listed.select("template", _pairs(F.col("text"))).collect()}  # the templates only
    # A similar run has at most 2 (1 - s) / s times as many other pairs as the template has.
    reach = {i: len(p) + math.ceil(len(set(p)) * 2 * (1 - similarity) / similarity) for i, p in known.items()}
    known = {i: sorted(set(p)) for i, p in known.items()}
    need = {i: math.ceil(len(p) * similarity / (2 - similarity) - 1e-9) for i, p in known.items()}
    own = spark.createDataFrame(
        [(i, templates[i][0], len(p), need[i], reach[i], p) for i, p in known.items()],
        "template int, license string, size int, need int, reach int, pairs array<bigint>")

    rows = texts(docs).select("doc_id", F.xxhash64("text").alias("version"), F.explode(F.array(_pairs(F.col("text")))).alias("pairs"))
    some = rows.withColumn("some", F.explode(F.array(F.array_intersect(_numbers(sorted({x for p in known.values() for x in p})), F.col("pairs")))))
    enough = [F.when((F.size("some") >= need[i]) & (F.size(F.array_intersect(_numbers(p), F.col("some"))) >= need[i]), i) for i, p in known.items()]
    likely = (
        some.where(F.size("some") >= min(need.values())).withColumn("likely", F.explode(F.array(F.array_compact(F.array(*enough)))))
        .where(F.size("likely") > 0).select("doc_id", "version", "likely", F.posexplode("pairs").alias("at", "pair")))
    each = own.select("template", "license", "size", "need", "reach", F.explode("pairs").alias("pair"))
    key, of = ["doc_id", "version", "template"], ["license", "size", "need", "reach"]
    places = (
        likely.join(F.broadcast(each), "pair").where(F.array_contains("likely", F.col("template")))
        .repartition(*key).groupBy(*key, *of, "pair").agg(F.array_sort(F.collect_set("at")).alias("places")))
    hit = F.transform("places", lambda at, i: _state(
        at=at, before=F.coalesce(F.get("places", i - 1), F.lit(-(2**30))), after=F.coalesce(F.get("places", i + 1), F.lit(2**30))))
    hits = places.select(*key, *of, F.explode(hit).alias("hit")).groupBy(*key, *of).agg(F.array_sort(F.collect_list("hit")).alias("hits"))
    within = lambda low, high: F.filter("hits", lambda h: (h["at"] > low) & (h["at"] < high))
    start, end, far = F.col("start"), F.col("end"), F.col("reach")
    dice = 2 * F.col("run.found") / (F.col("run.found") + F.col("run.others") + F.col("size"))
    return (
        hits.withColumn("end", F.explode(_ends(F.col("hits"), F.col("size"), F.col("reach"), F.col("need"))))
        .withColumn("start", F.explode(F.array(_best_run(within(end - far, end + 1), end, similarity, True)["at"])))
        .withColumn("run", F.explode(F.array(_best_run(within(start - 1, start + far), start, similarity, False))))
        .withColumn("similarity", dice).where(F.col("similarity") >= similarity - 1e-9)
        .groupBy("doc_id", "version").agg(F.collect_list(_state(
            found=F.col("run.found"), similarity=F.col("similarity"), license=F.col("license"), start=start, end=F.col("run.at"))).alias("runs"))
        .select("doc_id", "version", F.explode(_apart(F.col("runs"))).alias("run"))
        .groupBy("doc_id", "version", "run.license").agg(F.max("run.similarity").alias("similarity"), F.count("*").alias("n_passages"))
        .select("doc_id", "version", "license", "similarity", "n_passages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that ``documents`` name or contain."""
    return find_licenses(read(spark, tables_dir, "documents")).drop("version")
