"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source with a target above its size first takes whole copies of all its
documents; the rest of the target is a sample without replacement. A document's inclusion probability is in proportion
to its words, so a document that holds much of its source is decided on early and short ones fill what is left. Each
document draws a random number that depends on its id only, and documents are ranked by the odds of that number over the
odds of their inclusion; those certain to be in come first. The sample goes down the ranks and passes over documents
that no longer fit. Ranks are first counted in bins, so no source, however large, is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import WORD, prepare, read, texts, uniform, written

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order, repeating
SHARE = 1.5                # words of the mix, as a multiple of all words
MOST = 2.0                 # copies of a source at most

# The sample goes down the ranks in passes: each ends at a document that doesn't fit and leaves less than its words open.
# It stops once this share of every target is filled, or nothing fits any more.
FILLED = 0.9998
PASSES = 12

_PLACE = "struct<bin:bigint,rank:double,doc_id:bigint>"

# More sources than this are joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words for each source from ``source, source_size``: one row for each source.

    Sources in code point order (null last) take the weights in turn. No target exceeds ``most`` times the source's
    size; what a source can't take is shared again by weight among the others.
    """
    # These windows hold one row for each source, not the documents.
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("int"))
    filled = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most).withColumn("fill", F.col("most") / F.col("weight"))
    # Words for each unit of weight once all sources that fill up sooner have.
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        filled.withColumn("level", level).withColumn("full", F.col("level") > F.col("fill"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("fill", "level"))).over(every)["level"])
        .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def _passes(ranked: DataFrame, plan: DataFrame, of_source: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``of, passes``: for each source the parts of its ranks that the sample takes, and up to which size.

    ``ranked`` has ``of, at, size`` with the place ``at`` of each document in the ranks of its source.
    """
    no_passes = F.array().cast(f"array<struct<size:double,after:{_PLACE},upto:{_PLACE}>>")
    start = F.struct(F.lit(-1).cast("long").alias("bin"), F.lit(0.0).alias("rank"), F.lit(None).cast("long").alias("doc_id"))
    state = written(plan.where("wanted > 0").select("of", "wanted", F.col("wanted").alias("open"), start.alias("after"), no_passes.alias("passes")), "mix-passes")
    whole = Window.partitionBy("of").orderBy("bin")
    inside = Window.partitionBy("of").orderBy("at")
    for _ in range(PASSES):
        fits = of_source(ranked, state.select("of", "open", "after")).where((F.col("size") <= F.col("open")) & (F.col("at") > F.col("after")))
        bins = fits.groupBy("of", F.col("at.bin").alias("bin")).agg(F.sum("size").alias("words"), F.first("open").alias("open")).withColumn("upto", F.sum("words").over(whole))
        # The bin in which the words run out, if they do, and the words still open there.
        ends = written(bins.groupBy("of").agg(
            F.min(F.when(F.col("upto") > F.col("open"), F.struct("bin", (F.col("open") - F.col("upto") + F.col("words")).alias("left")))).alias("last"),
            F.max("upto").alias("words")), "mix-ends")
        if ends.isEmpty():
            break
        edge = (
            of_source(fits, ends.select("of", "last")).where(F.col("at.bin") == F.col("last.bin"))
            .withColumn("took", F.sum("size").over(inside)).where(F.col("took") <= F.col("last.left"))
            .groupBy("of").agg(F.max("at").alias("at"), F.max("took").alias("took")))
        before_edge = F.struct(F.col("last.bin").alias("bin"), F.lit(-1.0).alias("rank"), F.lit(None).cast("long").alias("doc_id"))
        all_ranks = F.struct(F.lit((1 << 63) - 1).alias("bin"), F.lit(0.0).alias("rank"), F.lit(None).cast("long").alias("doc_id"))
        upto = F.when(F.col("last").isNull(), all_ranks).otherwise(F.coalesce("at", before_edge))
        left = F.when(F.col("last").isNull(), F.col("open") - F.col("words")).otherwise(F.col("last.left") - F.coalesce("took", F.lit(0)))
        one = F.struct(F.col("open").alias("size"), "after", upto.alias("upto"))
        news = ends.join(edge, ends["of"].eqNullSafe(edge["of"]), "left").select(ends["of"].alias("ended"), "last", "words", "at", "took")
        state = written(
            state.join(news, F.col("of").eqNullSafe(F.col("ended")), "left").select(
                "of", "wanted", F.when(F.col("words").isNull(), F.col("open")).otherwise(left).alias("open"),
                F.when(F.col("words").isNull(), F.col("after")).otherwise(upto).alias("after"),
                F.when(F.col("words").isNull(), F.col("passes")).otherwise(F.concat("passes", F.array(one))).alias("passes")), "mix-passes")
        if state.where(F.col("open") > (1 - FILLED) * F.col("wanted")).isEmpty():
            break
    return state.select("of", "passes")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies, taken``, one row for each input row; ``size`` counts words and
    ``taken`` is ``copies * size``. A source's taken words stay below its target by less than the shortest document that
    the sample left out. Null texts have no words; documents without words come with whole copies only. A null source is a
    source of its own. Rows that repeat an id share their random number. Equal inputs and seeds give equal mixes.
    """
    prepare(docs.sparkSession)
    sized = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"), F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = F.col("rate") - F.floor("rate")
    # About as many bins as documents in each bin.
    plan = written(
        source_targets(sources.select("source", "source_size"), weights, share, most).withColumnRenamed("source", "of")
        .join(sources.select("source", "n", "squares"), F.col("of").eqNullSafe(F.col("source"))).withColumn("rate", rate)
        .select("of", "source_size", "target", F.floor("rate").alias("whole"), (part * F.col("source_size")).alias("wanted"),
                # Times its words, a document's inclusion probability. They add up to the words wanted.
                F.when(F.col("squares") > 0, part * F.col("source_size") / F.col("squares")).otherwise(0.0).alias("chance"),
                F.ceil(F.sqrt("n")).alias("bins")), "mix-plan")
    few = plan.count() <= BROADCAST_SOURCES

    def of_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
        facts = facts.withColumnRenamed("of", "its")
        return rows.join(F.broadcast(facts) if few else facts, F.col("of").eqNullSafe(F.col("its"))).drop("its")

    u, chance = uniform("doc_id", F.lit(seed)), F.col("chance") * F.col("size")
    odds = F.when(chance >= 1, 0.0).otherwise(u / (1 - u) / (chance / (1 - chance)))
    ranked = written(
        of_source(sized.withColumnRenamed("source", "of"), plan.select("of", "chance", "bins"))
        .withColumn("rank", F.when(chance > 0, odds))
        .select("doc_id", "of", "size", F.when(F.col("rank").isNotNull(), F.struct(
            F.floor(F.col("rank") / (1 + F.col("rank")) * F.col("bins")).alias("bin"), "rank", "doc_id")).alias("at")), "mix-ranks")
    passes = _passes(ranked.where("at is not null"), plan, of_source)
    both = plan.join(passes.withColumnRenamed("of", "passed"), F.col("of").eqNullSafe(F.col("passed")), "left")
    taken = F.exists("passes", lambda p: (F.col("size") <= p["size"]) & (F.col("at") > p["after"]) & (F.col("at") <= p["upto"]))
    return (
        of_source(ranked, both.select("of", "source_size", "target", "whole", "passes"))
        .withColumn("copies", F.col("whole") + F.coalesce(taken, F.lit(False)).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(read(spark, tables_dir, "documents"))
