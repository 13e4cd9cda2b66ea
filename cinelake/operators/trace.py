"""Where every title stands on its way from fetched page to catalog.

Each stage adds a few facts about the titles it holds, as rows keyed by the catalog's id. The facts meet in one aggregation,
which combines them before the shuffle, so a title with very many pages or messages sends one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators import merge as M
from cinelake.operators import normalize as N
from cinelake.schemas import MEDIA_COLUMNS


def catalog_states(catalog: DataFrame, unified: DataFrame) -> DataFrame:
    """``id, catalog_state`` for every id of either table.

    'current' if the catalog row equals the normalized one, 'outdated' if not, 'missing' without a catalog row, and 'kept'
    for a catalog row whose document is gone or rejected.
    """
    held = catalog.select("id", F.struct(*MEDIA_COLUMNS).alias("held"))
    made = unified.select("id", F.struct(*MEDIA_COLUMNS).alias("made"))
    state = (
        F.when(F.col("held").isNull(), "missing").when(F.col("made").isNull(), "kept")
        .when(F.col("held").eqNullSafe(F.col("made")), "current").otherwise("outdated"))
    return held.join(made, "id", "full_outer").select("id", state.alias("catalog_state"))


def trace_titles(published: DataFrame, patched: DataFrame, movies: DataFrame, shows: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per title: ``id, published, messages, stored, pending, reject_reason, catalog_state``.

    ``published`` holds ``source, raw_id`` of each published record; those without an id belong to no title. ``patched`` is
    the topic as one patch per title (see ``merge.patches``). ``pending`` says that merging the topic would add or change
    the title's stored document.
    """
    key = F.concat_ws("_", "source", F.col("id").cast("string")).alias("id")
    merged = M.apply_patches(M.stored_documents(movies, shows), patched)
    facts = [
        published.where(F.col("raw_id").isNotNull()).select("source", F.col("raw_id").alias("id")).select(key, F.lit(1).alias("published")),
        patched.select(key, "messages"),
        merged.select(key, F.col("had_doc").alias("stored"), F.col("changed").alias("pending")),
        N.rejected_records(movies, shows).select(key, F.col("reason").alias("reject_reason")),
        catalog_states(catalog, N.unified_catalog(movies, shows)),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    return rows.groupBy("id").agg(
        F.coalesce(F.sum("published"), F.lit(0)).alias("published"), F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.bool_or("stored"), F.lit(False)).alias("stored"), F.coalesce(F.bool_or("pending"), F.lit(False)).alias("pending"),
        F.max("reject_reason").alias("reject_reason"), F.coalesce(F.max("catalog_state"), F.lit("missing")).alias("catalog_state"))
