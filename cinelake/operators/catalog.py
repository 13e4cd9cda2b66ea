"""Catalog-level derived columns: resolved genres, genre values and release year.

The genre dimension is small and fixed in practice, so it is normally read
once as a scalar subquery holding a ``map<int,string>`` and resolved inside
the projection (no join, no shuffle).  The broadcast happens only after counting the
dimension; a dimension above the limit is resolved with an item-level join
instead, which costs two shuffles but has no size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import genres as G
from cinelake.functions.dates import release_year
from cinelake.functions.text import strip_space

# Largest genre dimension attached to rows as a broadcast map, which is searched entry by entry.
BROADCAST_DIMENSION_LIMIT = 1_000


def with_resolved(catalog: DataFrame, genre_map: DataFrame, out: str = "resolved") -> DataFrame:
    """Add ``out``: the row's genres resolved to names (see ``functions.genres.resolve``)."""
    if genre_map.count() <= BROADCAST_DIMENSION_LIMIT:
        return (
            catalog.withColumn("genre_names", G.name_map(genre_map).scalar())
            .withColumn(out, G.resolve(F.col("genres"), F.col("source"), F.col("genre_names")))
            .drop("genre_names")
        )
    return _resolve_by_join(catalog, genre_map, out)


def _resolve_by_join(catalog: DataFrame, genre_map: DataFrame, out: str) -> DataFrame:
    """Exact resolution without a size bound: explode film ids, join, regroup by title."""
    items = (
        catalog.where((F.col("source") == "tmdb") & (F.size("genres") > 0))
        .select("id", F.posexplode("genres").alias("pos", "g"))
        .where(F.col("g").rlike(G.ASCII_DIGITS))
        .withColumn("genre_id", F.col("g").try_cast("int"))
    )
    dim = genre_map.select(F.col("genre_id").cast("int").alias("genre_id"), F.col("name"))
    named = (
        items.join(dim, "genre_id", "left")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("name", "g").alias("n")))).alias("_items"))
        .select("id", F.transform("_items", lambda e: e["n"]).alias("_named"))
    )
    resolved = (
        F.when(F.col("genres").isNull() | (F.size("genres") == 0), F.array(F.lit(G.UNKNOWN)))
        .when(F.col("source") == "tmdb", F.coalesce("_named", F.array().cast("array<string>")))
        .otherwise(F.col("genres"))
    )
    return catalog.join(named, "id", "left").withColumn(out, resolved).drop("_named")


def prepare(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """The analysis frame: catalog columns plus ``year``, ``resolved`` and ``genre_values``."""
    return (
        with_resolved(catalog, genre_map)
        .withColumn("year", release_year(F.col("release_date")))
        .withColumn("genre_values", G.values(F.col("resolved")))
    )


def with_year(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("year", release_year(F.col("release_date")))


def resolve_genres(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """``id, genres``: each title's genres as names, defaulting to Unknown."""
    return with_resolved(catalog.select("id", "genres", "source"), genre_map).select(
        "id", F.col("resolved").alias("genres")
    )


def title_genres(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """One row per title and genre value: ``id, pos, genre, rating, type, year``.

    ``pos`` is the 1-based position in the resolved list before empty items are dropped.
    """
    resolved = with_year(with_resolved(catalog, genre_map))
    return (
        resolved.select("id", "rating", "type", "year", F.posexplode("resolved").alias("p", "g"))
        .select(
            "id",
            (F.col("p") + 1).cast("int").alias("pos"),
            strip_space(F.col("g")).alias("genre"),
            "rating",
            "type",
            "year",
        )
        .where(F.col("genre").isNotNull() & (F.col("genre") != ""))
    )


def genre_options(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Sorted distinct trimmed genre items (an item empty after trimming gives '')."""
    resolved = with_resolved(catalog.select("id", "genres", "source"), genre_map)
    return (
        resolved.select(F.explode("resolved").alias("g"))
        .select(strip_space(F.col("g")).alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
        .orderBy("genre")
    )
