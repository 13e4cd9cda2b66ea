"""Genre names as of a point in time: an as-of join of film records with dated genre responses.

Each genre response states the names at its fetch time.  Consecutive responses
mostly repeat the same names, so they are first reduced to name periods: one
row per genre and name change, valid from ``since`` until ``until``.  That table
grows with the number of renamings, not with the number of responses.  It is
looked up inside the projection while it is small; beyond a counted limit the
genre ids are joined with the periods instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import json as J
from cinelake.functions.genres import UNKNOWN
from cinelake.operators.catalog import BROADCAST_DIMENSION_LIMIT
from cinelake.sources import pages as P

RECORD_KEY = ["run_id", "page", "position"]


def name_periods(landed: DataFrame, genre_map: DataFrame) -> DataFrame:
    """``genre_id, name, since, until``: what each genre was called, and when.

    Names of ``genre_map`` hold until a genre's first response (``since`` is null). Of responses fetched at the same time
    the smaller run, then the smaller page counts, and within one response the last name of a genre. The newest period
    has a null ``until``. A genre's periods are found in one ordered pass over its response times.
    """
    newest = F.struct(-F.col("run_id"), -F.col("page"), F.col("pos"))
    fetched = P.fetched_genres(landed).groupBy("genre_id", F.col("fetched_at").alias("since")).agg(F.max_by("name", newest).alias("name"))
    fixed = genre_map.select(F.col("genre_id").cast("int"), F.lit(None).cast("timestamp").alias("since"), "name")
    in_time = Window.partitionBy("genre_id").orderBy(F.col("since").asc_nulls_first())
    changes = fixed.unionByName(fetched).withColumn("before", F.lag("name").over(in_time)).where(~F.col("name").eqNullSafe(F.col("before")))
    return changes.select("genre_id", "name", "since", F.lead("since").over(in_time).alias("until"))


def genre_names_at_fetch(landed: DataFrame, genre_map: DataFrame, small: int = BROADCAST_DIMENSION_LIMIT) -> DataFrame:
    """``run_id, page, position, raw_id, genre_names`` for every film record of the landed pages.

    A list of genre ids gives one name per element, 'Unknown' for elements without one; a missing list gives an empty one,
    and anything else null. ``small`` is the largest number of name periods looked up without a join.
    """
    element = F.col("element")
    films = P.film_records(landed).select(
        *RECORD_KEY, "fetched_at", J.integer_or_null(J.member(element, "id")).alias("raw_id"), J.member(element, "genre_ids").alias("listed"))
    ids = F.transform(F.try_variant_get("listed", "$", "array<variant>"), lambda e: F.when(J.is_integer(e), J.as_type(e, "int")))
    films = films.select(
        *RECORD_KEY, "fetched_at", "raw_id",
        F.when(F.col("listed").isNull(), F.array().cast("array<int>")).when(J.is_array(F.col("listed")), ids).alias("genre_ids"))
    periods = name_periods(landed, genre_map)
    named = _named_by_map(films, periods) if periods.count() <= small else _named_by_join(films, periods)
    return named.select(*RECORD_KEY, "raw_id", "genre_names")


def _named_by_map(films: DataFrame, periods: DataFrame) -> DataFrame:
    per_genre = periods.groupBy("genre_id").agg(F.sort_array(F.collect_list(F.struct("since", "name"))).alias("periods"))
    lookup = per_genre.agg(F.map_from_entries(F.collect_list(F.struct("genre_id", "periods")))).scalar()

    def name(genre_id):
        known = F.filter(F.try_element_at("periods", genre_id), lambda p: p["since"].isNull() | (p["since"] <= F.col("fetched_at")))
        return F.coalesce(F.try_element_at(known, F.lit(-1))["name"], F.lit(UNKNOWN))

    return films.withColumn("periods", lookup).withColumn("genre_names", F.transform("genre_ids", name))


def _named_by_join(films: DataFrame, periods: DataFrame) -> DataFrame:
    asked = films.select(*RECORD_KEY, "fetched_at", F.posexplode("genre_ids").alias("place", "genre_id"))
    at = F.col("fetched_at")
    valid = (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")))
    found = asked.join(periods.withColumnRenamed("genre_id", "named_id"), (F.col("genre_id") == F.col("named_id")) & valid, "left")
    names = found.groupBy(*RECORD_KEY).agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("name", F.lit(UNKNOWN)).alias("name")))).alias("names"))
    unnamed = F.when(F.col("genre_ids").isNotNull(), F.array().cast("array<string>"))
    return films.join(names, RECORD_KEY, "left").withColumn("genre_names", F.coalesce(F.transform("names", lambda n: n["name"]), unnamed))
