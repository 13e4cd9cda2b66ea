"""Ingest, merge and normalization jobs over the landed pages, the topic and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import json as J
from cinelake.operators import genre_history
from cinelake.operators import merge as M
from cinelake.operators import normalize as N
from cinelake.operators.catalog import BROADCAST_DIMENSION_LIMIT
from cinelake.operators.order import positions
from cinelake.operators.profile import field_profile
from cinelake.schemas import MEDIA_COLUMNS
from cinelake.session import configure, run_folder
from cinelake.sources import csv as csv_export
from cinelake.sources import pages as P
from cinelake.sources import tables
from cinelake.sources import topic as T
from cinelake.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- landed pages

def movie_page_records(spark: SparkSession, root: str) -> DataFrame:
    (landed,) = _tables(spark, root, "landed_pages")
    return P.movie_page_records(landed)


def show_page_records(spark: SparkSession, root: str) -> DataFrame:
    (landed,) = _tables(spark, root, "landed_pages")
    return P.show_page_records(landed)


def page_prefix(spark: SparkSession, root: str) -> DataFrame:
    (landed,) = _tables(spark, root, "landed_pages")
    return P.page_prefix(landed)


def genre_dimension(spark: SparkSession, root: str) -> DataFrame:
    landed, genre_map = _tables(spark, root, "landed_pages", "genre_map")
    return P.genre_dimension(landed, genre_map)


def genre_names_at_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched film with its genres named as they were called when its page was fetched."""
    landed, genre_map = _tables(spark, root, "landed_pages", "genre_map")
    return genre_history.genre_names_at_fetch(landed, genre_map)


def publish_pages(landed: DataFrame, topic_folder: str) -> DataFrame:
    """Publish the records of kept pages of both feeds to a text topic folder; return them."""
    records = P.publishable_records(landed)
    path = tables.write_version(records, f"{topic_folder}/published", 0)
    published = records.sparkSession.read.parquet(path)
    T.write_topic(published, f"{topic_folder}/messages")
    return published


def publish_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Tagged topic messages, one per record of a kept page, written to a topic folder."""
    (landed,) = _tables(spark, root, "landed_pages")
    return publish_pages(landed, run_folder(spark, "publish_landed_pages")).drop("fetched_at")


# ---------------------------------------------------------------- topic

def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    (topic,) = _tables(spark, root, "topic_messages")
    return T.decode_topic_messages(topic)


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    (topic,) = _tables(spark, root, "topic_messages")
    return T.route_messages(topic)


def processed_acks(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledgements of routed messages, also published to a second (text) topic."""
    (topic,) = _tables(spark, root, "topic_messages")
    folder = run_folder(spark, "processed_acks")
    path = tables.write_version(T.processed_acks(topic), f"{folder}/acks", 0)
    acks = spark.read.parquet(path)
    T.write_topic(T.ack_values(acks), f"{folder}/ack_topic")
    return acks


# ---------------------------------------------------------------- raw merge

def merge_topic(stored: DataFrame, topic: DataFrame, folder: str, version: int = 0) -> tuple[DataFrame, DataFrame]:
    """Patch all accepted messages of ``topic`` into ``stored``; write raw tables, quarantine and stats.

    Returns the written raw table and the per-source stats, both read back.
    """
    spark = topic.sparkSession
    # The quarantine, the touched keys, the field rows and the counts all read the routed
    # messages; keep one decoded copy instead of parsing the topic for each of them.
    decoded = T.routed(topic).persist()
    messages = T.accepted_of(decoded)
    try:
        tables.write_version(T.quarantined_of(decoded), f"{folder}/quarantine_messages", version)
        raw_path = tables.write_version(
            M.patch_merge(stored, messages), f"{folder}/raw", version, partition_by=["source"]
        )
        merged = spark.read.parquet(raw_path)
        stats_path = tables.write_version(M.upsert_stats(merged, messages), f"{folder}/raw_stats", version)
    finally:
        decoded.unpersist()
    raw = merged.select("source", "id", "doc", "last_seq", "field_seq")
    return raw, spark.read.parquet(stats_path)


def upsert_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw tables after patching every topic message into them, in seq order."""
    topic, movies, shows = _tables(spark, root, "topic_messages", "lake_movies", "lake_shows")
    raw, _ = merge_topic(M.stored_documents(movies, shows), topic, run_folder(spark, "upsert_raw"))
    return raw.select("source", "id", "doc", "last_seq")


def raw_upsert_stats(spark: SparkSession, root: str) -> DataFrame:
    topic, movies, shows = _tables(spark, root, "topic_messages", "lake_movies", "lake_shows")
    _, stats = merge_topic(M.stored_documents(movies, shows), topic, run_folder(spark, "raw_upsert_stats"))
    return stats


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the stored raw documents with their counts and JSON types."""
    movies, shows = _tables(spark, root, "lake_movies", "lake_shows")
    return field_profile(
        movies.select(F.lit("tmdb").alias("source"), "doc").union(shows.select(F.lit("tvmaze"), "doc")))


def enrich_raw_movies(spark: SparkSession, root: str) -> DataFrame:
    """``id, genre_names``: stored film genre ids mapped to names, unmapped ids as Unknown."""
    movies, genre_map = _tables(spark, root, "lake_movies", "genre_map")
    return enrich_genre_names(movies, genre_map)


def enrich_genre_names(movies: DataFrame, genre_map: DataFrame) -> DataFrame:
    parsed = J.with_parsed(movies.select("id", "doc"), "doc", "_v")
    base = parsed.select("id", J.member(F.col("_v"), "genre_ids").alias("g"))
    listed = F.try_variant_get(F.col("g"), "$", "array<variant>")
    if genre_map.count() <= BROADCAST_DIMENSION_LIMIT:
        from cinelake.functions.genres import name_map

        names = F.col("genre_names")
        mapped = F.transform(
            listed,
            lambda e: F.when(J.is_integer(e), F.coalesce(F.try_element_at(names, J.as_type(e, "int")),
                                                          F.lit("Unknown"))).otherwise(F.lit("Unknown")),
        )
        out = base.withColumn("genre_names", name_map(genre_map).scalar()).select(
            "id",
            F.when(F.col("g").isNull(), F.array().cast("array<string>"))
            .when(J.is_array(F.col("g")), mapped)
            .alias("genre_names"),
        )
        return out
    items = base.select("id", F.posexplode(listed).alias("pos", "e")).select(
        "id", "pos", F.when(J.is_integer(F.col("e")), J.as_type(F.col("e"), "int")).alias("genre_id")
    )
    dim = genre_map.select(F.col("genre_id").cast("int"), "name")
    named = (
        items.join(dim, "genre_id", "left")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("name", F.lit("Unknown")).alias("n"))))
             .alias("_l"))
        .select("id", F.transform("_l", lambda x: x["n"]).alias("_named"))
    )
    return base.join(named, "id", "left").select(
        "id",
        F.when(F.col("g").isNull(), F.array().cast("array<string>"))
        .when(J.is_array(F.col("g")), F.coalesce("_named", F.array().cast("array<string>")))
        .alias("genre_names"),
    )


# ---------------------------------------------------------------- normalize

def normalize_movies(spark: SparkSession, root: str) -> DataFrame:
    (movies,) = _tables(spark, root, "lake_movies")
    return N.normalize_movies(movies)


def normalize_shows(spark: SparkSession, root: str) -> DataFrame:
    (shows,) = _tables(spark, root, "lake_shows")
    return N.normalize_shows(shows)


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Documents normalization skips, also written to a quarantine table with the document."""
    movies, shows = _tables(spark, root, "lake_movies", "lake_shows")
    path = tables.write_version(N.rejected_documents(movies, shows), f"{run_folder(spark, 'rejected_records')}/quarantine", 0)
    return spark.read.parquet(path).select("source", "id", "reason")


def unified_catalog(spark: SparkSession, root: str) -> DataFrame:
    movies, shows = _tables(spark, root, "lake_movies", "lake_shows")
    return N.unified_catalog(movies, shows)


def catalog_upsert_stats(spark: SparkSession, root: str) -> DataFrame:
    movies, shows, catalog = _tables(spark, root, "lake_movies", "lake_shows", "catalog_media")
    return M.catalog_upsert_stats(catalog, N.unified_catalog(movies, shows))


def normalize_into_catalog(movies: DataFrame, shows: DataFrame, catalog: DataFrame, folder: str,
                           version: int = 0) -> DataFrame:
    """Normalize raw tables, quarantine rejects, upsert into the catalog and record the counts."""
    spark = catalog.sparkSession
    tables.write_version(N.rejected_documents(movies, shows), f"{folder}/quarantine_documents", version)
    unified_path = tables.write_version(N.unified_catalog(movies, shows), f"{folder}/unified", version)
    unified = spark.read.parquet(unified_path)
    tables.write_version(M.catalog_upsert_stats(catalog, unified), f"{folder}/catalog_stats", version)
    path = tables.write_version(M.upsert_catalog(catalog, unified), f"{folder}/catalog", version)
    return spark.read.parquet(path).select(*MEDIA_COLUMNS)


def normalize_lake_to_catalog(spark: SparkSession, root: str) -> DataFrame:
    movies, shows, catalog = _tables(spark, root, "lake_movies", "lake_shows", "catalog_media")
    return normalize_into_catalog(movies, shows, catalog, run_folder(spark, "normalize_lake_to_catalog"))


# ---------------------------------------------------------------- export

def export_catalog(catalog: DataFrame, genre_map: DataFrame, folder: str) -> DataFrame:
    """Write the flat export; return the exported rows (empty when the catalog is)."""
    rows = csv_export.export_rows(catalog, genre_map)
    csv_export.write_export(rows, folder)
    return rows


def export_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    catalog, genre_map = _tables(spark, root, "catalog_media", "genre_map")
    return export_catalog(catalog, genre_map, f"{run_folder(spark, 'export_catalog_csv')}/export")


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The export read back with the declared schema."""
    catalog, genre_map = _tables(spark, root, "catalog_media", "genre_map")
    folder = f"{run_folder(spark, 'csv_roundtrip')}/export"
    rows = csv_export.export_rows(catalog, genre_map)
    if csv_export.write_export(rows, folder) is None:
        return rows.limit(0)
    return csv_export.read_export(spark, folder)


# ---------------------------------------------------------------- daily run

def messages_after(published: DataFrame, topic: DataFrame) -> DataFrame:
    """Published records as messages ``seq, value, fetched_at`` that follow the last one of ``topic``.

    They are ordered by their page's fetch time, run and number, then by position. Only the pages are sorted; a record's
    ``seq`` is its page's place times the length of the longest page, plus its position.
    """
    page = ["fetched_at", "run_id", "page", "source"]
    placed = positions(published.select(*page).distinct(), [F.col(c) for c in page], out="_place")
    last = F.coalesce(topic.agg(F.max("seq")).scalar(), F.lit(0))
    longest = published.agg(F.max("position") + 1).scalar()
    return published.join(placed, page).select((last + F.col("_place") * longest + F.col("position")).alias("seq"), "value", "fetched_at")


def daily_run(landed: DataFrame, topic: DataFrame, movies: DataFrame, shows: DataFrame,
              catalog: DataFrame, folder: str) -> DataFrame:
    """Publish landed pages, merge all messages into the raw tables, normalize, upsert the catalog."""
    appended = messages_after(publish_pages(landed, f"{folder}/topic"), topic).select("seq", "value")
    raw, _ = merge_topic(M.stored_documents(movies, shows), topic.select("seq", "value").unionByName(appended), f"{folder}/lake")
    merged_movies = raw.where(F.col("source") == "tmdb").select("id", "doc")
    merged_shows = raw.where(F.col("source") == "tvmaze").select("id", "doc")
    return normalize_into_catalog(merged_movies, merged_shows, catalog, f"{folder}/olap")


def daily_elt_run(spark: SparkSession, root: str) -> DataFrame:
    landed, topic, movies, shows, catalog = _tables(
        spark, root, "landed_pages", "topic_messages", "lake_movies", "lake_shows", "catalog_media"
    )
    return daily_run(landed, topic, movies, shows, catalog, run_folder(spark, "daily_elt_run"))
