"""Streaming versions of the publish, merge and scoring jobs.

Each keeps its state in versioned tables beside its checkpoint, so the final
tables equal the batch jobs on the whole input whatever the batch split and
however often a run stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import feed_health, raw_tables
from cinelake.schemas import LANDED_DDL, RAW_DDL, REQUESTS_DDL, TOPIC_DDL
from cinelake.sources import pages as P
from cinelake.sources.pages import PAGE_KEY
from cinelake.sources import storage, tables
from cinelake.sources import topic as T
from cinelake.streaming.runner import file_stream, run_bounded

PUBLISHED_DDL = "run_id bigint, source string, page int, position int, raw_id bigint, value string"
INDEX_DDL = "run_id bigint, source string, page int, n_records bigint"


def stream_topic_to_lake(spark: SparkSession, tables_dir: str, stored: DataFrame, folder: str,
                         runs: int = 2, files_per_batch: int | None = None) -> DataFrame:
    """Consume the topic in bounded runs into the raw tables; return the final raw table.

    A micro-batch only logs its patches. Each run merges what it logged at its end, so however many small files a run
    reads, the raw tables are written once.
    """
    raw_tables.create(stored, folder)
    for _ in range(runs):
        run_bounded(file_stream(spark, tables_dir, "topic_messages", TOPIC_DDL, files_per_batch),
                    lambda batch, batch_id: raw_tables.log_messages(batch, folder, batch_id + 1), f"{folder}/checkpoint")
        raw_tables.merge_log(spark, folder)
    return raw_tables.raw_rows(spark, folder).select("source", "id", "doc", "last_seq")


def publish_pages_sink(folder: str, topic_folder: str):
    """``foreachBatch`` sink publishing records of pages as soon as their run's prefix reaches them.

    Each batch stores its pages and their record counts; pages newly inside
    a run's kept prefix (over every page seen so far) are published once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pub_root, pages_root, index_root = f"{folder}/published", f"{folder}/pages", f"{folder}/index"
        topic = f"{topic_folder}/batch={batch_id}"
        published = tables.version_folder(spark, pub_root, batch_id)
        if published is not None:
            # A replay: the records are stored, but writing them to the topic may have failed.
            if not storage.exists(spark, f"{topic}/_SUCCESS"):
                T.write_topic(spark.read.parquet(published), topic)
            return
        landed = batch.select("run_id", "source", "page", "status", "fetched_at", "body").distinct()
        tables.write_version(landed, pages_root, batch_id)
        tables.write_version(P.record_counts(landed), index_root, batch_id)
        index = (
            tables.read_versions(spark, index_root, INDEX_DDL, upto=batch_id)
            .groupBy(*PAGE_KEY).agg(F.max("n_records").alias("n_records"))
        )
        kept = P.kept_pages(index).select(*PAGE_KEY)
        done = tables.read_versions(spark, pub_root, PUBLISHED_DDL, upto=batch_id - 1).select(*PAGE_KEY).distinct()
        newly = kept.join(done, PAGE_KEY, "left_anti")
        stored = tables.read_versions(spark, pages_root, LANDED_DDL, upto=batch_id).distinct()
        chosen = stored.join(newly, PAGE_KEY, "left_semi")
        records = P.tag_records(P.page_records(chosen)).drop("fetched_at")
        path = tables.write_version(records, pub_root, batch_id)
        T.write_topic(spark.read.parquet(path), topic)

    return sink


def stream_publish_pages(spark: SparkSession, tables_dir: str, folder: str, runs: int = 2, files_per_batch: int | None = None) -> DataFrame:
    for _ in range(runs):
        run_bounded(file_stream(spark, tables_dir, "landed_pages", LANDED_DDL, files_per_batch),
                    publish_pages_sink(folder, f"{folder}/topic"), f"{folder}/checkpoint")
    return tables.read_versions(spark, f"{folder}/published", PUBLISHED_DDL)


def score_sink(model, folder: str):
    from cinelake.plans.learning import score_requests

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.write_version(score_requests(model, batch), f"{folder}/scores", batch_id)

    return sink


def stream_score_synopses(spark: SparkSession, tables_dir: str, model, folder: str, runs: int = 2,
                          files_per_batch: int | None = None) -> DataFrame:
    for _ in range(runs):
        run_bounded(file_stream(spark, tables_dir, "synopsis_requests", REQUESTS_DDL, files_per_batch),
                    score_sink(model, folder), f"{folder}/checkpoint")
    return tables.read_versions(spark, f"{folder}/scores", "request_id bigint, predicted_genre string")


def stream_feed_health(spark: SparkSession, tables_dir: str, folder: str, runs: int = 2, files_per_batch: int | None = None) -> DataFrame:
    """Watch the topic in bounded runs that resume where the last one stopped; return the report of all days so far."""
    arrived = f"{folder}/arrivals"
    for _ in range(runs):
        run_bounded(file_stream(spark, tables_dir, "topic_messages", TOPIC_DDL, files_per_batch),
                    lambda batch, batch_id: tables.write_version(feed_health.arrivals(batch), arrived, batch_id), f"{folder}/checkpoint")
    return feed_health.feed_health(tables.read_versions(spark, arrived, feed_health.ARRIVALS_DDL))


__all__ = ["stream_feed_health", "stream_topic_to_lake", "stream_publish_pages", "stream_score_synopses", "RAW_DDL"]
