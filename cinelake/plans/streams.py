"""Streaming jobs over the tables folder, each in two bounded runs sharing one checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.ml import classifier as K
from cinelake.operators.merge import stored_documents
from cinelake.session import configure, run_folder
from cinelake.sources.tables import read_table
from cinelake.streaming import jobs


def stream_topic_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables after consuming the whole topic as a stream, stopping and resuming once."""
    configure(spark)
    stored = stored_documents(read_table(spark, root, "lake_movies"), read_table(spark, root, "lake_shows"))
    return jobs.stream_topic_to_lake(spark, root, stored, run_folder(spark, "stream_topic_to_lake"))


def stream_publish_pages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages published from landed pages read as a stream."""
    configure(spark)
    return jobs.stream_publish_pages(spark, root, run_folder(spark, "stream_publish_pages"))


def stream_score_synopses(spark: SparkSession, root: str) -> DataFrame:
    """Genre predictions for synopses read as a stream, scored by the saved model."""
    configure(spark)
    from cinelake.plans.learning import ensure_model

    model, _ = K.load(ensure_model(spark, root))
    return jobs.stream_score_synopses(spark, root, model, run_folder(spark, "stream_score_synopses"))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily report of what arrived on the topic, kept while reading it as a stream."""
    configure(spark)
    return jobs.stream_feed_health(spark, root, run_folder(spark, "feed_health"))
