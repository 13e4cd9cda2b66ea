"""Bounded streaming runs with exactly-once table commits.

A run uses ``trigger(availableNow=True)``: it processes what is there and
stops, and the next run resumes after the last batch committed to the
checkpoint.  Sinks are ``foreachBatch`` functions that write one table version
per batch id and skip a batch id whose version is already complete, so a
batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


# Files of one micro-batch, in all: enough to keep a cluster busy, however small they are.
BATCH_BYTES = 512 << 20


def file_stream(spark: SparkSession, folder: str, table: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``: ``<table>*.parquet``, each a file or a folder of part files.

    A micro-batch takes files of about ``BATCH_BYTES``, so that the number of batches follows the amount of data and not
    the number of files; or it takes ``files_per_batch`` files, whatever their size.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic from the earliest uncommitted offset, as ``seq, partition_id, published_at, value``.

    ``seq`` orders messages by broker time in milliseconds, then by the low bits of offset and partition.
    Needs the Kafka connector on the cluster's classpath.
    """
    from pyspark.sql import functions as F

    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        (F.unix_millis("timestamp") * (1 << 22) + F.col("offset") % (1 << 16) * (1 << 6) + F.col("partition") % (1 << 6)).alias("seq"),
        F.col("partition").alias("partition_id"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def run_bounded(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                name: str | None = None) -> None:
    """Process everything available into ``sink``, then stop."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
