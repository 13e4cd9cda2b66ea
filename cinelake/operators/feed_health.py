"""Daily health of the topic: what arrived, what was unusable or sent again, and how old the records were.

Messages are first reduced to one row for each value and day. These rows can be reduced again in any order, so a stream
keeps them from batch to batch, and late or split arrivals change nothing in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import json as J
from cinelake.sources.topic import routed

ARRIVALS_DDL = "digest binary, day date, route string, raw_id bigint, n bigint, first_seq bigint, lag_micros decimal(38,0), n_lags bigint"

# Date, time, up to six digits of a fraction, and Z or an offset.
EXTRACTED_AT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def _extracted_at(v: Column) -> Column:
    text = J.string_or_null(J.member(v, "_extracted_at"))
    return F.when(text.rlike(EXTRACTED_AT), text.try_cast("timestamp"))


def arrivals(topic: DataFrame) -> DataFrame:
    """One row for each distinct value and UTC day, with its messages, the first ``seq`` and the summed age of its record."""
    usable = F.col("route").isin("movies", "shows")
    lag = F.when(usable, F.unix_micros("published_at") - F.unix_micros(_extracted_at(F.col("v"))))
    return (
        routed(topic)
        .select(F.sha2(F.col("value").cast("binary"), 256).alias("hex"), F.to_date("published_at").alias("day"), "route",
                F.when(usable, F.col("raw_id")).alias("raw_id"), "seq", lag.cast("decimal(20,0)").alias("lag"))
        .groupBy(F.unhex("hex").alias("digest"), "day", "route", "raw_id")
        .agg(F.count("*").alias("n"), F.min("seq").alias("first_seq"), F.sum("lag").cast("decimal(38,0)").alias("lag_micros"), F.count("lag").alias("n_lags"))
    )


def feed_health(arrived: DataFrame) -> DataFrame:
    """The daily report from the arrivals of any number of batches.

    A message is resent if an earlier one, on any day, has the same value: all messages of a day are, but for the values
    first seen on it. ``lag_seconds`` is null on a day without a readable extraction time.
    """
    route = lambda name: F.sum(F.when(F.col("route") == name, F.col("n")).otherwise(0))
    first_seen = arrived.groupBy("digest").agg(F.min_by("day", "first_seq").alias("day")).groupBy("day").agg(F.count("*").alias("n_new"))
    titles = arrived.where("raw_id is not null").select("day", "route", "raw_id").distinct().groupBy("day").agg(F.count("*").alias("titles"))
    days = arrived.groupBy("day").agg(
        F.sum("n").alias("messages"), *(route(r).alias(r) for r in ("movies", "shows", "dropped", "rejected")),
        (F.sum("lag_micros").cast("double") / F.nullif(F.sum("n_lags"), F.lit(0)) / 1e6).alias("lag_seconds"))
    none = F.lit(0).cast("long")
    return days.join(first_seen, "day", "left").join(titles, "day", "left").select(
        "day", "messages", "movies", "shows", "dropped", "rejected", (F.col("messages") - F.coalesce("n_new", none)).alias("resent"),
        F.coalesce("titles", none).alias("titles"), "lag_seconds")
