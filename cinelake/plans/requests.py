"""Per-request dashboard jobs over ``filter_requests`` and the prepared catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import catalog as C
from cinelake.operators import requests as R
from cinelake.session import configure
from cinelake.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    prepared = C.prepare(read_table(spark, root, "catalog_media"), read_table(spark, root, "genre_map"))
    return prepared, read_table(spark, root, "filter_requests")


def kpis_per_request(spark: SparkSession, root: str) -> DataFrame:
    return R.kpis_per_request(*_inputs(spark, root))


def top_titles_per_request(spark: SparkSession, root: str) -> DataFrame:
    return R.top_titles_per_request(*_inputs(spark, root))


def top_genres_per_request(spark: SparkSession, root: str) -> DataFrame:
    return R.top_genres_per_request(*_inputs(spark, root))
