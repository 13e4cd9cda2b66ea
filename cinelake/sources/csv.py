"""The flat catalog export: a UTF-8 CSV folder with a header, genres joined to text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.genres import join_names
from cinelake.operators.catalog import with_resolved
from cinelake.schemas import EXPORT_DDL, MEDIA_COLUMNS
from cinelake.sources import tables

# RFC 4180 quoting: fields with commas, quotes or line breaks are quoted and quotes doubled.
# Spark's writer trims surrounding white space unless told not to; values must survive as they are.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def export_rows(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Catalog rows with ``genres`` resolved and joined by ', ' (an empty list gives '')."""
    resolved = with_resolved(catalog, genre_map)
    return resolved.select(
        *[join_names(F.col("resolved")).alias("genres") if c == "genres" else F.col(c) for c in MEDIA_COLUMNS]
    )


def write_export(rows: DataFrame, root: str) -> str | None:
    """Write the rows as the next version of the export folder at ``root``.

    The newest complete version is the current export, so a new export
    replaces the previous one for every reader.  An empty catalog writes nothing.
    """
    if rows.isEmpty():
        return None
    spark = rows.sparkSession
    latest = tables.latest_version(spark, root)
    version = 0 if latest is None else latest + 1
    return tables.write_version(rows, root, version, fmt="csv", options=CSV_OPTIONS)


def read_export(spark: SparkSession, root: str) -> DataFrame | None:
    """The current export read back with the declared column types; empty text reads as null."""
    return tables.read_version(spark, root, schema=EXPORT_DDL, fmt="csv", options=READ_OPTIONS)
