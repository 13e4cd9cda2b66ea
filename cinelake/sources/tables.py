"""Named Parquet tables and versioned table folders.

A versioned table is a folder of complete snapshots ``v=<version>.<attempt>``.
Each write goes to a new attempt folder and nothing is ever deleted, so a
reader always sees a complete snapshot and a lost writer leaves only an
incomplete folder that readers ignore (no ``_SUCCESS`` marker).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources import storage


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _complete(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number to its complete snapshot folder (first attempt by name)."""
    found: dict[int, str] = {}
    root = root.rstrip("/")
    for name in sorted(storage.list_names(spark, root)):
        if not name.startswith("v="):
            continue
        number = int(name[2:].split(".")[0])
        if number not in found and storage.exists(spark, f"{root}/{name}/_SUCCESS"):
            found[number] = f"{root}/{name}"
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the table at ``root`` whose write completed, ascending."""
    return sorted(_complete(spark, root))


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_folder(spark: SparkSession, root: str, version: int) -> str | None:
    return _complete(spark, root).get(version)


def write_version(
    df: DataFrame, root: str, version: int, partition_by: list[str] | None = None, fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``.

    If that version is already complete (a replayed batch) nothing is written
    and the existing folder is returned, which makes commits idempotent.
    """
    spark = df.sparkSession
    done = version_folder(spark, root, version)
    if done is not None:
        return done
    path = f"{root.rstrip('/')}/v={version:012d}.{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_version(spark: SparkSession, root: str, version: int | None = None, schema: str | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame | None:
    """A complete version (the latest when ``version`` is None) of the table at ``root``, or None."""
    complete = _complete(spark, root)
    if not complete:
        return None
    chosen = max(complete) if version is None else version
    if chosen not in complete:
        return None
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if schema:
        reader = reader.schema(schema)
    return reader.load(complete[chosen])


def read_versions(spark: SparkSession, root: str, schema: str, upto: int | None = None,
                  fmt: str = "parquet", after: int | None = None) -> DataFrame:
    """Union of every complete version (after ``after``, up to ``upto`` inclusive) of an append-only table."""
    complete = _complete(spark, root)
    paths = [p for v, p in sorted(complete.items()) if (upto is None or v <= upto) and (after is None or v > after)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(paths)
