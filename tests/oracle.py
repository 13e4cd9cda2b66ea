"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["topic_messages", "landed_pages", "lake_movies", "lake_shows", "catalog_media", "genre_map",
          "synopsis_requests", "filter_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(repr(x) if not (isinstance(x, tuple) and x and x[0] == "f") else repr(round(x[1], 6)) for x in row)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference: spark {x} duckdb {y}"
    return True, ""
