"""Plain-Python statements of the JSON-side rules, used as brute-force references in tests.

They read the test tables with DuckDB and apply the rules row by row with the
standard json module, the way the rules are written down, without Spark.
"""

from __future__ import annotations

import datetime
import json
import re

import duckdb

INT64 = 2 ** 63
# Python's str.strip() white space, the same set the library trims.
TAG = re.compile(r"<[^>]+>", re.S)
# Text Spark casts to an integer or a double (surrounding white space allowed).
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
DEC_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _no_constants(name):
    raise ValueError(name)


def loads(text):
    """JSON text to a value (the last one of a repeated key), or None when it does not parse (bad, truncated, NaN)."""
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None


def is_int(x) -> bool:
    return type(x) is int and -INT64 <= x < INT64


def is_number(x) -> bool:
    return type(x) in (int, float)


def rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("{root}", root)).fetchall()


# ------------------------------------------------------------------ pages

def landed(root):
    out = rows(root, "SELECT DISTINCT run_id, source, page, status, fetched_at, body FROM '{root}/landed_pages.parquet'")
    return [r for r in out if r[3] == 200 and r[5] is not None]


def page_records(root):
    """(run_id, source, page, fetched_at, position, element) of both feeds."""
    out = []
    for run_id, source, page, _, fetched_at, body in landed(root):
        doc = loads(body)
        if source == "tmdb" and isinstance(doc, dict) and isinstance(doc.get("results"), list):
            items = doc["results"]
            keep = [isinstance(e, dict) for e in items]
        elif source == "tvmaze" and isinstance(doc, list):
            items = doc
            keep = [isinstance(e, dict) and all(k in e for k in ("id", "name", "premiered")) for e in items]
        else:
            continue
        for pos, (e, ok) in enumerate(zip(items, keep)):
            if ok:
                out.append((run_id, source, page, fetched_at, pos, e))
    return out


def kept_pages(root):
    counts = {}
    for run_id, source, page, *_ in page_records(root):
        counts[(run_id, source, page)] = counts.get((run_id, source, page), 0) + 1
    runs = {(r, s) for r, s, _ in counts}
    kept = {}
    for run_id, source in runs:
        page = 1 if source == "tmdb" else 0
        while (run_id, source, page) in counts:
            kept[(run_id, source, page)] = counts[(run_id, source, page)]
            page += 1
    return kept


def published(root):
    kept = kept_pages(root)
    out = []
    for run_id, source, page, fetched_at, pos, e in page_records(root):
        if (run_id, source, page) in kept:
            value = dict(e)
            value["_source"] = source
            value["_extracted_at"] = fetched_at.astimezone(datetime.timezone.utc)
            out.append((run_id, source, page, pos, e.get("id") if is_int(e.get("id")) else None, value))
    return out


# ------------------------------------------------------------------ normalization

def clean(text):
    def once(t):
        if t is None or t == "":
            return None
        return TAG.sub("", t).strip()

    out = once(once(text))
    return None if out == "" else out


def as_text(x):
    if x is None or isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return json.dumps(x, separators=(",", ":"))
    return str(x)


def text_list(doc, key):
    if key not in doc:
        return []
    x = doc[key]
    if x is None:
        return None
    if isinstance(x, list):
        return [as_text(i) for i in x]
    if isinstance(x, str):
        inner = loads(x)
        return [as_text(i) for i in inner] if isinstance(inner, list) else [x]
    return [as_text(x)]


def decimal_or_none(x):
    if is_number(x):
        return float(x)
    if isinstance(x, str) and DEC_TEXT.match(x):
        return float(x)
    return None


def runtime_ok(doc):
    x = doc.get("runtime")
    return "runtime" not in doc or x is None or is_number(x) or (isinstance(x, str) and bool(INT_TEXT.match(x)))


def runtime(doc):
    x = doc.get("runtime")
    if x is None:
        return 0
    return int(x) if is_number(x) else int(x.strip())


def reject_reason(source, doc):
    if source == "tmdb" and "vote_average" in doc and doc["vote_average"] is not None \
            and decimal_or_none(doc["vote_average"]) is None:
        return "rating"
    if not runtime_ok(doc):
        return "runtime"
    return None


def lake_docs(root):
    """(source, raw id, doc text) of both stored raw tables."""
    for source, table in (("tmdb", "lake_movies"), ("tvmaze", "lake_shows")):
        for raw_id, text in rows(root, f"SELECT id, doc FROM '{{root}}/{table}.parquet'"):
            yield source, raw_id, text


def normalized(root, docs=None):
    """(catalog rows by id, rejected {(source, id): reason}) of the stored (or given) raw documents."""
    out, rejected = {}, {}
    for source, raw_id, text in (lake_docs(root) if docs is None else docs):
        doc = loads(text)
        doc = doc if isinstance(doc, dict) else {}
        reason = reject_reason(source, doc)
        if reason:
            rejected[(source, raw_id)] = reason
            continue
        if source == "tmdb":
            title, date, genres = "title", "release_date", "genre_ids"
            rating = decimal_or_none(doc.get("vote_average")) or 0.0
            summary = doc.get("overview")
        else:
            title, date, genres = "name", "premiered", "genres"
            r = doc.get("rating")
            rating = (decimal_or_none(r.get("average")) if isinstance(r, dict) else None) or 0.0
            summary = doc.get("summary")
        row_id = f"{source}_{raw_id}"
        out[row_id] = (
            row_id,
            as_text(doc[title]) if title in doc else "",
            "movie" if source == "tmdb" else "tvshow",
            as_text(doc[date]) if date in doc else "",
            text_list(doc, genres),
            float(rating),
            clean(as_text(summary)),
            runtime(doc),
            source,
        )
    return out, rejected


# ------------------------------------------------------------------ genres

def genre_dimension(root):
    fixed = dict(rows(root, "SELECT genre_id, name FROM '{root}/genre_map.parquet'"))
    best = {}
    responses = rows(root, "SELECT run_id, fetched_at, body FROM '{root}/landed_pages.parquet' "
                           "WHERE source = 'tmdb_genre' AND status = 200 AND body IS NOT NULL")
    for run_id, fetched_at, body in responses:
        doc = loads(body)
        if not isinstance(doc, dict) or not isinstance(doc.get("genres"), list):
            continue
        for g in doc["genres"]:
            if isinstance(g, dict) and is_int(g.get("id")) and isinstance(g.get("name"), str):
                rank = (fetched_at, -run_id)
                if g["id"] not in best or rank > best[g["id"]][0]:
                    best[g["id"]] = (rank, g["name"])
    out = {gid: (name, False) for gid, name in fixed.items()}
    out.update({gid: (name, True) for gid, (_, name) in best.items()})
    return out


def enriched(root):
    names = dict(rows(root, "SELECT genre_id, name FROM '{root}/genre_map.parquet'"))
    out = {}
    for raw_id, text in rows(root, "SELECT id, doc FROM '{root}/lake_movies.parquet'"):
        doc = loads(text)
        doc = doc if isinstance(doc, dict) else {}
        if "genre_ids" not in doc:
            out[raw_id] = []
        elif isinstance(doc["genre_ids"], list):
            out[raw_id] = [names.get(g, "Unknown") if is_int(g) else "Unknown" for g in doc["genre_ids"]]
        else:
            out[raw_id] = None
    return out


# ------------------------------------------------------------------ merge and catalog

def merge(root, extra_messages=()):
    """Stored documents patched by every accepted topic message (then ``extra_messages``), in order."""
    stored = {(src, i): loads(t) for src, i, t in lake_docs(root)}
    topic = [v for _, v in rows(root, "SELECT seq, value FROM '{root}/topic_messages.parquet' ORDER BY seq")]
    for value in topic + list(extra_messages):
        obj = loads(value)
        if not isinstance(obj, dict) or obj.get("_source") not in ("tmdb", "tvmaze") or not is_int(obj.get("id")):
            continue
        obj.pop("_id", None)
        stored.setdefault((obj["_source"], obj["id"]), {}).update(obj)
    return stored


def catalog(root):
    out = {}
    cols = "id, title, type, release_date, genres, rating, summary, runtime, source"
    for r in rows(root, f"SELECT {cols} FROM '{{root}}/catalog_media.parquet'"):
        out[r[0]] = tuple(r)
    return out


def upsert(target, updates):
    merged = dict(target)
    merged.update(updates)
    return merged
