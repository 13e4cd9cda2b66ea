"""Genre names as of the fetch time: a plain replay on the test tables and a small case with renamed genres."""

import datetime
import json

import brute
import pytest
from cinelake.operators.genre_history import genre_names_at_fetch
from cinelake.plans import elt


def expected(root):
    """Names by searching all responses for every single genre id."""
    fixed = dict(brute.rows(root, "SELECT genre_id, name FROM '{root}/genre_map.parquet'"))
    stated = []
    for run_id, source, page, _, fetched_at, body in brute.landed(root):
        doc = brute.loads(body) if source == "tmdb_genre" else None
        for pos, g in enumerate(doc["genres"] if isinstance(doc, dict) and isinstance(doc.get("genres"), list) else []):
            if isinstance(g, dict) and brute.is_int(g.get("id")) and isinstance(g.get("name"), str):
                stated.append((fetched_at, -run_id, -page, pos, g["id"], g["name"]))

    def name(genre, at):
        if not brute.is_int(genre):
            return "Unknown"
        return max((s for s in stated if s[4] == genre and s[0] <= at), default=[fixed.get(genre, "Unknown")])[-1]

    out = {}
    for run_id, source, page, at, pos, film in brute.page_records(root):
        if source == "tmdb":
            ids = film.get("genre_ids", [])
            out[run_id, page, pos] = (film.get("id") if brute.is_int(film.get("id")) else None,
                                      [name(g, at) for g in ids] if isinstance(ids, list) else None)
    return out


def _by_record(df):
    return {(r.run_id, r.page, r.position): (r.raw_id, r.genre_names) for r in df.collect()}


def test_names_equal_a_search_of_all_responses(spark, sf001, odd):
    for root in (sf001, odd):
        assert _by_record(elt.genre_names_at_fetch(spark, root)) == expected(root)


@pytest.mark.parametrize("small", [1000, 0])
def test_renamed_genres_keep_their_old_name_on_earlier_films(spark, small):
    def day(n):
        return datetime.datetime(2026, 1, n, tzinfo=datetime.timezone.utc)

    def genres(run, at, *named, page=0):
        return run, "tmdb_genre", page, 200, day(at), json.dumps({"genres": [{"id": i, "name": n} for i, n in named]})

    def films(run, at, *ids):
        return run, "tmdb", 1, 200, day(at), json.dumps({"results": [{"id": n, **g} for n, g in enumerate(ids)]})

    landed = spark.createDataFrame([
        genres(1, 2, (7, "Sci-Fi")), genres(2, 4, (7, "Science Fiction"), (8, "A"), (8, "B")),
        genres(3, 4, (7, "later run")), genres(2, 4, (7, "later page"), page=1), genres(4, 6, (9, "War")), genres(5, 8, (7, "Sci-Fi")),
        films(1, 1, {"genre_ids": [7, 9, 7]}), films(2, 2, {"genre_ids": [7]}), films(3, 5, {"genre_ids": [7, 8, "7", None, 10 ** 12]}),
        films(4, 9, {"genre_ids": [7, 9]}, {}, {"genre_ids": None}, {"genre_ids": 7}, {"genre_ids": []}),
    ], "run_id bigint, source string, page int, status int, fetched_at timestamp, body string")
    fixed = spark.createDataFrame([(7, "SF")], "genre_id int, name string")
    got = {(r.run_id, r.position): r.genre_names for r in genre_names_at_fetch(landed, fixed, small).collect()}
    assert got == {
        (1, 0): ["SF", "Unknown", "SF"], (2, 0): ["Sci-Fi"], (3, 0): ["Science Fiction", "B", "Unknown", "Unknown", "Unknown"],
        (4, 0): ["Sci-Fi", "War"], (4, 1): [], (4, 2): None, (4, 3): None, (4, 4): []}
