"""Per-request numbers against a plain-Python evaluation, with hot selections split over slices."""

import math
import random

import pytest

from cinelake.operators import requests as R

TITLES = [
    # id, year, rating, genre values; ties on rating, an undated title and a title without genres
    ("a", 2000, 8.0, ["Drama", "Crime"]),
    ("b", 2000, 8.0, ["Drama"]),
    ("c", 2000, 7.5, ["Comedy"]),
    ("d", 2000, 6.0, ["Drama", "Comedy"]),
    ("e", 2000, 5.5, ["Drama"]),
    ("f", 2000, 5.0, ["Crime"]),
    ("g", 2000, 4.0, ["Drama"]),
    ("h", 2001, 9.0, ["Unknown"]),
    ("i", 2001, 3.0, ["Drama", "Crime"]),
    ("j", None, 9.5, ["Drama"]),
    ("k", 1999, 0.0, []),
]

REQUESTS = [
    # request_id, min_rating, genres, year_lo, year_hi; many requests share the open selection
    *[(i, None, None, None, None) for i in range(1, 9)],
    *[(i, 5.5, [], 2000, 2000) for i in range(9, 14)],
    (14, 7.9, ["Drama", None], None, None),
    (15, None, ["Crime", "Drama", "Crime"], 2000, 2001),
    (16, 6.5, ["Comedy"], 1990, 2030),
    (17, 9.9, None, None, None),
    (18, None, ["Western"], None, None),
    (19, None, None, 2005, 2003),
    (20, 4.0, ["Drama"], 2001, None),
    (21, 4.5, ["Crime", "Comedy", "Drama"], 1995, 2000),
    (22, None, ["Western", "Unknown", "Drama", "Crime", "Comedy", "News"], None, 2001),
]


def _selected(req):
    _, m, genres, lo, hi = req
    chosen = {g for g in (genres or []) if g is not None}
    out = []
    for t in TITLES:
        tid, year, rating, values = t
        if year is None or (m is not None and rating < m):
            continue
        if (lo is not None and year < lo) or (hi is not None and year > hi):
            continue
        if chosen and not chosen & set(values):
            continue
        out.append(t)
    return out


def _expected_kpis():
    out = {}
    for req in REQUESTS:
        sel = _selected(req)
        n = len(sel)
        years = [t[1] for t in sel]
        out[req[0]] = (n, sum(t[2] for t in sel) / n if n else 0.0, min(years, default=None), max(years, default=None))
    return out


def _expected_top_titles():
    out = set()
    for req in REQUESTS:
        ranked = sorted(_selected(req), key=lambda t: (-t[2], t[0]))[:5]
        out |= {(req[0], i + 1, t[0], t[2]) for i, t in enumerate(ranked)}
    return out


def _expected_top_genres():
    out = {}
    for req in REQUESTS:
        per = {}
        for t in _selected(req):
            for g in t[3]:
                per.setdefault(g, []).append(t[2])
        rows = sorted(((g, len(v), round(sum(v) / len(v), 6)) for g, v in per.items()), key=lambda r: (-r[2], r[0]))
        out[req[0]] = [(i + 1, *r) for i, r in enumerate(rows[:5])]
    return out


@pytest.fixture(scope="module")
def inputs(spark):
    prepared = spark.createDataFrame(TITLES, "id string, year int, rating double, genre_values array<string>")
    requests = spark.createDataFrame(
        REQUESTS, "request_id bigint, min_rating double, genres array<string>, year_lo int, year_hi int"
    )
    return prepared, requests


@pytest.mark.parametrize("slice_size", [1, 2, len(REQUESTS), R.PROBES_PER_SLICE])
def test_kpis(inputs, monkeypatch, slice_size):
    monkeypatch.setattr(R, "PROBES_PER_SLICE", slice_size)
    got = {r.request_id: r for r in R.kpis_per_request(*inputs).collect()}
    want = _expected_kpis()
    assert set(got) == set(want)
    for rid, (n, avg, y0, y1) in want.items():
        r = got[rid]
        assert (r.n_titles, r.year_min, r.year_max) == (n, y0, y1), rid
        assert math.isclose(r.avg_rating, avg), rid


def test_top_titles(inputs):
    got = {tuple(r) for r in R.top_titles_per_request(*inputs).collect()}
    assert got == _expected_top_titles()


@pytest.mark.parametrize("slice_size", [1, 2, len(REQUESTS), R.PROBES_PER_SLICE])
def test_top_genres(inputs, monkeypatch, slice_size):
    monkeypatch.setattr(R, "PROBES_PER_SLICE", slice_size)
    got = {}
    for r in R.top_genres_per_request(*inputs).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.genre, r.n, r.avg_rating))
    want = {rid: rows for rid, rows in _expected_top_genres().items() if rows}
    assert {rid: sorted(rows) for rid, rows in got.items()} == want


def _cells(monkeypatch, prepared, requests):
    """Rows that the sweep gets from titles, whatever the requests."""
    sizes = []
    sweep = R._sweep
    monkeypatch.setattr(R, "_sweep", lambda cells, *rest: sizes.append(cells.count()) or sweep(cells, *rest))
    R.kpis_per_request(prepared, requests)
    return sizes[0]


def test_work_does_not_grow_with_different_choices(spark, monkeypatch):
    """Each title has a rating of its own, and requests choose different pairs or triples of ten genres."""
    rng = random.Random(5)
    genres = [f"g{i}" for i in range(10)]
    titles = [(str(i), 1950 + i % 70, i / 100, rng.sample(genres, 2)) for i in range(400)]
    prepared = spark.createDataFrame(titles, "id string, year int, rating double, genre_values array<string>")
    requests = spark.createDataFrame(
        [(i, None, rng.sample(genres, rng.choice([2, 3])), None, None) for i in range(150)],
        "request_id bigint, min_rating double, genres array<string>, year_lo int, year_hi int")
    assert _cells(monkeypatch, prepared, requests) <= 400 * 4 * 2
