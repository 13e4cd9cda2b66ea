"""Histogram edges, the year histogram, KDE and empty inputs on small built tables."""

import math

from cinelake.operators import dashboard as D


def ratings(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "rating double")


def test_histogram_edges(spark):
    got = {r.bin: r.n for r in D.histogram(ratings(spark, [0, 5, 10]), "rating", 20).collect()}
    assert [b for b, n in got.items() if n] == [1, 11, 20] and len(got) == 20


def test_constant_column_histogram(spark):
    rows = D.histogram(ratings(spark, [3, 3]), "rating", 15).collect()
    assert rows[0].bin_lo == 2.5 and rows[-1].bin_hi == 3.5 and sum(r.n for r in rows) == 2


def test_empty_histogram(spark):
    assert D.histogram(ratings(spark, []), "rating", 15).count() == 0


def test_year_histogram(spark):
    df = spark.createDataFrame([(y,) for y in (2000, 2001, 2002, 2002)], "year int")
    assert [tuple(r) for r in D.year_histogram(df).collect()] == [(2000, 1), (2001, 3)]
    single = spark.createDataFrame([(1999,), (1999,)], "year int")
    assert [tuple(r) for r in D.year_histogram(single).collect()] == [(1999, 2)]


def test_kpis_empty(spark):
    df = spark.createDataFrame([], "rating double, year int")
    assert tuple(D.kpis(df).first()) == (0, 0.0, None, None)


def test_kde_matches_direct_sum(spark):
    xs = [1.0, 2.0, 2.0, 7.5]
    got = D.rating_kde(ratings(spark, xs)).collect()
    n = len(xs)
    mean = sum(xs) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    h = s * n ** -0.2
    w = (max(xs) - min(xs)) / 15
    g = got[57].x
    y = w / h * sum(math.exp(-0.5 * ((g - x) / h) ** 2) / math.sqrt(2 * math.pi) for x in xs)
    assert len(got) == 200 and got[0].x == 1.0 and got[-1].x == 7.5
    assert math.isclose(got[57].y, y, rel_tol=1e-12)
    assert D.rating_kde(ratings(spark, [4, 4])).count() == 0


def selection(spark, rows):
    return spark.createDataFrame(rows, "id string, title string, type string, year int, rating double, genre_values array<string>")


def test_panels_of_a_small_selection(spark):
    titles = selection(spark, [
        ("a", "One", "movie", 2001, 8.0, ["Drama", "Crime"]),
        ("b", None, "tvshow", 2003, 6.0, ["Drama"]),
        ("c", "Three", "movie", 2001, 7.0, []),
    ])
    rows = {}
    for r in D.panels(titles).collect():
        rows.setdefault(r.panel, {})[r.pos] = (r.label, r.x, r.value)
    assert rows["catalog_kpis"] == {
        1: ("n_titles", None, 3.0), 2: ("avg_rating", None, 7.0), 3: ("year_min", None, 2001.0), 4: ("year_max", None, 2003.0)}
    assert rows["titles_per_year"] == {2001: (None, None, 2.0), 2003: (None, None, 1.0)}
    assert rows["rating_per_year"] == {2001: (None, None, 7.5), 2003: (None, None, 6.0)}
    assert rows["top_titles"] == {1: ("One", None, 8.0), 2: ("Three", None, 7.0), 3: (None, None, 6.0)}
    assert rows["top_genres_by_count"] == {1: ("Drama", None, 2.0), 2: ("Crime", None, 1.0)}
    assert rows["top_genres_by_rating"] == {1: ("Crime", None, 8.0), 2: ("Drama", None, 7.0)}
    assert rows["type_counts"] == {1: ("movie", None, 2.0), 2: ("tvshow", None, 1.0)}
    assert {b: v for b, (_, _, v) in rows["rating_histogram"].items() if v} == {1: 1.0, 8: 1.0, 15: 1.0}
    assert rows["rating_histogram"][1][1] == 6.0 and len(rows["rating_kde"]) == 200


def test_panels_of_an_empty_selection(spark):
    rows = [(r.panel, r.pos, r.value) for r in D.panels(selection(spark, [])).collect()]
    assert sorted(rows) == [("catalog_kpis", 1, 0.0), ("catalog_kpis", 2, 0.0), ("catalog_kpis", 3, None), ("catalog_kpis", 4, None)]
