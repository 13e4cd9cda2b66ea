"""Reference SQL (DuckDB dialect) for the analytics jobs, over tables registered as views by name.

Each constant states what the matching job in ``analytics`` returns, computed
straight from ``catalog_media`` and ``genre_map`` with DuckDB's own list and
date functions; tests compare the two engines.
"""

from cinelake.functions.text import UNICODE_SPACE

# The white-space set of ``functions.text.UNICODE_SPACE`` as a DuckDB expression.
SPACE_CHARS = " || ".join(f"chr({ord(c)})" for c in UNICODE_SPACE)

PREPARED = f"""
WITH names AS (SELECT map(list(genre_id), list(name)) AS m FROM genre_map),
resolved AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(c.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(year(try_strptime(c.release_date, '%Y-%m-%d')) AS INTEGER) END AS year,
    CASE WHEN c.genres IS NULL OR len(c.genres) = 0 THEN ['Unknown']
         WHEN c.source = 'tmdb' THEN list_transform(
              list_filter(c.genres, lambda g: coalesce(regexp_full_match(g, '[0-9]+'), false)),
              lambda g: coalesce(map_extract_value(n.m, TRY_CAST(g AS INTEGER)), g))
         ELSE c.genres END AS resolved
  FROM catalog_media c CROSS JOIN names n
),
prepared AS (
  SELECT *, list_filter(list_transform(resolved, lambda g: trim(g, {SPACE_CHARS})),
                        lambda g: g IS NOT NULL AND g <> '') AS genre_values
  FROM resolved
),
dated AS (SELECT * FROM prepared WHERE year IS NOT NULL),
items AS (SELECT id, year, rating, unnest(genre_values) AS genre FROM prepared)
"""

FILTER_BOUNDS_SQL = PREPARED + """
SELECT CAST(min(rating) AS DOUBLE) AS rating_lo, 10.0::DOUBLE AS rating_hi,
       min(year) AS year_lo, max(year) AS year_hi
FROM prepared
"""

GENRE_OPTIONS_SQL = PREPARED + f"""
SELECT DISTINCT trim(g, {SPACE_CHARS}) AS genre
FROM (SELECT unnest(resolved) AS g FROM prepared)
WHERE g IS NOT NULL
ORDER BY genre
"""

RESOLVE_GENRES_SQL = PREPARED + "SELECT id, resolved AS genres FROM prepared"

TITLE_GENRES_SQL = PREPARED + f"""
SELECT id, pos, genre, rating, type, year FROM (
  SELECT id, rating, type, year,
         unnest(generate_series(1, len(resolved))) AS pos,
         trim(unnest(resolved), {SPACE_CHARS}) AS genre
  FROM prepared
) WHERE genre IS NOT NULL AND genre <> ''
"""

FILTER_CATALOG_SQL = PREPARED + """
SELECT id, title, type, year, rating, genre_values AS genres
FROM dated
WHERE rating >= 6.5 AND year BETWEEN 2000 AND 2020
  AND len(list_filter(genre_values, lambda g: g IN ('Drama', 'Thriller'))) > 0
"""

CATALOG_KPIS_SQL = PREPARED + """
SELECT count(*) AS n_titles, coalesce(avg(rating), 0.0) AS avg_rating,
       min(year) AS year_min, max(year) AS year_max
FROM dated
"""

TITLES_PER_YEAR_SQL = PREPARED + "SELECT year, count(*) AS n_titles FROM dated GROUP BY year ORDER BY year"

RATING_PER_YEAR_SQL = PREPARED + "SELECT year, avg(rating) AS avg_rating FROM dated GROUP BY year ORDER BY year"

TYPE_COUNTS_SQL = PREPARED + "SELECT type, count(*) AS n_titles FROM dated GROUP BY type ORDER BY type"

TOP_TITLES_SQL = PREPARED + """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, id) AS INTEGER) AS rank, id, title, rating
FROM dated ORDER BY rating DESC, id LIMIT 5
"""

TOP_GENRES_BY_COUNT_SQL = PREPARED + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS rank, genre, n FROM (
  SELECT genre, count(*) AS n FROM items WHERE year IS NOT NULL GROUP BY genre
) ORDER BY n DESC, genre LIMIT 5
"""

_TOP_BY_RATING = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, genre) AS INTEGER) AS rank, genre, n, avg_rating FROM (
  SELECT genre, count(*) AS n, round(avg(rating), 6) AS avg_rating FROM items WHERE {where} GROUP BY genre
) ORDER BY avg_rating DESC, genre LIMIT 5
"""

TOP_GENRES_BY_RATING_SQL = PREPARED + _TOP_BY_RATING.format(where="year IS NOT NULL")

FLAGSHIP_GENRE_SLICE_SQL = PREPARED + _TOP_BY_RATING.format(
    where="year BETWEEN 1995 AND 2001 AND rating >= 5.0")

GENRE_COUNTS_SQL = PREPARED + "SELECT genre, count(*) AS n FROM items GROUP BY genre ORDER BY n DESC, genre"

GENRE_AVG_RATING_SQL = PREPARED + """
SELECT genre, count(*) AS n, avg(rating) AS avg_rating FROM items GROUP BY genre ORDER BY avg_rating DESC, genre
"""

_HISTOGRAM = """
, vals AS (SELECT rating AS x FROM {frame}),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM vals),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
edges AS (
  SELECT i AS bin, lo + (i - 1) * ((hi - lo) / {bins}) AS bin_lo,
         CASE WHEN i = {bins} THEN hi ELSE lo + i * ((hi - lo) / {bins}) END AS bin_hi
  FROM b, range(1, {bins} + 1) r(i)
)
SELECT CAST(e.bin AS INTEGER) AS bin, e.bin_lo, e.bin_hi,
       (SELECT count(*) FROM vals v WHERE v.x >= e.bin_lo AND (v.x < e.bin_hi OR (e.bin = {bins} AND v.x <= e.bin_hi))) AS n
FROM edges e ORDER BY bin
"""

RATING_HISTOGRAM_SQL = PREPARED + _HISTOGRAM.format(frame="dated", bins=15)

NOTEBOOK_RATING_HISTOGRAM_SQL = PREPARED + _HISTOGRAM.format(frame="prepared", bins=20)

YEAR_HISTOGRAM_SQL = PREPARED + """
, span AS (SELECT min(year) AS a, max(year) AS b FROM dated),
bins AS (SELECT y FROM span, range(a, greatest(a, b - 1) + 1) r(y) WHERE a IS NOT NULL)
SELECT CAST(y AS INTEGER) AS year,
       (SELECT count(*) FROM dated d, span s WHERE least(d.year, greatest(s.a, s.b - 1)) = bins.y) AS n
FROM bins ORDER BY year
"""

RATING_KDE_SQL = PREPARED + """
, s AS (SELECT count(*) AS n, stddev_samp(rating) AS sd, min(rating) AS lo, max(rating) AS hi FROM dated),
p AS (SELECT lo, hi, sd * pow(n, -0.2) AS h, (hi - lo) / 15 AS w, (hi - lo) / 199 AS step FROM s
      WHERE n >= 2 AND hi > lo),
g AS (SELECT k, CASE WHEN k = 200 THEN hi ELSE lo + (k - 1) * step END AS x, h, w FROM p, range(1, 201) r(k))
SELECT CAST(g.k AS INTEGER) AS point, g.x,
       g.w / g.h * sum(exp(-0.5 * pow((g.x - d.rating) / g.h, 2))) / sqrt(2 * pi()) AS y
FROM g, dated d GROUP BY g.k, g.x, g.h, g.w ORDER BY point
"""

ALL = {
    "filter_bounds": FILTER_BOUNDS_SQL,
    "genre_options": GENRE_OPTIONS_SQL,
    "resolve_genres": RESOLVE_GENRES_SQL,
    "title_genres": TITLE_GENRES_SQL,
    "filter_catalog": FILTER_CATALOG_SQL,
    "catalog_kpis": CATALOG_KPIS_SQL,
    "titles_per_year": TITLES_PER_YEAR_SQL,
    "rating_per_year": RATING_PER_YEAR_SQL,
    "type_counts": TYPE_COUNTS_SQL,
    "top_titles": TOP_TITLES_SQL,
    "top_genres_by_count": TOP_GENRES_BY_COUNT_SQL,
    "top_genres_by_rating": TOP_GENRES_BY_RATING_SQL,
    "flagship_genre_slice": FLAGSHIP_GENRE_SLICE_SQL,
    "genre_counts": GENRE_COUNTS_SQL,
    "genre_avg_rating": GENRE_AVG_RATING_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "notebook_rating_histogram": NOTEBOOK_RATING_HISTOGRAM_SQL,
    "year_histogram": YEAR_HISTOGRAM_SQL,
    "rating_kde": RATING_KDE_SQL,
}
