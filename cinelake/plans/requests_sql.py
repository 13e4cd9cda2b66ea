"""Reference SQL (DuckDB) for the per-request jobs: a direct join of every request with every dated title.

That join is quadratic, which is why the Spark jobs do not use it, but on
test-sized tables it states plainly what each request selects.
"""

from cinelake.plans.analytics_sql import PREPARED

SELECTED = PREPARED + """
, bounds AS (SELECT min(rating) AS rlo, min(year) AS ylo, max(year) AS yhi FROM prepared),
sel AS (
  SELECT r.request_id, d.id, d.rating, d.year, d.genre_values
  FROM filter_requests r CROSS JOIN bounds b
  JOIN dated d ON d.rating >= coalesce(r.min_rating, b.rlo)
              AND d.year BETWEEN coalesce(r.year_lo, b.ylo) AND coalesce(r.year_hi, b.yhi)
              AND (r.genres IS NULL OR len(r.genres) = 0 OR len(list_intersect(r.genres, d.genre_values)) > 0)
)
"""

KPIS_PER_REQUEST_SQL = SELECTED + """
SELECT r.request_id, count(s.id) AS n_titles, coalesce(avg(s.rating), 0.0) AS avg_rating,
       min(s.year) AS year_min, max(s.year) AS year_max
FROM filter_requests r LEFT JOIN sel s ON s.request_id = r.request_id
GROUP BY r.request_id
"""

TOP_TITLES_PER_REQUEST_SQL = SELECTED + """
SELECT request_id, rank, id, rating FROM (
  SELECT request_id, id, rating,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY rating DESC, id) AS INTEGER) AS rank
  FROM sel
) WHERE rank <= 5
"""

TOP_GENRES_PER_REQUEST_SQL = SELECTED + """
SELECT request_id, rank, genre, n, avg_rating FROM (
  SELECT request_id, genre, n, avg_rating,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY avg_rating DESC, genre) AS INTEGER) AS rank
  FROM (SELECT request_id, genre, count(*) AS n, round(avg(rating), 6) AS avg_rating
        FROM (SELECT request_id, rating, unnest(genre_values) AS genre FROM sel)
        GROUP BY request_id, genre)
) WHERE rank <= 5
"""

ALL = {
    "kpis_per_request": KPIS_PER_REQUEST_SQL,
    "top_titles_per_request": TOP_TITLES_PER_REQUEST_SQL,
    "top_genres_per_request": TOP_GENRES_PER_REQUEST_SQL,
}
