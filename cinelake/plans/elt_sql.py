"""Reference SQL (DuckDB) for topic decoding and routing, using DuckDB's JSON functions."""

DECODED = """
WITH d AS (
  SELECT seq, published_at, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_json
  FROM topic_messages
),
e AS (
  SELECT seq, published_at, value, is_json,
         CASE WHEN is_json THEN CASE WHEN json_type(value, '$._source') = 'VARCHAR'
                                     THEN value ->> '$._source' END END AS source,
         CASE WHEN is_json THEN CASE WHEN json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
                                     THEN TRY_CAST(value ->> '$.id' AS BIGINT) END END AS raw_id
  FROM d
)
"""

DECODE_TOPIC_MESSAGES_SQL = DECODED + """
SELECT seq, published_at, is_json, source, raw_id,
       CASE WHEN is_json THEN json_type(value, '$._id') IS NOT NULL END AS has_storage_id,
       CASE WHEN is_json THEN CAST(len(json_keys(value)) AS INTEGER) END AS n_fields
FROM e
"""

ROUTE_MESSAGES_SQL = DECODED + """
SELECT seq, route, CASE WHEN route IN ('movies', 'shows') THEN raw_id END AS raw_id FROM (
  SELECT seq, raw_id,
         CASE WHEN NOT is_json THEN 'rejected'
              WHEN source IS NULL OR source NOT IN ('tmdb', 'tvmaze') THEN 'dropped'
              WHEN raw_id IS NULL THEN 'rejected'
              WHEN source = 'tmdb' THEN 'movies' ELSE 'shows' END AS route
  FROM e
)
"""

PROCESSED_ACKS_SQL = DECODED + """
SELECT seq, 'processed' AS status, raw_id AS id, source FROM e
WHERE is_json AND source IN ('tmdb', 'tvmaze') AND raw_id IS NOT NULL
"""

ALL = {
    "decode_topic_messages": DECODE_TOPIC_MESSAGES_SQL,
    "route_messages": ROUTE_MESSAGES_SQL,
    "processed_acks": PROCESSED_ACKS_SQL,
}
