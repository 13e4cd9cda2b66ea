"""Declared schemas of the tables the library writes and reads back."""

MEDIA_COLUMNS = ["id", "title", "type", "release_date", "genres", "rating", "summary", "runtime", "source"]

MEDIA_DDL = (
    "id string, title string, type string, release_date string, genres array<string>, "
    "rating double, summary string, runtime int, source string"
)

# The flat export: genres joined to text.
EXPORT_DDL = (
    "id string, title string, type string, release_date string, genres string, "
    "rating double, summary string, runtime int, source string"
)

RAW_DDL = "source string, id bigint, doc string, last_seq bigint, field_seq map<string,bigint>"

TOPIC_DDL = "seq bigint, partition_id int, published_at timestamp, value string"
LANDED_DDL = "run_id bigint, source string, page int, status int, fetched_at timestamp, body string"
REQUESTS_DDL = "request_id bigint, received_at timestamp, synopsis string"
