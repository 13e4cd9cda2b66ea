"""The CSV export keeps awkward text exactly (values made up for the test)."""

from cinelake.schemas import MEDIA_DDL
from cinelake.sources import csv as C

ROWS = [
    ("tmdb_1", 'a "quoted", title', "movie", "", ["28"], 1.5, "line one\nline two", 90, "tmdb"),
    ("tvmaze_2", "  padded  ", "tvshow", None, [" Drama", "Crime "], 0.0, "tab\tand\r\ncrlf", 0, "tvmaze"),
    ("tvmaze_3", "ünïcødé 東京 🎬", "tvshow", "2020-01-01", [], 10.0, None, 45, "tvmaze"),
    ("tmdb_4", None, "movie", "2019-02-30", None, 7.25, "", 1, "tmdb"),
]


def test_export_round_trip(spark, tmp_path):
    catalog = spark.createDataFrame(ROWS, MEDIA_DDL)
    genre_map = spark.createDataFrame([(28, "Action")], "genre_id int, name string")
    rows = C.export_rows(catalog, genre_map)
    folder = str(tmp_path / "export")
    assert C.write_export(rows, folder) is not None
    back = {r.id: tuple(r) for r in C.read_export(spark, folder).collect()}
    want = {r.id: tuple(None if v == "" else v for v in r) for r in rows.collect()}
    assert back == want
    assert back["tvmaze_2"][4] == " Drama, Crime "
    assert back["tvmaze_3"][4] == "Unknown"


def test_empty_catalog_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], MEDIA_DDL)
    genre_map = spark.createDataFrame([(28, "Action")], "genre_id int, name string")
    folder = str(tmp_path / "export")
    assert C.write_export(C.export_rows(empty, genre_map), folder) is None
    assert C.read_export(spark, folder) is None
