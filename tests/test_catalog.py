"""Genre resolution with and without a broadcast dimension."""

from cinelake.operators import catalog as C
from cinelake.sources.tables import read_table


def test_results_do_not_depend_on_the_size_of_the_dimension(spark, sf001, monkeypatch):
    media, genres = read_table(spark, sf001, "catalog_media"), read_table(spark, sf001, "genre_map")
    jobs = (C.resolve_genres, C.title_genres, C.genre_options)
    want = [sorted(map(str, job(media, genres).collect())) for job in jobs]
    monkeypatch.setattr(C, "BROADCAST_DIMENSION_LIMIT", 0)
    assert [sorted(map(str, job(media, genres).collect())) for job in jobs] == want


def test_only_plain_digits_are_film_genre_ids(spark):
    media = spark.createDataFrame([("tmdb_1", ["28", "28\n", "x"], "tmdb")], "id string, genres array<string>, source string")
    genres = spark.createDataFrame([(28, "Action")], "genre_id int, name string")
    assert C.resolve_genres(media, genres).first().genres == ["Action"]
