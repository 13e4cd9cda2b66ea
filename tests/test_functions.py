"""Column functions on small hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from cinelake.functions import genres as G
from cinelake.functions import json as J
from cinelake.functions.dates import release_year
from cinelake.functions.text import UNICODE_SPACE, clean_html, strip_space, tokens


def col_values(spark, values, expr, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_html(spark):
    got = col_values(spark, ["<p>A <b>b</b></p>\n", "<p> </p>", "", None, "a &amp; b", "1 < 2", "1 < 2 > 0",
                             "<a<b>>x", "　 text  "], clean_html)
    assert got == ["A b", None, None, None, "a &amp; b", "1 < 2", "1  0", ">x", "text"]


def test_strip_space_matches_python(spark):
    text = UNICODE_SPACE + "Drama" + UNICODE_SPACE
    assert col_values(spark, [text], strip_space) == [text.strip()]


def test_release_year(spark):
    got = col_values(spark, ["2020-05-01", "", "2020-13-45", "2019-02-30", "2020", "2020-5-1", None], release_year)
    assert got == [2020, None, None, None, None, None, None]


def test_tokens(spark):
    got = col_values(spark, ["Héllo, WÖRLD! 東京 42x", None], tokens)
    assert got == [["héllo", "wörld", "東京", "42x"], []]


def test_json_kinds(spark):
    df = spark.createDataFrame([('{"a": 7, "b": 7.5, "c": "7", "d": null, "e": true}',)], "doc string")
    v = J.parse(F.col("doc"))
    row = df.select(
        J.is_integer(J.member(v, "a")), J.is_integer(J.member(v, "b")), J.is_number(J.member(v, "b")),
        J.is_string(J.member(v, "c")), J.is_json_null(J.member(v, "d")), J.member(v, "zz").isNull(),
        J.is_number(J.member(v, "e")),
    ).first()
    assert tuple(row) == (True, False, True, True, True, True, False)


def test_text_list(spark):
    df = spark.createDataFrame([(s,) for s in ['{"g": [28, 12]}', '{"g": "[3, 34]"}', '{"g": "Drama"}',
                                                '{"g": null}', '{"g": []}']], "doc string")
    got = [r[0] for r in df.select(J.text_list(J.member(J.parse(F.col("doc")), "g"))).collect()]
    assert got == [["28", "12"], ["3", "34"], ["Drama"], None, []]


def test_resolve_genres(spark):
    rows = [(["28", "12"], "tmdb"), (["28", "99999"], "tmdb"), ([], "tmdb"), (["Drama"], "tmdb"),
            (None, "tvmaze"), (["Drama", " anime"], "tvmaze"), (["0028"], "tmdb")]
    df = spark.createDataFrame(rows, "genres array<string>, source string")
    names = F.create_map(F.lit(28), F.lit("Action"), F.lit(12), F.lit("Adventure"))
    got = [r[0] for r in df.select(G.resolve(F.col("genres"), F.col("source"), names)).collect()]
    assert got == [["Action", "Adventure"], ["Action", "99999"], ["Unknown"], [], ["Unknown"],
                   ["Drama", " anime"], ["Action"]]


def test_first_label(spark):
    got = col_values(spark, ["Drama, Crime", "", None, " , Horror", "Science Fiction"], G.first_label)
    assert got == ["Drama", "Unknown", "Unknown", "Horror", "Science Fiction"]
