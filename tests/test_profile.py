"""Field profile and flat genre text on small built rows."""

import pytest
from pyspark.sql import functions as F

from cinelake.functions.genres import parse_names
from cinelake.operators.profile import KINDS, field_profile


def test_field_profile(spark):
    docs = [
        '{"id": 1, "rating": {"average": 7.5}, "a/b~c": [{"inner": 1}]}',
        '{"id": "1", "rating": null, "id": 99999999999999999999999999999999999999999, "e": 1e2}',
        '{"id": true, "rating": {}}', '[{"id": 1}]', '{"id": 1', '{"id": NaN}', "7", "", None,
    ]
    rows = spark.createDataFrame([("tmdb", d) for d in docs], "source string, doc string")
    got = {r.path: (r.docs, {k: r[k] for k in KINDS if r[k]}) for r in field_profile(rows).collect()}
    assert got == {
        "id": (3, {"integers": 2, "booleans": 1}),
        "rating": (3, {"objects": 2, "nulls": 1}),
        "rating/average": (1, {"decimals": 1}),
        "a~1b~0c": (1, {"lists": 1}),
        "e": (1, {"decimals": 1}),
    }
    assert field_profile(rows.limit(0)).count() == 0


@pytest.mark.parametrize("text, names", [
    ("['Drama', 'Crime']", ["Drama", "Crime"]),
    (r" ['It\'s, a', 'b\\', ' c ', ''] ", ["It's, a", "b\\", "c", ""]),
    ("['two\nlines']", ["two\nlines"]),
    ("[]", []), ("['open]", []), ("['a' 'b']", []), ("['a', ]", []), (r"['a\b']", []), ("['a'b']", []), ("[Drama]", []),
    ("Drama, Crime,,Drama", ["Drama", "Crime", "", "Drama"]),
    ("'quoted'", ["'quoted'"]), ("  ", []), (None, []),
    ("['" + "x" * 200_000 + "'" + ", 'y'" * 20_000 + "]", ["x" * 200_000] + ["y"] * 20_000),
])
def test_parse_names(spark, text, names):
    row = spark.createDataFrame([(text,)], "t string").select(parse_names(F.col("t")).alias("names")).first()
    assert row.names == names
