"""Spark jobs against their DuckDB reference SQL on the test tables."""

import pytest

from cinelake.plans import analytics, analytics_sql, elt, elt_sql, learning, learning_sql, requests, requests_sql
from oracle import duck, same_rows

CASES = (
    [(analytics, name, sql) for name, sql in analytics_sql.ALL.items()]
    + [(requests, name, sql) for name, sql in requests_sql.ALL.items()]
    + [(learning, name, sql) for name, sql in learning_sql.ALL.items()]
    + [(elt, name, sql) for name, sql in elt_sql.ALL.items()]
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, data_root, folder, module, name, sql):
    root = f"{data_root}/{folder}"
    expected = duck(root).execute(sql).fetchall()
    got = [tuple(r) for r in getattr(module, name)(spark, root).collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
