"""Physical plans: no Python UDFs on the hot path, filters and columns pushed to the scan."""

from cinelake.plans import analytics, elt, requests

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_no_python_udfs(spark, sf001, capsys):
    for df in (analytics.flagship_genre_slice(spark, sf001), elt.unified_catalog(spark, sf001),
               elt.upsert_raw(spark, sf001), requests.kpis_per_request(spark, sf001)):
        text = plan_text(df, capsys)
        assert not any(node in text for node in PYTHON_NODES)


def test_rating_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(analytics.filter_catalog(spark, sf001), capsys)
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("rating" in line for line in scan)


def test_kpis_read_only_needed_columns(spark, sf001, capsys):
    text = plan_text(analytics.catalog_kpis(spark, sf001), capsys)
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "summary" not in schema and "rating" in schema and "release_date" in schema
