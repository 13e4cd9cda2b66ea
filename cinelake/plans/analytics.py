"""Dashboard and report jobs over ``catalog_media`` (and ``genre_map`` for genres)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import catalog as C
from cinelake.operators import dashboard as D
from cinelake.session import configure, run_folder
from cinelake.sources.tables import read_table

# The dashboard's example filter setting.
EXAMPLE_FILTER = {"min_rating": 6.5, "genres": ["Drama", "Thriller"], "year_lo": 2000, "year_hi": 2020}
# The headline question: rated at least 5, released 1995 to 2001.
FLAGSHIP_SLICE = {"min_rating": 5.0, "year_lo": 1995, "year_hi": 2001}


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "catalog_media")


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return C.prepare(_catalog(spark, root), read_table(spark, root, "genre_map"))


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return D.default_selection(C.with_year(_catalog(spark, root)))


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_bounds(C.with_year(_catalog(spark, root)))


def genre_options(spark: SparkSession, root: str) -> DataFrame:
    return C.genre_options(_catalog(spark, root), read_table(spark, root, "genre_map"))


def resolve_genres(spark: SparkSession, root: str) -> DataFrame:
    return C.resolve_genres(_catalog(spark, root), read_table(spark, root, "genre_map"))


def title_genres(spark: SparkSession, root: str) -> DataFrame:
    return C.title_genres(_catalog(spark, root), read_table(spark, root, "genre_map"))


def filter_catalog(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_catalog(_prepared(spark, root), **EXAMPLE_FILTER)


def dashboard_panels(spark: SparkSession, root: str) -> DataFrame:
    """Every panel for the example filter setting; the selection is stored once and all panels read it."""
    titles = D.filter_titles(_prepared(spark, root), **EXAMPLE_FILTER)
    folder = run_folder(spark, "dashboard-selection")
    titles.select("id", "title", "type", "year", "rating", "genre_values").write.parquet(folder)
    return D.panels(spark.read.parquet(folder))


def catalog_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.kpis(_dated(spark, root))


def titles_per_year(spark: SparkSession, root: str) -> DataFrame:
    return D.titles_per_year(_dated(spark, root))


def rating_per_year(spark: SparkSession, root: str) -> DataFrame:
    return D.rating_per_year(_dated(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return D.histogram(_dated(spark, root), "rating", D.DASHBOARD_BINS)


def rating_kde(spark: SparkSession, root: str) -> DataFrame:
    return D.rating_kde(_dated(spark, root))


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    return D.type_counts(_dated(spark, root))


def top_titles(spark: SparkSession, root: str) -> DataFrame:
    return D.top_titles(_dated(spark, root))


def top_genres_by_count(spark: SparkSession, root: str) -> DataFrame:
    return D.top_genres_by_count(D.default_selection(_prepared(spark, root)))


def top_genres_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return D.top_genres_by_rating(D.default_selection(_prepared(spark, root)))


def flagship_genre_slice(spark: SparkSession, root: str) -> DataFrame:
    """Five genres with the highest mean rating among titles rated >= 5 from 1995 to 2001."""
    return D.top_genres_by_rating(D.filter_titles(_prepared(spark, root), **FLAGSHIP_SLICE))


def notebook_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return D.histogram(_catalog(spark, root), "rating", D.REPORT_BINS)


def year_histogram(spark: SparkSession, root: str) -> DataFrame:
    return D.year_histogram(C.with_year(_catalog(spark, root)))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return D.genre_counts(_prepared(spark, root))


def genre_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    return D.genre_avg_rating(_prepared(spark, root))
