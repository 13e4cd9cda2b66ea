"""Dashboard and report analytics over the prepared catalog.

Every panel is one small aggregate over the analysis frame built by
``operators.catalog.prepare``.  Aggregates run as partial (map-side) plus final
aggregation, so the shuffled volume is one row per group per task.  Global
bounds are scalar subqueries: one-row aggregates evaluated once and used as
values, with no join.

Most panels also take titles that were counted before: with ``n``, the name of a
count column, each row stands for that many equal titles.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATING_CEILING = 10.0
DASHBOARD_BINS = 15
REPORT_BINS = 20
KDE_POINTS = 200
TOP_K = 5


def default_selection(prepared: DataFrame) -> DataFrame:
    """The dashboard's selection with untouched filters: titles with a known year."""
    return prepared.where(F.col("year").isNotNull())


def filter_bounds(catalog_with_year: DataFrame) -> DataFrame:
    """``rating_lo, rating_hi, year_lo, year_hi`` over the whole catalog."""
    return catalog_with_year.agg(
        F.min("rating").cast("double").alias("rating_lo"),
        F.lit(RATING_CEILING).alias("rating_hi"),
        F.min("year").cast("int").alias("year_lo"),
        F.max("year").cast("int").alias("year_hi"),
    )


def _has_any(values_col, chosen: list[str]):
    return F.exists(values_col, lambda g: g.isin(*chosen))


def filter_titles(prepared: DataFrame, min_rating: float | None = None, genres: list[str] | None = None,
                  year_lo: int | None = None, year_hi: int | None = None) -> DataFrame:
    """Titles passing the dashboard filters; an unset bound takes the catalog's bound.

    A null year always fails; an empty or missing genre choice skips the genre test.
    """
    out = prepared.where(F.col("year").isNotNull())
    if min_rating is not None:
        out = out.where(F.col("rating") >= F.lit(float(min_rating)))
    if year_lo is not None:
        out = out.where(F.col("year") >= F.lit(int(year_lo)))
    if year_hi is not None:
        out = out.where(F.col("year") <= F.lit(int(year_hi)))
    if genres:
        out = out.where(_has_any(F.col("genre_values"), list(genres)))
    return out


def filter_catalog(prepared: DataFrame, min_rating: float | None, genres: list[str] | None,
                   year_lo: int | None, year_hi: int | None) -> DataFrame:
    """``id, title, type, year, rating, genres`` of the titles that pass the filters."""
    return filter_titles(prepared, min_rating, genres, year_lo, year_hi).select(
        "id", "title", "type", "year", "rating", F.col("genre_values").alias("genres")
    )


def _count(n: str | None) -> Column:
    return F.count(F.lit(1)) if n is None else F.coalesce(F.sum(n), F.lit(0))


def _mean_rating(n: str | None) -> Column:
    return F.avg("rating") if n is None else F.sum(F.col(n) * F.col("rating")) / F.sum(n)


def _rating_deviation(n: str | None) -> Column:
    """Sample standard deviation of the ratings; null for fewer than two."""
    if n is None:
        return F.stddev_samp("rating")
    total, weighted = F.sum(n), F.sum(F.col(n) * F.col("rating"))
    squares = F.sum(F.col(n) * F.col("rating") * F.col("rating")) - F.try_divide(weighted * weighted, total)
    return F.sqrt(F.try_divide(F.greatest(squares, F.lit(0.0)), total - 1))


def kpis(selection: DataFrame, n: str | None = None) -> DataFrame:
    """``n_titles, avg_rating, year_min, year_max``; mean 0.0 and null years when empty."""
    return selection.agg(
        _count(n).alias("n_titles"),
        F.coalesce(_mean_rating(n), F.lit(0.0)).alias("avg_rating"),
        F.min("year").cast("int").alias("year_min"),
        F.max("year").cast("int").alias("year_max"),
    )


def titles_per_year(selection: DataFrame, n: str | None = None) -> DataFrame:
    return (
        selection.where(F.col("year").isNotNull())
        .groupBy("year").agg(_count(n).alias("n_titles"))
        .orderBy("year")
    )


def rating_per_year(selection: DataFrame, n: str | None = None) -> DataFrame:
    return (
        selection.where(F.col("year").isNotNull())
        .groupBy("year").agg(_mean_rating(n).alias("avg_rating"))
        .orderBy("year")
    )


def type_counts(selection: DataFrame, n: str | None = None) -> DataFrame:
    return selection.groupBy("type").agg(_count(n).alias("n_titles")).orderBy("type")


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already-limited result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_titles(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest-rated titles, ties by id: ``rank, id, title, rating``."""
    order = [F.col("rating").desc(), F.col("id").asc()]
    top = selection.select("id", "title", "rating").orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "id", "title", "rating")


def genre_items(selection: DataFrame) -> DataFrame:
    """One row per genre value of each selected title (repeats count)."""
    return selection.select(F.explode("genre_values").alias("genre"), "rating")


def genre_counts(selection: DataFrame) -> DataFrame:
    return genre_items(selection).groupBy("genre").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "genre")


def genre_avg_rating(selection: DataFrame) -> DataFrame:
    return (
        genre_items(selection).groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
        .orderBy(F.desc("avg_rating"), "genre")
    )


def top_genres_by_count(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    return most_frequent_genres(genre_items(selection), k)


def most_frequent_genres(items: DataFrame, k: int = TOP_K, n: str | None = None) -> DataFrame:
    order = [F.col("n").desc(), F.col("genre").asc()]
    counts = items.groupBy("genre").agg(_count(n).alias("n"))
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "genre", "n")


def top_genres_by_rating(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    return best_rated_genres(genre_items(selection), k)


def best_rated_genres(items: DataFrame, k: int = TOP_K, n: str | None = None) -> DataFrame:
    """Genres by mean rating over their items, rounded to 6 places, ties by genre."""
    order = [F.col("avg_rating").desc(), F.col("genre").asc()]
    means = items.groupBy("genre").agg(_count(n).alias("n"), F.round(_mean_rating(n), 6).alias("avg_rating"))
    return _ranked(means.orderBy(*order).limit(k), order).select("rank", "genre", "n", "avg_rating")


def _bounds(values: DataFrame, col: str):
    """Scalar ``struct(lo, hi)``: widened by 0.5 each way when all values are equal; nulls when empty."""
    s = values.agg(F.min(col).alias("lo0"), F.max(col).alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    return s.select(
        F.struct(
            F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).cast("double").alias("lo"),
            F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).cast("double").alias("hi"),
        )
    ).scalar()


def histogram(values: DataFrame, col: str, bins: int, n: str | None = None) -> DataFrame:
    """Equal-width histogram ``bin, bin_lo, bin_hi, n`` with empty bins kept.

    Edges are ``lo + i*((hi-lo)/bins)`` with the last edge exactly ``hi``; bin b
    holds ``e(b-1) <= x < e(b)`` and the last bin also holds ``hi``.  The
    bounds are one scalar subquery; counting is a partial aggregate per bin.
    """
    bounds = _bounds(values, col)
    lo, hi = bounds["lo"], bounds["hi"]
    w = (hi - lo) / F.lit(float(bins))
    x = F.col(col)
    guess = F.least(F.greatest(F.floor((x - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = lo + (guess - 1) * w
    upper = F.when(guess == bins, hi).otherwise(lo + guess * w)
    exact = (
        F.when((x < lower) & (guess > 1), guess - 1)
        .when((x >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = (
        values.where(x.isNotNull())
        .select(exact.alias("bin"), *([] if n is None else [n]))
        .groupBy("bin").agg(_count(n).alias("n"))
    )
    b = F.col("bin")
    edges = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.where(lo.isNotNull()).select(
        "bin",
        (lo + (b - 1) * w).alias("bin_lo"),
        F.when(b == bins, hi).otherwise(lo + b * w).alias("bin_hi"),
    )
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin")
    )


def rating_kde(selection: DataFrame, points: int = KDE_POINTS, bins: int = DASHBOARD_BINS,
               n: str | None = None) -> DataFrame:
    """Gaussian density of the ratings on an evenly spaced grid, scaled to histogram counts.

    Bandwidth ``h = s * n^(-1/5)`` with ``s`` the sample standard deviation;
    ``y = (w/h) * sum phi((g - x)/h)`` with ``w`` the histogram bin width.
    Ratings are first counted per distinct value, so the kernel work is
    (distinct ratings x points), summed with partial aggregation.  No rows
    when there are fewer than two ratings or all are equal.
    """
    stats = selection.agg(
        F.struct(
            _count(n).alias("n"),
            _rating_deviation(n).alias("s"),
            F.min("rating").alias("lo"),
            F.max("rating").alias("hi"),
        )
    ).scalar()
    lo, hi, total = stats["lo"], stats["hi"], stats["n"]
    h = stats["s"] * F.pow(total.cast("double"), F.lit(-0.2))
    w = (hi - lo) / F.lit(float(bins))
    step = (hi - lo) / F.lit(float(points - 1))
    usable = (total >= 2) & (hi > lo)
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)

    def grid_x(k, lo_, hi_, step_):
        return F.when(k == points, hi_).otherwise(lo_ + (k - 1) * step_)

    # Scalars enter the kernel lambda as columns (subqueries cannot sit inside lambdas).
    distinct = (
        selection.groupBy("rating").agg(_count(n).alias("c")).where(usable)
        .withColumns({"_lo": lo, "_hi": hi, "_step": step, "_h": h})
    )
    contrib = distinct.select(
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.lit(points)),
                lambda k: F.col("c") * F.exp(-0.5 * F.pow(
                    (grid_x(k, F.col("_lo"), F.col("_hi"), F.col("_step")) - F.col("rating")) / F.col("_h"), 2)),
            )
        ).alias("p", "kernel"),
    )
    sums = contrib.groupBy("p").agg(F.sum("kernel").alias("ksum"))
    point = F.col("p") + 1
    return sums.select(
        point.cast("int").alias("point"),
        grid_x(point, lo, hi, step).alias("x"),
        (w / h * F.lit(inv_sqrt_2pi) * F.col("ksum")).alias("y"),
    ).orderBy("point")


def year_histogram(selection: DataFrame) -> DataFrame:
    """One-year bins from the first to the next-to-last year; the last bin also holds the last year.

    With a single year there is one bin holding every dated title.
    """
    dated = selection.where(F.col("year").isNotNull()).select("year")
    span = dated.agg(F.struct(F.min("year").alias("a"), F.max("year").alias("b"))).scalar()
    top_bin = F.greatest(span["a"], span["b"] - 1)
    counts = (
        dated.select(F.least(F.col("year"), top_bin).alias("year"))
        .groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    )
    years = selection.sparkSession.range(1).where(span["a"].isNotNull()).select(
        F.explode(F.sequence(span["a"], top_bin)).alias("year"))
    return (
        years.join(F.broadcast(counts), "year", "left")
        .select(F.col("year").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("year")
    )


def _panel(name: str, rows: DataFrame, pos, label=None, x=None, value=None) -> DataFrame:
    """One panel's rows in the shared shape of ``panels``."""
    def col(c, kind: str):
        return (F.lit(None) if c is None else F.col(c)).cast(kind)

    return rows.select(
        F.lit(name).alias("panel"), F.col(pos).cast("int").alias("pos"),
        col(label, "string").alias("label"), col(x, "double").alias("x"), col(value, "double").alias("value"))


def panels(selection: DataFrame) -> DataFrame:
    """Every dashboard panel over one selection of titles: ``panel, pos, label, x, value``.

    ``pos`` orders the rows of a panel (rank, bin, point or year), ``x`` is a place on a numeric axis and ``value`` the
    number drawn there.  Each panel reads ``selection`` again, so pass one that is stored, not one that filters the
    catalog.  An empty selection leaves only the headline numbers.
    """
    return drawn_panels(selection, genre_items(selection), top_titles(selection))


def drawn_panels(titles: DataFrame, items: DataFrame, top: DataFrame, n: str | None = None) -> DataFrame:
    """``panels`` from its parts: the titles, their genre items, both counted if ``n`` is given, and the ranked top titles."""
    names = ("n_titles", "avg_rating", "year_min", "year_max")
    headline = kpis(titles, n).select(F.posexplode(F.array(
        *(F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in names))))
    types = type_counts(titles, n).withColumn("pos", F.row_number().over(Window.orderBy("type")))
    drawn = [
        _panel("catalog_kpis", headline.select((F.col("pos") + 1).alias("pos"), "col.*"), "pos", label="label", value="value"),
        _panel("titles_per_year", titles_per_year(titles, n), "year", value="n_titles"),
        _panel("rating_per_year", rating_per_year(titles, n), "year", value="avg_rating"),
        _panel("rating_histogram", histogram(titles, "rating", DASHBOARD_BINS, n), "bin", x="bin_lo", value="n"),
        _panel("rating_kde", rating_kde(titles, n=n), "point", x="x", value="y"),
        _panel("top_genres_by_count", most_frequent_genres(items, n=n), "rank", label="genre", value="n"),
        _panel("top_genres_by_rating", best_rated_genres(items, n=n), "rank", label="genre", value="avg_rating"),
        _panel("top_titles", top, "rank", label="title", value="rating"),
        _panel("type_counts", types, "pos", label="type", value="n_titles"),
    ]
    return reduce(DataFrame.unionByName, drawn)
