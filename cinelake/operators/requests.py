"""Dashboard numbers for every stored filter request, without pairing requests with titles.

A request selects dated titles with ``rating >= min_rating``, a year in
``[year_lo, year_hi]`` and, when it names genres, at least one of them among
the title's genre values.  Unset bounds are open.  Joining each request to
every title it selects would cost requests x titles; instead:

* Titles are reduced to *cells* ``(genre set, year, rating)`` with counts and
  rating sums, so the work no longer grows with repeated values.
* Titles with any of a few genres are counted from titles with all of them: those with A or B are those with A, plus those
  with B, less those with both.  So cells are added up for sets of genres that titles have in common, however many
  different choices the requests make.  Only a choice of more than ``COMBINED`` genres has cells of its own.
* Cells are kept for years and for decades, so a request reads a few of them for each decade of its range at most.
* The rating threshold is answered by a sweep: cells and request probes share
  one window per ``(selection, span of years)`` ordered by rating descending, and a
  probe reads the running totals of every cell at or above its threshold.
* First and last years, and top titles, are found for each chosen genre alone: a title in a request's top five is in the
  top five of one of its genres in its span of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 5
ANY = "*"
# Most genres of a choice that is counted from sets of common genres; each more doubles the number of sets.
COMBINED = 4
# Ratings are added up as decimals, so that taking sums from each other leaves no rounding errors.
EXACT = "decimal(28,10)"
# Most probes of one sweep key handled by one window task.
PROBES_PER_SLICE = 200_000


def _titles(prepared: DataFrame) -> DataFrame:
    dset = F.array_sort(F.array_distinct(F.col("genre_values")))
    return prepared.where(F.col("year").isNotNull()).select(
        "id", "year", "rating", "genre_values", F.to_json(dset).alias("dkey"), dset.alias("dset")
    )


def _requests(requests: DataFrame) -> DataFrame:
    chosen = F.array_sort(F.array_distinct(F.filter(F.coalesce(F.col("genres"), F.array().cast("array<string>")),
                                                   lambda g: g.isNotNull())))
    return requests.select(
        "request_id", "min_rating", "year_lo", "year_hi", chosen.alias("gset"),
        F.when(F.coalesce(F.size("genres"), F.lit(0)) <= 0, F.lit(ANY)).otherwise(F.to_json(chosen)).alias("sel"),
    )


def _subsets(genres: Column) -> Column:
    """The non-empty subsets, of at most ``COMBINED`` genres, of a sorted set."""
    none = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(genres, none, lambda found, g: F.concat(
        found, F.transform(F.filter(found, lambda s: F.size(s) < COMBINED), lambda s: F.array_append(s, g))))
    return F.filter(grown, lambda s: F.size(s) > 0)


def _terms() -> Column:
    """``sel, sign``: the selections whose titles add up to those of a request."""
    whole = F.array(F.struct("sel", F.lit(1).alias("sign")))
    common = F.transform(_subsets(F.col("gset")), lambda s: F.struct(
        F.to_json(s).alias("sel"), F.when(F.size(s) % 2 == 1, 1).otherwise(-1).alias("sign")))
    return F.when((F.col("sel") == ANY) | (F.size("gset") > COMBINED), whole).otherwise(common)


def _single(genres: Column) -> Column:
    """The selections of each genre alone."""
    return F.transform(genres, lambda g: F.to_json(F.array(g)))


def _matches(titles: DataFrame, reqs: DataFrame) -> DataFrame:
    """``sel, dkey``: the selections that requests are counted from, and the title genre sets in them ('*' has all)."""
    dsets = titles.select("dkey", "dset").distinct()
    asked = reqs.where(F.col("sel") != ANY).select("sel", "gset").distinct()
    common = (
        dsets.select("dkey", F.explode(F.transform(_subsets(F.col("dset")), lambda s: F.to_json(s))).alias("sel"))
        .join(asked.select(F.explode(_terms()["sel"]).alias("sel")).distinct(), "sel")
        .select("sel", "dkey")
    )
    touched = (
        asked.where(F.size("gset") > COMBINED).select("sel", F.explode("gset").alias("g"))
        .join(dsets.select("dkey", F.explode("dset").alias("g")), "g")
        .select("sel", "dkey")
        .distinct()
    )
    return common.unionByName(touched).unionByName(dsets.select(F.lit(ANY).alias("sel"), "dkey"))


def _decade(year: Column) -> Column:
    return F.floor(year / 10).cast("int")


def _spans(year: Column) -> Column:
    """The spans of years a title counts in: its year, and its decade as a negative number."""
    return F.array(year, -_decade(year) - 1)


def _probes(titles: DataFrame, reqs: DataFrame, terms: Column, *more: str) -> DataFrame:
    """``request_id, sel, sign, span, m``: a probe for each term of a request and each span that makes up its years."""
    years = titles.agg(F.struct(F.min("year").alias("y0"), F.max("year").alias("y1"))).scalar()
    lo = F.greatest(F.coalesce(F.col("year_lo"), years["y0"]), years["y0"])
    hi = F.least(F.coalesce(F.col("year_hi"), years["y1"]), years["y1"])
    # Beyond the catalog's years there are no titles, so its first and last decade count as whole ones.
    first = F.when(lo == years["y0"], _decade(lo) * 10).otherwise(lo)
    last = F.when(hi == years["y1"], _decade(hi) * 10 + 9).otherwise(hi)
    whole = lambda d: (d * 10 >= F.col("first")) & (d * 10 + 9 <= F.col("last"))
    spans = F.concat(
        F.filter(F.sequence("first", "last"), lambda y: ~whole(_decade(y))),
        F.transform(F.filter(F.sequence(_decade(F.col("first")), _decade(F.col("last"))), whole), lambda d: -d - 1))
    return (
        reqs.where(lo <= hi)
        .select("request_id", *more, F.coalesce(F.col("min_rating").cast("double"), F.lit(float("-inf"))).alias("m"),
                first.alias("first"), last.alias("last"), F.explode(terms).alias("term"))
        .select("request_id", *more, "m", "term.sel", "term.sign", F.explode(spans).alias("span"))
    )


def _sweep(cells: DataFrame, probes: DataFrame, keys: list[str], n_requests: int) -> DataFrame:
    """Probe rows with ``rc, rs``: totals of the cells sharing ``keys`` whose rating is >= the probe's ``m``.

    One key can carry a large share of all probes (a selection that many
    requests ask for).  A key has at most one probe per request, so with no
    more than ``PROBES_PER_SLICE`` requests one window per key is enough.
    Otherwise each key's probes are counted and dealt by request id over
    ``ceil(n / PROBES_PER_SLICE)`` slices; the key's cells, one row per
    distinct rating, are copied into every slice, so no window task holds
    more than a slice of probes.
    """
    order = [F.col("r").desc(), F.col("kind").asc()]
    frame = (Window.unboundedPreceding, Window.currentRow)
    if n_requests <= PROBES_PER_SLICE:
        c = cells.select(*keys, F.col("rating").alias("r"), F.lit(0).alias("kind"), "c", "s",
                         F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("int").alias("sign"))
        p = probes.select(*keys, F.col("m").alias("r"), F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("c"),
                          F.lit(0).cast("decimal(38,10)").alias("s"), "request_id", "sign")
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
        return (
            c.unionByName(p)
            .select("*", F.sum("c").over(w).alias("rc"), F.sum("s").over(w).alias("rs"))
            .where(F.col("kind") == 1)
        )
    slices = probes.groupBy(*keys).agg(
        (F.floor((F.count(F.lit(1)) - 1) / F.lit(PROBES_PER_SLICE)) + 1).cast("int").alias("_k")
    )
    c = cells.join(slices, keys).select(
        *keys, F.col("rating").alias("r"), F.lit(0).alias("kind"), "c", "s",
        F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("int").alias("sign"),
        F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_slice"),
    )
    p = probes.join(slices, keys).select(
        *keys, F.col("m").alias("r"), F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("c"),
        F.lit(0).cast("decimal(38,10)").alias("s"), "request_id", "sign",
        F.pmod(F.xxhash64("request_id"), F.col("_k").cast("bigint")).cast("int").alias("_slice"),
    )
    w = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(*frame)
    return (
        c.unionByName(p)
        .select("*", F.sum("c").over(w).alias("rc"), F.sum("s").over(w).alias("rs"))
        .where(F.col("kind") == 1)
        .drop("_slice")
    )


def _year_bounds(titles: DataFrame, reqs: DataFrame) -> DataFrame:
    """``request_id, year_min, year_max`` of the selected titles, from the best rating of each genre and year."""
    best = (
        titles.select("year", "rating", F.explode(F.concat(F.array(F.lit(ANY)), _single(F.col("dset")))).alias("sel"))
        .groupBy("sel", "year").agg(F.max("rating").alias("best"))
    )
    chosen = F.when(F.col("sel") == ANY, F.array("sel")).otherwise(_single(F.col("gset")))
    asked = reqs.select("request_id", "min_rating", "year_lo", "year_hi", F.explode(chosen).alias("sel"))
    return (
        asked.join(best, "sel")
        .where((F.col("year") >= F.coalesce("year_lo", "year")) & (F.col("year") <= F.coalesce("year_hi", "year"))
               & (F.col("best") >= F.coalesce(F.col("min_rating").cast("double"), F.lit(float("-inf")))))
        .groupBy("request_id").agg(F.min("year").alias("year_min"), F.max("year").alias("year_max"))
    )


def kpis_per_request(prepared: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, n_titles, avg_rating, year_min, year_max`` for every request."""
    titles, reqs = _titles(prepared), _requests(requests)
    base = titles.groupBy("dkey", "year", "rating").agg(F.count(F.lit(1)).alias("c"), F.sum(F.col("rating").try_cast(EXACT)).alias("s"))
    cells = (
        base.join(_matches(titles, reqs), "dkey")
        .select("sel", "rating", "c", "s", F.explode(_spans(F.col("year"))).alias("span"))
        .groupBy("sel", "span", "rating").agg(F.sum("c").alias("c"), F.sum("s").alias("s"))
    )
    hits = _sweep(cells, _probes(titles, reqs, _terms()), ["sel", "span"], reqs.count())
    totals = hits.groupBy("request_id").agg(
        F.sum(F.col("sign") * F.col("rc")).alias("n"), F.sum(F.when(F.col("sign") > 0, F.col("rs")).otherwise(-F.col("rs"))).cast("double").alias("total"))
    per = totals.join(_year_bounds(titles, reqs), "request_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return reqs.select("request_id").join(per, "request_id", "left").select(
        "request_id",
        n.alias("n_titles"),
        F.when(n > 0, F.col("total") / n).otherwise(F.lit(0.0)).alias("avg_rating"),
        F.col("year_min").cast("int"),
        F.col("year_max").cast("int"),
    )


def top_genres_per_request(prepared: DataFrame, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """``request_id, rank, genre, n, avg_rating``: the k genres with the best mean rating per request.

    Every genre item of a selected title counts, including genres the request
    did not choose; means are rounded to 6 places, ties by genre.
    """
    titles, reqs = _titles(prepared), _requests(requests)
    items = titles.select("dkey", "year", "rating", F.explode("genre_values").alias("genre"))
    base = items.groupBy("dkey", "year", "rating", "genre").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("rating").try_cast(EXACT)).alias("s"))
    cells = (
        base.join(_matches(titles, reqs), "dkey")
        .select("sel", "genre", "rating", "c", "s", F.explode(_spans(F.col("year"))).alias("span"))
        .groupBy("sel", "span", "genre", "rating").agg(F.sum("c").alias("c"), F.sum("s").alias("s"))
    )
    genres_present = cells.select("sel", "span", "genre").distinct()
    probes = _probes(titles, reqs, _terms()).join(genres_present, ["sel", "span"])
    hits = _sweep(cells, probes, ["sel", "span", "genre"], reqs.count())
    per = (
        hits.groupBy("request_id", "genre")
        .agg(F.sum(F.col("sign") * F.col("rc")).alias("n"), F.sum(F.when(F.col("sign") > 0, F.col("rs")).otherwise(-F.col("rs"))).cast("double").alias("total"))
        .where(F.col("n") > 0)
        .select("request_id", "genre", F.col("n").cast("bigint"),
                F.round(F.col("total") / F.col("n"), 6).alias("avg_rating"))
    )
    w = Window.partitionBy("request_id").orderBy(F.col("avg_rating").desc(), F.col("genre").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("request_id", "rank", "genre", "n", "avg_rating")
    )


def top_titles_per_request(prepared: DataFrame, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """``request_id, rank, id, rating``: the k highest-rated selected titles per request, ties by id."""
    titles, reqs = _titles(prepared), _requests(requests)
    order = [F.col("rating").desc(), F.col("id").asc()]
    # The titles passing a rating threshold are a prefix of this order, so a request's top k that have a genre are among
    # the top k of that genre in their span of years.
    rank = F.row_number().over(Window.partitionBy("sel", "span").orderBy(*order))
    candidates = (
        titles.select("id", "rating", "dset", "year", F.explode(F.concat(F.array(F.lit(ANY)), _single(F.col("dset")))).alias("sel"))
        .select("id", "rating", "dset", "sel", F.explode(_spans(F.col("year"))).alias("span"))
        .withColumn("_r", rank).where(F.col("_r") <= k).drop("_r")
    )
    chosen = F.when(F.col("sel") == ANY, F.array("sel")).otherwise(_single(F.col("gset")))
    terms = F.transform(chosen, lambda s: F.struct(s.alias("sel"), F.lit(1).alias("sign")))
    # A title with several of the chosen genres counts for the first of them.
    first = F.to_json(F.slice(F.array_intersect("gset", "dset"), 1, 1))
    picked = (
        _probes(titles, reqs, terms, "gset").join(candidates, ["sel", "span"])
        .where((F.col("rating") >= F.col("m")) & ((F.col("sel") == ANY) | (F.col("sel") == first)))
    )
    w = Window.partitionBy("request_id").orderBy(*order)
    return (
        picked.select("request_id", "id", "rating", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("request_id", "rank", "id", "rating")
    )
