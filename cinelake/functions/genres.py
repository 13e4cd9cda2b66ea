"""Genre lists: resolving film genre ids to names and cleaning genre values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import strip_space

UNKNOWN = "Unknown"
ASCII_DIGITS = r"\A[0-9]+\z"
# The inside of a single-quoted item: backslashes stand before backslashes and quotes only.
_QUOTED = r"[^'\\]*+(?:\\['\\][^'\\]*+)*+"


def resolve(genres: Column, source: Column, names: Column) -> Column:
    """Stored genres to genre names.

    NULL or empty gives ``['Unknown']``.  For ``tmdb`` rows, items that are not
    made only of ASCII digits are dropped and each remaining id becomes its
    name from ``names`` (a ``map<int,string>``), staying as its digits when
    unmapped.  Other sources pass through.  Order and repeats are kept.
    """
    film = F.transform(
        F.filter(genres, lambda g: F.coalesce(g.rlike(ASCII_DIGITS), F.lit(False))),
        lambda g: F.coalesce(F.try_element_at(names, g.try_cast("int")), g),
    )
    return (
        F.when(genres.isNull() | (F.size(genres) == 0), F.array(F.lit(UNKNOWN)))
        .when(source == "tmdb", film)
        .otherwise(genres)
    )


def values(resolved: Column) -> Column:
    """Genre values used by analytics: items stripped of white space, empty ones dropped."""
    return F.filter(F.transform(resolved, strip_space), lambda g: g.isNotNull() & (g != ""))


def join_names(resolved: Column) -> Column:
    """Genres as export text, ``"A, B"``; an empty list gives ''."""
    return F.array_join(resolved, ", ")


def parse_names(exported: Column) -> Column:
    """Genre text of a flat export back to a list.

    Stripped text in square brackets is a list of single-quoted items, ``['A', 'B']``, with a backslash before each
    backslash or quote inside an item; a malformed one gives an empty list.  Other text is split at every comma.  Items
    are stripped of white space and kept even when that leaves them empty.  Null and blank text give an empty list.
    """
    text = strip_space(F.coalesce(exported, F.lit("")))
    quoted = F.transform(
        F.regexp_extract_all(text, F.lit(f"'({_QUOTED})'"), F.lit(1)),
        lambda item: F.regexp_replace(item, r"\\(['\\])", "$1"))
    items = (
        F.when(text.rlike(rf"\A\[(?:'{_QUOTED}'(?:, '{_QUOTED}')*+)?+\]\z"), quoted)
        .when((text == "") | (text.startswith("[") & text.endswith("]")), F.array().cast("array<string>"))
        .otherwise(F.split(text, ",", -1)))
    return F.transform(items, strip_space)


def first_label(exported: Column) -> Column:
    """The classifier label: first non-empty comma-separated item, else 'Unknown'."""
    items = F.filter(
        F.transform(F.split(F.coalesce(exported, F.lit("")), ","), strip_space),
        lambda g: g != "",
    )
    return F.coalesce(F.try_element_at(items, F.lit(1)), F.lit(UNKNOWN))


def name_map(genre_table: DataFrame, id_col: str = "genre_id", name_col: str = "name") -> DataFrame:
    """One row holding the dimension as ``map<int,string>`` in column ``genre_names``.

    Callers check the dimension's size before using this row as a scalar subquery.
    """
    return genre_table.agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col(id_col).cast("int"), F.col(name_col)))
        ).alias("genre_names")
    )
