"""Text cleaning shared by normalization, analytics and the classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space, ogham space, the
# U+2000-U+200A spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An HTML tag as the catalog rules define it: '<', one or more non-'>' characters, '>'.
TAG_PATTERN = "<[^>]+>"


def strip_space(c: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.btrim(c, F.lit(UNICODE_SPACE))


def _clean_once(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(
        strip_space(F.regexp_replace(c, TAG_PATTERN, ""))
    )


def clean_html(c: Column) -> Column:
    """Drop tags and surrounding space, twice; null, '' or nothing left gives NULL.

    Entities such as ``&amp;`` and the text between tags are kept.
    """
    return F.nullif(_clean_once(_clean_once(c)), F.lit(""))


# A token: a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order (an empty array for NULL)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))
