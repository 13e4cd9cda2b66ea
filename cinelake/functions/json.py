"""Typed access to open JSON documents held as Spark VARIANT values.

Raw records are schemaless, so they are parsed once with ``try_parse_json``
(bad JSON becomes SQL NULL) and read with ``try_variant_get``.  A VARIANT keeps
the difference the catalog rules depend on: an absent key reads as SQL NULL,
while a JSON ``null`` is a variant null (``is_variant_null``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names of JSON numbers without a fraction or exponent.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Variant type names of every other JSON number (decimals are prefixed "DECIMAL(").
FLOAT_TYPES = ("FLOAT", "DOUBLE")
# JSON white space allowed before a value.
_OBJECT_START = r"^[ \t\n\r]*\{"
_ARRAY_START = r"^[ \t\n\r]*\["


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; invalid or truncated JSON gives NULL."""
    return F.try_parse_json(text)


def with_parsed(df: DataFrame, text_col: str, out: str = "v") -> DataFrame:
    """``df`` plus column ``out``, the parsed VARIANT of ``text_col``, parsed exactly once per row.

    A parsed value referenced by several later filters and projections would
    otherwise be inlined into each of them by the optimizer and parsed again
    every time.  Producing it from a one-element generator keeps a single
    evaluation, because the optimizer does not inline generator output.
    """
    return df.select("*", F.inline(F.array(F.struct(F.try_parse_json(F.col(text_col)).alias(out)))))


def is_object_text(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its top-level value is an object."""
    return F.coalesce(parsed.isNotNull() & text.rlike(_OBJECT_START), F.lit(False))


def is_array_text(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its top-level value is an array."""
    return F.coalesce(parsed.isNotNull() & text.rlike(_ARRAY_START), F.lit(False))


def member(v: Column, key: str) -> Column:
    """The value under a top-level key as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def kind(x: Column) -> Column:
    """The variant type name of a value (``VOID`` for JSON null, NULL when absent)."""
    return F.schema_of_variant(x)


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def is_integer(x: Column) -> Column:
    return F.coalesce(kind(x).isin(*INTEGER_TYPES), F.lit(False))


def is_number(x: Column) -> Column:
    t = kind(x)
    return F.coalesce(t.isin(*INTEGER_TYPES) | t.isin(*FLOAT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(kind(x) == "STRING", F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(kind(x).startswith("ARRAY"), F.lit(False))


def as_type(x: Column, spark_type: str) -> Column:
    """Lenient cast of a variant value; NULL when it cannot be cast."""
    return F.try_variant_get(x, "$", spark_type)


def integer_or_null(x: Column) -> Column:
    """The value as BIGINT when it is a JSON integer, else NULL."""
    return F.when(is_integer(x), as_type(x, "bigint"))


def string_or_null(x: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(x), as_type(x, "string"))


def fields(v: Column) -> Column:
    """A JSON object as ``map<string, variant>`` (NULL for anything else)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def text_list(x: Column) -> Column:
    """A list-valued field as ``array<string>``.

    A JSON list gives its items as text (integers in decimal); a string that
    holds a JSON list gives that list's items; any other string gives a
    one-item list; a JSON null gives NULL; other scalars give a one-item list
    of their text.  An absent field is handled by the caller.
    """
    as_list = F.try_variant_get(x, "$", "array<string>")
    s = as_type(x, "string")
    inner = F.try_variant_get(F.try_parse_json(s), "$", "array<string>")
    return (
        F.when(is_json_null(x), F.lit(None).cast("array<string>"))
        .when(is_array(x), as_list)
        .when(is_string(x), F.coalesce(inner, F.array(s)))
        .otherwise(F.array(s))
    )
