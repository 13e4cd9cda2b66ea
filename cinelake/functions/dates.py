"""Release dates are stored as text; analytics need the year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def release_year(date_text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Year of a valid ``yyyy-MM-dd`` calendar date; NULL for '', a bare year or 2019-02-30."""
    return F.when(date_text.rlike(ISO_DATE), F.year(F.try_to_date(date_text, fmt))).cast("int")
