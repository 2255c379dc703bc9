"""Text cleaning for lookup codes, descriptions and city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (spaces, tabs, line breaks).
_EDGE_WHITESPACE = r"^[\s\u00a0\u2000-\u200b\u3000]+|[\s\u00a0\u2000-\u200b\u3000]+$"


def strip_whitespace(c: Column) -> Column:
    """Removes all leading and trailing white space; ``trim`` alone keeps tabs."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def clean_truncate(c: Column, length: int) -> Column:
    """Stripped text cut to its first ``length`` characters; NULL stays NULL."""
    return F.substring(strip_whitespace(c), 1, length)


def city_name(c: Column) -> Column:
    """Text before the first comma of a "City, ST" name, not trimmed."""
    return F.substring_index(c, ",", 1)
