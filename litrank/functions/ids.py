"""Parsing of gene and article ids from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, split, trim, when

# Maximum digit counts guaranteed to fit a 64-bit id and a 32-bit version.
MAX_ID_DIGITS = 18
MAX_VERSION_DIGITS = 9

ID_SEPARATOR = ";"


def parse_id(text: Column | str) -> Column:
    """Parse an id as a long; null unless the trimmed string contains only ASCII digits."""
    return _parse_integer(text, MAX_ID_DIGITS, "long")


def parse_version(text: Column | str) -> Column:
    """Parse an article version as an int; null unless the trimmed string contains only ASCII digits."""
    return _parse_integer(text, MAX_VERSION_DIGITS, "int")


def split_id_list(text: Column | str) -> Column:
    """Split a delimited id list, keeping empty items. Null input yields a single empty item."""
    return split(coalesce(text, lit("")), ID_SEPARATOR)


def _parse_integer(text: Column | str, max_digits: int, data_type: str) -> Column:
    digits = trim(text)
    return when(
        digits.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), digits.try_cast(data_type)
    )
