"""Strict parsers for CSV fields. Each returns null for invalid input and never raises.

Spark's built-in casts are too lenient for accounting exports: they accept ``NaN``, ``1d`` and
surrounding tabs. Each value is therefore validated against a regex before it is cast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, try_to_date, when

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+'


def has_min_fields(record: str, min_fields: int) -> str:
    """Check whether a raw CSV record has at least ``min_fields`` fields."""
    return f"{record} RLIKE r'^(?:{_FIELD_PATTERN},){{{min_fields - 1}}}'"


def has_unclosed_quote(text: str) -> str:
    """Check whether the start of a CSV record ends inside a quoted field, meaning that the record continues."""
    return rf"{text} RLIKE r'^(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z'"


def text_field(column: str) -> str:
    """Return the text unchanged, replacing the CSV reader's null for an empty field with ``''``."""
    return f"coalesce({column}, '')"


def integer_field(column: str) -> str:
    """Parse a 64-bit integer written as an optional sign and ASCII digits."""
    return (
        f"IF({column} RLIKE r'{_INTEGER_PATTERN}', try_cast({column} AS BIGINT), NULL)"
    )


def number_field(column: str) -> str:
    """Parse a finite number in decimal or scientific notation."""
    value = f"try_cast({column} AS DOUBLE)"
    return f"IF({column} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('infinity'), {value}, NULL)"


def parse_rounded_int(column: str) -> str:
    """Parse a number and round it to an integer, half to even."""
    return f"try_cast(rint({number_field(column)}) AS BIGINT)"


def parse_date(column: str, date_format: str) -> Column:
    """Parse a valid calendar date in a numeric format such as ``M/d/yyyy``."""
    pattern = re.sub("M+|d+", "[0-9]{1,2}", re.escape(date_format)).replace(
        "yyyy", "(?!0000)[0-9]{4}"
    )
    return when(col(column).rlike(rf"^{pattern}\z"), try_to_date(column, date_format))
