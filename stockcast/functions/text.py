"""String expressions for IDs and comments. Case-insensitive matching applies to ASCII letters only."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    substring,
    translate,
    trim,
)

_WILDCARDS = {"%": ".*", "_": "."}


def starts_with_any(column: str, prefixes: Iterable[str]) -> Column:
    """Check whether the value starts with any of the prefixes, ignoring case. Null input yields null.

    As in SQL ``LIKE``, ``%`` in a prefix matches any sequence of characters and ``_`` matches a single character.
    """
    patterns = [
        "".join(_WILDCARDS.get(char, re.escape(char)) for char in prefix)
        for prefix in prefixes
    ]
    return col(column).rlike(f"(?is)^(?:{'|'.join(patterns or ['(?!)'])})")


def equals_ignoring_case(column: str, text: str) -> Column:
    """Check whether the untrimmed value equals ``text``, ignoring case. Null input yields null."""
    return col(column).rlike(rf"(?i)^{re.escape(text)}\z")


def parse_leading_int(column: str, start: int, length: int) -> Column:
    """Parse a substring's leading digits, after optional spaces and ``+``. Return 0 if none, or null for null input."""
    digits = regexp_extract(substring(column, start, length), "^ *[+]?([0-9]+)", 1)
    return concat(lit("0"), digits).cast("bigint")


def normalize_id(column: str) -> Column:
    """Trim spaces from an ID and uppercase its ASCII letters, for detecting mistyped IDs."""
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)
