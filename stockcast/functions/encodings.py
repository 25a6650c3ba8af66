"""Decode text that was read as raw bytes, from UTF-8 or a single-byte code page such as Windows-1252.

Spark supports only a few encodings natively, so other code pages are decoded as Latin-1 and then translated.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import col, decode, is_valid_utf8, lit, translate

_REPLACEMENT_CHAR = "\ufffd"


def build_translation_table(encoding: str) -> dict[str, str] | None:
    """Map Latin-1 characters to those of ``encoding`` for each byte where they differ. Return None for UTF-8."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return None
    decoded_chars = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    translation = {
        chr(byte): char for byte, char in enumerate(decoded_chars) if char != chr(byte)
    }
    if "" in decoded_chars or any(latin1_char.isascii() for latin1_char in translation):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return translation


def is_valid_encoding(column: str, encoding: str) -> Column:
    """Check whether the bytes of a string column are valid in ``encoding``."""
    translation = build_translation_table(encoding)
    if translation is None:
        return is_valid_utf8(column)
    undefined_chars = "".join(
        latin1_char
        for latin1_char, char in translation.items()
        if char == _REPLACEMENT_CHAR
    )
    return (
        ~_decode_latin1(column).rlike(f"[{undefined_chars}]")
        if undefined_chars
        else lit(True)
    )


def decode_column(column: str, encoding: str) -> Column:
    """Decode the bytes of a string column using ``encoding``."""
    translation = build_translation_table(encoding)
    if translation is None:
        return col(column)
    return translate(
        _decode_latin1(column), "".join(translation), "".join(translation.values())
    )


def _decode_latin1(column: str) -> Column:
    return decode(col(column).cast("binary"), "ISO-8859-1")
