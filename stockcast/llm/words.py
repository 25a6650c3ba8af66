"""Tokenize batches of texts, using dictionary encoding to normalize each distinct token only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm.arrays import lengths_to_offsets

NON_LETTER_PATTERN = r"\PL+"
NON_ALPHANUMERIC_PATTERN = r"[^\pL\pN]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def tokenize(
    texts: pa.Array, ignored: str = NON_ALPHANUMERIC_PATTERN
) -> TokenizedTexts:
    """Split on whitespace, lowercase, remove characters matching ``ignored`` and drop empty tokens."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    lowered = pc.utf8_lower(encoded.dictionary)
    non_alpha_mask = pc.invert(pc.utf8_is_alpha(lowered))
    stripped = pc.replace_substring_regex(lowered.filter(non_alpha_mask), ignored, "")
    cleaned = pc.dictionary_encode(
        pc.replace_with_mask(lowered, non_alpha_mask, stripped)
    )

    codes = cleaned.indices.to_numpy()[encoded.indices.to_numpy()]
    empty_idx = np.flatnonzero(codes == pc.index(cleaned.dictionary, "").as_py())
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    return TokenizedTexts(
        cleaned.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
