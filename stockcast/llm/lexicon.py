"""Match lexicon terms in text that may be obfuscated with homoglyphs, leetspeak or invisible characters."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm.arrays import lengths_to_offsets, flatten_bytes, run_start_mask
from stockcast.llm.words import to_code_points

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТτΤ",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Map leetspeak digits and symbols back to letters.
DIGIT_TO_LETTER = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_TO_LETTER = {"!": "i", "$": "s", "@": "a"}

_CHAR_TO_LATIN = {
    glyph.lower(): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | DIGIT_TO_LETTER
_SPACE, _INVISIBLE = ord(" "), 0


class NormalizedTexts(NamedTuple):
    """Concatenated texts with their offsets and word counts. Each text is single-spaced and space-padded at both ends."""

    text: str
    bounds: np.ndarray
    n_words: np.ndarray


class TermMatches(NamedTuple):
    """Parallel arrays of each match's ``text`` and ``term`` index and first and last position in the normalized text."""

    text: np.ndarray
    term: np.ndarray
    first: np.ndarray
    last: np.ndarray


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Lowercase texts, map homoglyphs and leetspeak to letters, drop invisible characters and keep only the words."""
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    raw_code_points = to_code_points(flatten_bytes(padded)[0].tobytes().decode())
    starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    translation_table = np.zeros(raw_code_points.max(initial=0) + 1, np.uint32)
    translation_table[raw_code_points] = 1
    distinct_code_points = np.flatnonzero(translation_table)
    translation_table[distinct_code_points] = [
        _normalize_char(chr(code_point)) for code_point in distinct_code_points
    ]
    code_points = translation_table[raw_code_points]

    code_points, starts = _drop_code_points(
        code_points, starts, code_points == _INVISIBLE
    )
    _replace_symbols(code_points)
    is_space = code_points == _SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[starts] = False
    code_points, starts = _drop_code_points(code_points, starts, is_repeated_space)
    bounds = np.append(starts, len(code_points))
    n_words = (
        np.diff(np.searchsorted(np.flatnonzero(code_points == _SPACE), bounds)) - 1
    )
    return NormalizedTexts(code_points.tobytes().decode("utf-32-le"), bounds, n_words)


class TermMatcher:
    """Aho-Corasick matcher for terms and exception phrases.

    Both match whole words; a trailing ``*`` makes the last word a prefix match. Term matches contained in an
    exception are ignored. ``i`` and ``l`` are treated as equivalent because ``1`` can represent either.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        entries = [*terms, *exceptions]
        normalized = normalize_texts(pa.array(entries, pa.string()))
        self.n_terms = len(terms)
        self.sizes = np.diff(normalized.bounds) - [
            entry.endswith("*") for entry in entries
        ]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for entry_idx in np.flatnonzero(normalized.n_words)[::-1].tolist():
            start = normalized.bounds[entry_idx]
            self.automaton.add_word(
                normalized.text[start : start + self.sizes[entry_idx]].replace(
                    "l", "i"
                ),
                entry_idx,
            )
        self.automaton.make_automaton()

    def hits(self, normalized: NormalizedTexts) -> TermMatches:
        """Return all term matches, including overlapping ones, ordered by end position."""
        matches = (
            self.automaton.iter(normalized.text.replace("l", "i"))
            if len(self.automaton)
            else ()
        )
        last, entry_idx = np.fromiter(matches, np.dtype((np.int64, 2))).T
        first = last - self.sizes[entry_idx].astype(np.int64) + 1
        is_term = entry_idx < self.n_terms

        order = np.argsort(first[~is_term])
        max_exception_end = np.maximum.accumulate(np.append(-1, last[~is_term][order]))
        is_hit = is_term & (
            last
            > max_exception_end[
                np.searchsorted(first[~is_term][order], first, side="right")
            ]
        )
        text_idx = np.searchsorted(normalized.bounds, first[is_hit], side="right") - 1
        return TermMatches(text_idx, entry_idx[is_hit], first[is_hit], last[is_hit])


def _normalize_char(char: str) -> int:
    if unicodedata.category(char) in ("Cf", "Mn"):
        return _INVISIBLE
    normalized = unicodedata.normalize("NFKC", char)
    normalized = (normalized if len(normalized) == 1 else char).lower()[0]
    is_word_char = (
        normalized in SYMBOL_TO_LETTER or unicodedata.category(normalized)[0] in "LMN"
    )
    return ord(_CHAR_TO_LATIN.get(normalized, normalized)) if is_word_char else _SPACE


def _replace_symbols(code_points: np.ndarray) -> None:
    """Replace mid-word symbols and a word-initial ``$`` with letters, and other symbols with spaces, in place."""
    positions = np.flatnonzero(
        (code_points > _SPACE) & (code_points <= ord(max(SYMBOL_TO_LETTER)))
    )
    positions = positions[
        np.isin(code_points[positions], [ord(symbol) for symbol in SYMBOL_TO_LETTER])
    ]
    symbols = code_points[positions]
    is_run_start = run_start_mask(positions - np.arange(len(positions)))
    run_idx = np.cumsum(is_run_start) - 1
    first = positions[is_run_start][run_idx]
    last = positions[np.roll(is_run_start, -1)][run_idx]
    is_letter = (code_points[last + 1] > _SPACE) & (
        (code_points[first - 1] > _SPACE) | (positions == last) & (symbols == ord("$"))
    )
    code_points[positions] = _SPACE
    for symbol, letter in SYMBOL_TO_LETTER.items():
        code_points[positions[is_letter & (symbols == ord(symbol))]] = ord(letter)


def _drop_code_points(
    code_points: np.ndarray, starts: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(drop_mask)
    return (
        (code_points[~drop_mask], starts - np.searchsorted(positions, starts))
        if len(positions)
        else (code_points, starts)
    )
