"""Split texts into passages using mod-minimizers, so identical windows always fall in passages with the same anchor.

A window is a fixed-length byte string. Its anchor (minimizer) is a substring a little over half as long, whose offset
depends only on the window's content. Consecutive windows usually share an anchor and are grouped into one passage. See
Groot Koerkamp and Pibiri, "The mod-minimizer: a simple and efficient sampling algorithm for long k-mers", WABI 2024.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stockcast.llm.arrays import sliding_uint64, mix, run_start_mask

WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passages(NamedTuple):
    """Per-passage arrays: ``text`` index, ``start`` offset in the data, number of ``windows`` and ``anchor`` hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def split_passages(data: np.ndarray, offsets: np.ndarray, length: int) -> Passages:
    """Assign each window of ``length`` bytes that lies within a single text to exactly one passage."""
    words = sliding_uint64(data)
    n_candidates = (length - 7) // 2
    anchor_positions = _find_anchor_positions(
        words, max(len(data) - length + 1, 0), n_candidates
    )
    window_stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.append(run_start_mask(anchor_positions), True)
    is_boundary[
        np.minimum(np.concatenate([offsets, window_stops]), len(anchor_positions))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    within_text = boundaries[:-1] < window_stops[text_idx]

    starts = boundaries[:-1][within_text]
    last_word_offset = length - n_candidates + 1 - 8
    hashes = np.zeros(len(starts), np.uint64)
    anchor_starts = anchor_positions[starts]
    for word_offset in (*range(0, last_word_offset, 8), last_word_offset):
        hashes = mix(hashes ^ words[anchor_starts + word_offset])
    return Passages(
        text_idx[within_text],
        starts,
        np.diff(boundaries)[within_text],
        hashes.view(np.int64),
    )


def _find_anchor_positions(
    words: np.ndarray, n_windows: int, n_candidates: int
) -> np.ndarray:
    """Return each window's anchor start: at the offset of its minimum-hash 8-byte word, modulo ``n_candidates``."""
    positions = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, WINDOW_BATCH_SIZE):
        stop = min(start + WINDOW_BATCH_SIZE, n_windows)
        min_hashes = (
            words[start : stop + 2 * n_candidates - 1] * _HASH_MULTIPLIER
            & ~_POSITION_MASK
        )
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        width = 1
        while step := min(width, 2 * n_candidates - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        min_positions = (min_hashes & _POSITION_MASK).astype(np.int32)
        wraps = min_positions >= np.arange(
            n_candidates, n_candidates + stop - start, dtype=np.int32
        )
        positions[start:stop] = min_positions + start - wraps * np.int32(n_candidates)
    return positions
