"""Build suffix arrays and longest common prefix (LCP) arrays and merge sorted runs, one text shard at a time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stockcast.llm.arrays import sliding_uint64, run_start_mask

# Two ranks and a position must fit in one integer, because sorting packed keys is much faster than an argsort.
MAX_TEXT_BYTES = 2**21 - 1
LANE_BYTES = 64


class SortedRun(NamedTuple):
    """Distinct ``strings`` in ascending order, with the position of each one's first occurrence in ``places``."""

    strings: np.ndarray
    places: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in an integer. Each later pass doubles the
    prefix length and sorts only the groups that are still tied. See Larsson and Sadakane, "Faster suffix sorting",
    TCS 2007.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    index_bits = size.bit_length()
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    prefix_len = (63 - index_bits) // symbol_bits
    symbols = np.concatenate([codes[text], np.zeros(prefix_len, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]

    # A group's rank is the 1-based position of its first suffix in the array; the empty suffix has rank 0.
    rank = np.zeros(size + 1, np.int32)
    starts = np.arange(size)
    positions = np.arange(1, size + 1, dtype=np.int32)
    while len(starts):
        keys <<= index_bits
        keys |= starts
        keys.sort()
        starts = keys & (2**index_bits - 1)
        is_group_start = run_start_mask(keys >> index_bits)
        rank[starts] = group_ranks = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        starts, positions = starts[tied], positions[tied]
        keys = group_ranks[tied].astype(np.int64) << index_bits | rank.take(
            starts + prefix_len, mode="clip"
        )
        prefix_len *= 2

    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:size] - 1] = np.arange(size)
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``limit`` bytes; 0 for the first.

    Suffixes are processed in text order, where the LCP drops by at most one byte per step, so each comparison
    resumes from there. To vectorize this, the text is split into lanes that advance in lockstep. See Kasai et al.,
    "Linear-time longest-common-prefix computation in suffix arrays", CPM 2001.
    """
    size = len(text)
    words = sliding_uint64(text).copy()
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(-(-size // LANE_BYTES), np.int64)
    for step in range(min(LANE_BYTES, size)):
        starts = np.arange(step, size, LANE_BYTES)
        prev_starts = predecessors[step::LANE_BYTES]
        lane_lcp = lane_lcp[: len(starts)]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            match_len = lane_lcp[active]
            diff = (
                words[starts[active] + match_len]
                ^ words[prev_starts[active] + match_len]
            )
            lane_lcp[active] = match_len = match_len + (
                np.bitwise_count((diff - np.uint64(1)) & ~diff) >> 3
            )
            active = active[(diff == 0) & (match_len < max_lcp[active])]
        lcp[step::LANE_BYTES] = lane_lcp = np.minimum(lane_lcp, max_lcp)
        lane_lcp = np.maximum(lane_lcp - 1, 0)
    return lcp[suffix_array]


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge sorted runs pairwise using binary search, keeping the earliest position of each duplicate string."""
    if len(runs) == 1:
        return runs[0]
    left = merge_runs(runs[: len(runs) // 2])
    right = merge_runs(runs[len(runs) // 2 :])
    indices = np.searchsorted(left.strings, right.strings)
    in_left = left.strings.take(indices, mode="clip") == right.strings
    positions = left.places.copy()
    np.minimum.at(positions, indices[in_left], right.places[in_left])
    insert_at = indices[~in_left]
    return SortedRun(
        np.insert(left.strings, insert_at, right.strings[~in_left]),
        np.insert(positions, insert_at, right.places[~in_left]),
    )
