"""Locality-sensitive hashing (LSH) index for approximate substring search under word-level edit distance.

The CGK embedding is a random walk over a window: each step emits the current word, then advances or stays based on a
hash bit of the step and the word. Walks over similar windows resynchronize after an edit, so a small edit distance
maps to a small Hamming distance. A few sampled coordinates of an embedding form a hash key, and independent repetitions
raise the collision probability of a true match. See Chakraborty, Goldenberg and Koucký, "Streaming algorithms for
embedding and computing edit distance in the low distance regime", STOC 2016, and Zhang and Zhang, "EmbedJoin:
efficient edit similarity joins via embeddings", KDD 2017.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from stockcast.llm.words import tokenize

# Walks diverge as edits accumulate, so longer items are split into sections. By the pigeonhole principle, any match has
# a section with at most its proportional share of the edits. Items within the limit are indexed as a single section.
MAX_SECTION_WORDS = 96
# Sections whose lengths are within this ratio share a window width, the length of the shortest.
LENGTH_RATIO = 1.25
SAMPLED_COORDINATES = 4
CALIBRATION_TRIALS = 400
MAX_REPETITIONS = 4096
WALK_BATCH_SIZE = 2**16
MAX_TRIGRAM_BITS = 25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Word IDs start at 1. Out-of-vocabulary words can never match, so they all share one ID.
_UNKNOWN_WORD_ID = 0


def compute_embedding_keys(
    word_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    repetitions: int,
) -> np.ndarray:
    """Hash the sampled coordinates of each window's CGK embedding, returning one row of keys per repetition."""
    n_steps = 2 * width
    rep_ids = np.arange(repetitions)
    sampled_steps = mix(np.arange(repetitions * SAMPLED_COORDINATES)).reshape(
        repetitions, -1
    ) % np.uint64(n_steps)
    is_sampled = np.zeros((n_steps, repetitions), bool)
    is_sampled[sampled_steps, rep_ids[:, None]] = True
    word_ids = np.concatenate([word_ids, np.zeros(n_steps, word_ids.dtype)]).astype(
        np.uint64
    )
    row_offsets = len(word_ids) * rep_ids[:, None]
    cursors = row_offsets + starts
    keys = np.repeat(mix(rep_ids)[:, None], len(starts), axis=1)
    for step in range(n_steps):
        if step % 64 == 0:
            random_bits = (
                mix(word_ids ^ mix(rep_ids << 32 | step)[:, None])
                .view(np.int64)
                .ravel()
            )
        sampled_reps = np.flatnonzero(is_sampled[step])
        positions = cursors[sampled_reps] - row_offsets[sampled_reps]
        keys[sampled_reps] = (
            keys[sampled_reps] + word_ids[positions] * (positions < ends)
        ) * _HASH_MULTIPLIER
        cursors += random_bits[cursors] >> step % 64 & 1
    return keys


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring of the text, and the first such match's end.

    See Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming", JACM 1999.
    """
    match_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq_mask = match_masks.get(symbol, 0)
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


@dataclass(frozen=True)
class _LshTable:
    """Sorted LSH ``keys`` for ``sections`` sharing a window ``width``; ``edits`` is the longest one's edit budget."""

    width: int
    edits: int
    repetitions: int
    keys: np.ndarray
    sections: np.ndarray

    def collisions(
        self, word_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the distinct (section, window start) pairs that share a hash key, one pair per column."""
        # Pass only the words covered by a window, since random bits are generated for every word and repetition.
        covered = np.unique(concat_ranges(starts, ends - starts))
        local_starts = np.searchsorted(covered, starts)
        keys = compute_embedding_keys(
            word_ids[covered],
            local_starts,
            local_starts + ends - starts,
            self.width,
            self.repetitions,
        ).ravel()
        bucket_starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
        counts = (
            np.searchsorted(self.keys, keys[hits], side="right") - bucket_starts[hits]
        )
        pairs = self.sections[concat_ranges(bucket_starts[hits], counts)] * len(
            word_ids
        ) + np.repeat(starts[hits % len(starts)], counts)
        return np.stack(np.divmod(np.unique(pairs), len(word_ids)))


class EditIndex:
    """Index for finding items that occur in a text with at most ``max_edit_rate`` word edits per item word."""

    def __init__(
        self,
        ids: pa.Array,
        texts: pa.Array,
        max_edit_rate: float,
        recall: float,
        min_words: int,
    ) -> None:
        words = tokenize(texts)
        self.ids = ids
        self.vocabulary = words.vocabulary
        self.bounds = words.bounds
        self.symbols = words.codes + 1
        self.lengths = np.diff(words.bounds)
        self.max_edit_rate = max_edit_rate
        self.trigram_bits = min(
            (64 * len(self.symbols) + 1).bit_length(), MAX_TRIGRAM_BITS
        )
        self.has_trigram = np.zeros(2**self.trigram_bits, bool)
        self.has_trigram[self._trigrams(self.symbols)] = True

        n_sections = np.where(
            self.lengths >= min_words, -(-self.lengths // MAX_SECTION_WORDS), 0
        )
        self.section_items = item_idx = offsets_to_row_indices(
            lengths_to_offsets(n_sections)
        )
        section_idx = concat_ranges(np.zeros_like(n_sections), n_sections)
        self.section_offsets, ends = (
            idx * self.lengths[item_idx] // n_sections[item_idx]
            for idx in (section_idx, section_idx + 1)
        )
        sizes = ends - self.section_offsets
        remaining = np.arange(len(item_idx))
        self.tables = []
        while len(remaining):
            in_group = sizes[remaining] < LENGTH_RATIO * sizes[remaining].min()
            self.tables.append(
                self._table(remaining[in_group], sizes[remaining[in_group]], recall)
            )
            remaining = remaining[~in_group]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return one list per text with the closest match of each item found in it."""
        words = tokenize(texts)
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        )[words.codes]
        best_matches = {}
        for text_idx, item_idx, start, end in self._regions(word_ids, words.bounds):
            pattern = self.symbols[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            region = word_ids[start:end].tolist()
            edits, match_end = find_closest_match(pattern, region)
            if edits <= self._edits(len(pattern)):
                match_length = find_closest_match(
                    pattern[::-1], region[:match_end][::-1]
                )[1]
                match = (
                    edits,
                    start + match_end - match_length - words.bounds[text_idx],
                    match_length,
                )
                best_matches[text_idx, item_idx] = min(
                    best_matches.get((text_idx, item_idx), match), match
                )
        rows = np.array(
            [(*pair, *match) for pair, match in sorted(best_matches.items())], np.int64
        ).reshape(-1, 5)
        text_idx, item_idx, edits, first_word, n_words = rows.T.copy()
        leaks = to_struct_array(
            item_id=self.ids.take(item_idx),
            first_word=first_word,
            n_words=n_words,
            edits=edits,
        )
        return to_list_array(leaks, text_idx, len(texts))

    def _regions(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, item index, start, end) for the region around each cluster of colliding windows."""
        trigram_cumsum = lengths_to_offsets(self.has_trigram[self._trigrams(word_ids)])
        pairs = [np.empty((2, 0), np.int64)]
        for table in self.tables:
            starts, ends = _find_candidate_windows(trigram_cumsum, bounds, table)
            batch_size = math.ceil(WALK_BATCH_SIZE / table.repetitions)
            for offset in range(0, len(starts), batch_size):
                pairs.append(
                    table.collisions(
                        word_ids,
                        starts[offset : offset + batch_size],
                        ends[offset : offset + batch_size],
                    )
                )
        section_idx, start = np.hstack(pairs)
        text_idx = np.searchsorted(bounds, start, side="right") - 1
        candidates = [
            text_idx,
            self.section_items[section_idx],
            start - self.section_offsets[section_idx],
        ]
        text_idx, item_idx, start = np.unique(candidates, axis=1)
        item_length = self.lengths[item_idx]
        is_cluster_start = run_start_mask(item_idx, text_idx) | (
            start - np.roll(start, 1) > 3 * item_length
        )
        region_start = np.maximum(start - item_length, bounds[text_idx])
        region_end = np.minimum(start + 2 * item_length, bounds[text_idx + 1])
        return zip(
            text_idx[is_cluster_start],
            item_idx[is_cluster_start],
            region_start[is_cluster_start],
            region_end[np.roll(is_cluster_start, -1)],
        )

    def _edits(self, length: int) -> int:
        return int(length * self.max_edit_rate + 1e-9)

    def _trigrams(self, word_ids: np.ndarray) -> np.ndarray:
        """Hash the word trigram starting at each position."""
        padded = np.append(word_ids, [_UNKNOWN_WORD_ID, _UNKNOWN_WORD_ID]).astype(
            np.uint64
        )
        hashes = (
            (padded[:-2] * _HASH_MULTIPLIER + padded[1:-1]) * _HASH_MULTIPLIER
            + padded[2:]
        ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.trigram_bits)).view(np.int64)

    def _table(
        self, sections: np.ndarray, sizes: np.ndarray, recall: float
    ) -> _LshTable:
        width = int(sizes.min())
        starts = (
            self.bounds[self.section_items[sections]] + self.section_offsets[sections]
        )
        repetitions = self._repetitions(starts, sizes, recall)
        batches = np.array_split(
            starts, math.ceil(len(starts) * repetitions / WALK_BATCH_SIZE)
        )
        keys = np.hstack(
            [self._section_keys(batch, width, repetitions) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        return _LshTable(
            width,
            self._edits(sizes.max()),
            repetitions,
            keys[order],
            sections[order % len(sections)],
        )

    def _section_keys(
        self, starts: np.ndarray, width: int, repetitions: int
    ) -> np.ndarray:
        local_starts = width * np.arange(len(starts))
        word_ids = self.symbols[concat_ranges(starts, np.full(len(starts), width))]
        return compute_embedding_keys(
            word_ids, local_starts, local_starts + width, width, repetitions
        )

    def _repetitions(self, starts: np.ndarray, sizes: np.ndarray, recall: float) -> int:
        """Return the fewest repetitions that reach the target recall on sections given the maximum random edits."""
        rng = np.random.default_rng(width := int(sizes.min()))
        starts, sizes = rng.choice(
            np.stack([starts, sizes]), CALIBRATION_TRIALS, axis=1
        )
        variants = [
            _apply_random_edits(self.symbols[start : start + n], self._edits(n), rng)[
                :width
            ]
            for start, n in zip(starts, sizes)
        ]
        bounds = lengths_to_offsets(np.array([len(variant) for variant in variants]))
        repetitions = 64
        while repetitions <= MAX_REPETITIONS:
            keys = compute_embedding_keys(
                np.concatenate(variants), bounds[:-1], bounds[1:], width, repetitions
            )
            is_collision = keys == self._section_keys(starts, width, repetitions)
            recall_curve = np.logical_or.accumulate(is_collision).mean(axis=1)
            if recall_curve[-1] >= recall:
                return int(np.searchsorted(recall_curve, recall)) + 1
            repetitions *= 2
        raise ValueError(
            f"a recall of {recall} is out of reach at this edit rate for items of {width} words"
        )


def _find_candidate_windows(
    trigram_cumsum: np.ndarray, bounds: np.ndarray, table: _LshTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of windows that could begin a match, given the cumulative count of indexed trigrams.

    Each edit changes at most three trigrams, so skipping windows below the resulting minimum count loses no matches.
    """
    lookahead = max(table.width + table.edits - 2, 0)
    min_shared = table.width - 2 - 3 * table.edits
    starts = np.flatnonzero(
        np.pad(trigram_cumsum, (0, lookahead), "edge")[lookahead:-1]
        - trigram_cumsum[:-1]
        >= min_shared
    )
    text_ends = bounds[np.searchsorted(bounds, starts, side="right")]
    is_candidate = (
        trigram_cumsum[np.clip(text_ends - 2, starts, starts + lookahead)]
        - trigram_cumsum[starts]
        >= min_shared
    )
    return (
        starts[is_candidate],
        np.minimum(starts + table.width, text_ends)[is_candidate],
    )


def _apply_random_edits(
    word_ids: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with ``n_edits`` random word substitutions, insertions and deletions."""
    edited = word_ids.tolist()
    for pos in sorted(rng.choice(len(edited), n_edits, replace=False), reverse=True):
        edited[pos : pos + 1] = (
            [_UNKNOWN_WORD_ID],
            [_UNKNOWN_WORD_ID, edited[pos]],
            [],
        )[rng.integers(3)]
    return np.array(edited)
