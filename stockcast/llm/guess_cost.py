"""Estimate how hard a value is to guess, as the cost in bits of its minimum-cost segmentation into patterns.

See Wheeler, "zxcvbn: low-budget password strength estimation", USENIX Security 2016.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 24
MAX_REPEAT_PERIOD = 16
# Fixed cost per segment, for encoding its pattern type and end position.
SEGMENT_BITS = 3.0

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: complex(column + row / 2, row)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
# Map leetspeak digits and symbols back to letters.
_LEET_TRANSLATION = str.maketrans("013457@$!", "oieastasi")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [(re.compile(_YEAR), math.log2(200))] + [
    (re.compile("[-/._]?".join(parts)), math.log2(3 * 5 * 366 * n_years))
    for year, n_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for parts in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
]


class Segment(NamedTuple):
    """A span from ``start`` to ``end`` matched by one ``pattern``; ``bits`` is the cumulative cost up to ``end``."""

    bits: float
    start: int
    end: int
    pattern: str


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation, given the one-based rank of each dictionary word. Runs in linear time."""
    best = [
        Segment(0.0 if end == 0 else math.inf, 0, end, "")
        for end in range(len(value) + 1)
    ]
    active_runs: dict[tuple[str, int], tuple[float, int]] = {}
    for pos in range(len(value)):
        base_bits = best[pos].bits + SEGMENT_BITS
        for pattern, end, bits in match_words_and_dates(value, pos, ranks):
            best[end] = min(best[end], Segment(base_bits + bits, pos, end, pattern))
        next_runs = {}
        for run_key, start_bits, extend_bits in match_open_ended_patterns(value, pos):
            bits, start = active_runs.get(run_key, (math.inf, pos))
            next_runs[run_key] = bits, start = min(
                (bits + extend_bits, start), (base_bits + start_bits, pos)
            )
            best[pos + 1] = min(
                best[pos + 1], Segment(bits, start, pos + 1, run_key[0])
            )
        active_runs = next_runs

    segments, end = [], len(value)
    while end:
        segments.append(best[end])
        end = best[end].start
    return segments[::-1]


def match_words_and_dates(
    value: str, start: int, ranks: Mapping[str, int]
) -> Iterator[tuple[str, int, float]]:
    """Yield (pattern name, end, cost in bits) for each dictionary word and date that begins at ``start``."""
    for end in range(start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1):
        token = value[start:end]
        lowered = token.lower()
        word = lowered if lowered in ranks else lowered.translate(_LEET_TRANSLATION)
        if word in ranks:
            common_case_bits = {token.upper(): 1, token.capitalize(): 1, lowered: 0}
            case_bits = common_case_bits.get(token, len(word))
            yield "word", end, math.log2(ranks[word]) + case_bits + sum(
                a != b for a, b in zip(lowered, word)
            )
    for date_regex, bits in _DATE_PATTERNS if value[start].isdigit() else ():
        if match := date_regex.match(value, start):
            yield "date", match.end(), bits


def match_open_ended_patterns(
    value: str, pos: int
) -> Iterator[tuple[tuple[str, int], float, float]]:
    """Yield each open-ended pattern matching the character at ``pos``, with the bits to start and to extend a run."""
    char = value[pos]
    cardinality = (
        10
        if char.isdigit()
        else 100 if not char.isascii() else 26 if char.isalpha() else 33
    )
    yield ("brute force", 0), math.log2(cardinality), math.log2(cardinality)

    for period in range(1, min(pos, MAX_REPEAT_PERIOD) + 1):
        if char == value[pos - period]:
            yield ("repeat", period), 4 + math.log2(period), 0.0

    if char in _KEY_POSITIONS:
        direction = _keyboard_direction(value, pos)
        prev_direction = _keyboard_direction(value, pos - 1)
        yield ("keyboard", 0), math.log2(len(_KEY_POSITIONS)), (
            math.inf
            if direction is None
            else 0.5 if direction == prev_direction else 3.0
        )


def _keyboard_direction(value: str, pos: int) -> complex | None:
    """Return the direction from the previous key to the key at ``pos``, or None if they are not adjacent."""
    if pos > 0 and value[pos] in _KEY_POSITIONS and value[pos - 1] in _KEY_POSITIONS:
        direction = _KEY_POSITIONS[value[pos]] - _KEY_POSITIONS[value[pos - 1]]
        if 0 < abs(direction) < 1.5:
            return direction
    return None
