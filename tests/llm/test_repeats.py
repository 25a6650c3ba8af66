"""Tests for repeated substring removal and suffix arrays, checked against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast.llm import repeats
from stockcast.llm.passages import split_passages
from stockcast.llm.queries import repeat_removal
from stockcast.llm.repeats import remove_repeats
from stockcast.llm.suffix_array import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab" * 9, b"\xff"]), max_size=120
).map(b"".join)


def remove_repeats_brute_force(rows, length):
    """Return the retained bytes and removed spans for each ``(doc_id, text)`` row, keyed by ``doc_id``."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\x01" * length
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", removed_mask)
        ]
        result[doc_id] = (
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
            spans,
        )
    return result


def run_remove_repeats(spark, rows, *args, **kwargs):
    cleaned_rows = (
        remove_repeats(documents(spark, rows), *args, **kwargs).toArrow().to_pylist()
    )
    return {row["doc_id"]: (row["kept"], row["removed"]) for row in cleaned_rows}


@settings(deadline=None)
@given(
    REPETITIVE_BYTES_STRATEGY | st.binary(max_size=300),
    st.sampled_from([3, 20, 10_000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        min(len(os.path.commonprefix([text[a:], text[b:]])), limit)
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


@given(
    st.lists(
        st.dictionaries(
            st.binary(min_size=1, max_size=1), st.integers(0, 99), min_size=1
        ),
        min_size=1,
    )
)
def test_merge_runs_deduplicates_strings_keeping_earliest_position(position_maps):
    runs = [
        SortedRun(
            np.array(sorted(positions), "S1"),
            np.array([positions[key] for key in sorted(positions)]),
        )
        for positions in position_maps
    ]
    strings = sorted(set().union(*position_maps))
    merged = merge_runs(runs)
    assert merged.strings.tobytes() == b"".join(strings)
    assert merged.places.tolist() == [
        min(positions[key] for positions in position_maps if key in positions)
        for key in strings
    ]


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY, min_size=1, max_size=4),
    st.sampled_from([16, 17, 41]),
)
def test_passages_cover_each_window_once_and_equal_windows_share_anchor(texts, length):
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    passages = split_passages(np.frombuffer(data, np.uint8), bounds, length)
    windows = [
        (start + offset, anchor)
        for _, start, count, anchor in zip(*passages)
        for offset in range(count)
    ]
    assert [start for start, _ in windows] == [
        i for a, b in zip(bounds, bounds[1:]) for i in range(a, b - length + 1)
    ]
    anchors = {}
    assert all(
        anchors.setdefault(data[start : start + length], anchor) == anchor
        for start, anchor in windows
    )


def test_repeat_removal_boundary_conditions(spark):
    min_length_text = generate_text(1, 40)[:100]
    results = run_remove_repeats(
        spark,
        [
            (5, f"<{min_length_text}>"),
            (2, f"[{min_length_text}]"),
            (6, f"({min_length_text[:99]})"),
            (7, min_length_text[:50]),
            (8, min_length_text[50:]),
            (9, "a" * 100),
            (10, "b" * 101),
            (11, min_length_text * 2),
        ],
    )
    assert results[5] == (b"<>", [{"start": 1, "end": 101}])
    assert all(not results[doc_id][1] for doc_id in (2, 6, 7, 8, 9))
    assert results[10] == (b"b", [{"start": 1, "end": 101}])
    assert results[11] == (b"", [{"start": 0, "end": 200}])


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 1 << 19), (100, 700), (17, 300)]
)
def test_matches_brute_force_for_any_shard_size(spark, length, shard_bytes):
    rng = random.Random(length)
    shared_texts = [
        generate_text(seed, num_words, lang)
        for seed, num_words, lang in [(1, 14, "xa"), (2, 30, "xc"), (3, 60, "xb")]
    ]

    def sample_fragment():
        text = rng.choice(
            [
                *shared_texts,
                shared_texts[0],
                generate_text(rng.random(), 12),
                "la " * rng.randint(1, 70),
            ]
        )
        return text[rng.randint(0, 9) : len(text) - rng.randint(0, 9)]

    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(0, 6))))
        for doc_id in rng.sample(range(-99, 900), 150)
    ]
    assert run_remove_repeats(
        spark, rows, length, shard_bytes=shard_bytes
    ) == remove_repeats_brute_force(rows, length)


def test_shard_merge_does_not_emit_unique_windows_of_near_duplicates(
    spark, monkeypatch
):
    text, rng = generate_text(1, 60), random.Random(0)
    rows = [
        (doc_id, f"{text[:150]}{rng.randbytes(6).hex()}{text[150:]}")
        for doc_id in range(400)
    ]
    original_merge = repeats._merge_shards
    output_ratios = []

    def merge_spy(windows, length):
        merged_df = original_merge(windows, length)
        output_ratios.append(merged_df.count() / windows.count())
        return merged_df

    monkeypatch.setattr(repeats, "_merge_shards", merge_spy)
    assert run_remove_repeats(
        spark, rows, shard_bytes=8000
    ) == remove_repeats_brute_force(rows, 100)
    assert 0 < output_ratios[0] < 0.2


def test_merge_ranges_subtracts_exclusions_at_any_position(spark):
    def make_ranges_df(*spans):
        return spark.createDataFrame([(1, 0, *span) for span in spans], repeats._RANGE)

    ranges_df = make_ranges_df((0, 5), (5, 9), (12, 13), (20, 30))
    exclusions_df = make_ranges_df(
        *((start, start + 1) for start in (0, 5, 8, 12, 23, 24))
    )
    remaining_ranges = (
        repeats._merge_ranges_per_document(ranges_df, without=exclusions_df)
        .first()
        .fresh
    )
    assert list(map(tuple, remaining_ranges)) == [(1, 5), (6, 8), (20, 23), (25, 30)]


def test_handles_edge_case_rows(spark):
    cleaned_rows = remove_repeats(make_edge_case_documents(spark)).collect()
    assert sorted(
        bytes(row.kept) for row in cleaned_rows if row.doc_id != 25
    ) == sorted(
        (text or "").encode() for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id != 25
    )
    assert [bytes(row.kept) for row in cleaned_rows if row.doc_id == 25] == [b"z"]


def test_null_id_sorts_last(spark):
    text = generate_text(1, 50)
    assert collect_by_id(
        remove_repeats(documents(spark, [(None, text), (7, text)])), "kept"
    ) == {None: b"", 7: text.encode()}


def test_query_matches_brute_force(spark, corpus, stored):
    texts = {row["doc_id"]: row["text"] for row in stored(corpus, "documents")}
    expected = {
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, spans) in remove_repeats_brute_force(
            texts.items(), 100
        ).items()
        for size in [len((texts[doc_id] or "").encode())]
    }
    assert set(map(tuple, repeat_removal(spark, corpus).collect())) == expected
