"""Tests for benchmark decontamination, checked against a reference edit distance implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockcast.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from stockcast.llm.edit_index import (
    EditIndex,
    find_closest_match,
    compute_embedding_keys,
)
from stockcast.llm.queries import benchmark_leaks
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents, generate_text

BENCHMARK_ITEMS = [generate_text(f"item{i}", 8 + 2 * i) for i in range(40)]


def min_edit_distances(item, text):
    """Return, for each end offset in the text, the minimum edit distance from the item to a substring ending there."""
    row = [0] * (len(text) + 1)
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != item_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = generate_text(rng.random(), 1)
        words[pos : pos + 1] = rng.choice([[new_word], [words[pos], new_word], []])
    return " ".join(words)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_closest_match_has_minimum_edit_distance(item, text):
    distances = min_edit_distances(item, text)
    assert find_closest_match(item, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_key_collision_rate_decreases_with_edit_distance():
    original = np.arange(1, 61)
    windows = [
        original,
        original,
        np.delete(original, 20),
        np.delete(original, range(3, 40, 5)),
        original + 100,
    ]
    starts = 40 * np.arange(len(windows))
    keys = compute_embedding_keys(
        np.concatenate([window[:40] for window in windows]),
        starts,
        starts + 40,
        40,
        500,
    )
    identical, one_edit, many_edits, unrelated = (keys[:, 1:] == keys[:, :1]).mean(
        axis=0
    )
    assert (
        identical == 1
        and 0.5 < one_edit < 1
        and 0 < many_edits < one_edit / 2
        and unrelated == 0
    )


def test_finds_edited_leaks_at_target_recall_with_exact_distances():
    rng = random.Random(0)
    item_ids = list(range(40)) * 10
    leaks = [
        apply_random_edits(
            BENCHMARK_ITEMS[item_id], len(BENCHMARK_ITEMS[item_id].split()) // 5, rng
        )
        for item_id in item_ids
    ]
    texts = [
        f" {leak} ".join(
            generate_text(rng.random(), rng.choice([0, 30])) for _ in range(2)
        )
        for leak in leaks
    ]
    results = (
        EditIndex(pa.array(range(40)), pa.array(BENCHMARK_ITEMS), 0.2, 0.95, 6)
        .search(pa.array(texts))
        .to_pylist()
    )
    assert sum(map(bool, results)) >= 0.95 * len(texts)
    for item_id, text, matches in zip(item_ids, texts, results):
        for match in matches:
            item_words = BENCHMARK_ITEMS[item_id].split()
            text_words = text.split()
            span = text_words[match["first_word"] :][: match["n_words"]]
            assert match["item_id"] == item_id
            assert (
                match["edits"]
                == min(min_edit_distances(item_words, text_words))
                == min(min_edit_distances(item_words, span))
            )


def test_long_item_matches_only_within_edit_threshold():
    item = generate_text("essay", 5000)
    words = item.split()
    texts = [
        f"{generate_text(1, 99)} {apply_random_edits(item, 950, random.Random(0))}",
        " ".join(words[900:]),
        " ".join(words[1100:]),
    ]
    results = (
        EditIndex(pa.array([7]), pa.array([item]), 0.2, 0.95, 6)
        .search(pa.array(texts))
        .to_pylist()
    )
    assert list(map(len, results)) == [1, 1, 0]
    assert results[1] == [
        {"item_id": 7, "first_word": 0, "n_words": 4100, "edits": 900}
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 7000])
def test_finds_all_verbatim_leaks_without_false_positives(spark, index_bytes):
    first_half = BENCHMARK_ITEMS[30].split()[:34]
    second_half = BENCHMARK_ITEMS[30].split()[34:]
    texts = [
        f"{generate_text(i, 50)} {item} {generate_text(-i, 9)}"
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    texts += [
        ",\n".join(BENCHMARK_ITEMS[3].upper().split()),
        f"{BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[2]} {generate_text(1, 500)} {BENCHMARK_ITEMS[9]}",
    ]
    texts += [
        " ".join(first_half),
        " ".join(second_half),
        " ".join(reversed(BENCHMARK_ITEMS[20].split())),
        generate_text("clean", 5000),
    ]
    items_df = benchmark(spark, list(enumerate(BENCHMARK_ITEMS)))
    leaks_df = find_leaks(
        documents(spark, texts), items_df, LeakSearchConfig(index_bytes=index_bytes)
    )
    leaked_ids = [
        [leak["item_id"] for leak in doc_leaks]
        for _, doc_leaks in sorted(collect_by_id(leaks_df, "leaks").items())
    ]
    assert leaked_ids == [[item_id] for item_id in range(40)] + [
        [3],
        [2, 9],
        [],
        [],
        [],
        [],
    ]


def test_handles_edge_case_rows_and_items(spark):
    items = [
        (1, BENCHMARK_ITEMS[5]),
        (1, BENCHMARK_ITEMS[5]),
        (None, BENCHMARK_ITEMS[6]),
        (2, None),
        (3, ""),
    ]
    items += [(4, "ka"), (5, "? " * 9), (6, "la " * 9)]
    contaminated_rows = [
        (50, f"{generate_text('long', 150_000)} {BENCHMARK_ITEMS[5]}"),
        (None, BENCHMARK_ITEMS[6]),
        (51, "la " * 5000),
    ]
    clean_rows = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows), benchmark(spark, items)
    ).collect()
    assert sorted(map(tuple, clean_rows), key=str) == sorted(EDGE_CASE_ROWS, key=str)
    assert (
        drop_contaminated(
            documents(spark, contaminated_rows), benchmark(spark, [])
        ).count()
        == 3
    )


def test_query_finds_documents_containing_benchmark_items(spark, corpus, stored):
    def tokenize(text):
        return [
            word
            for token in (text or "").lower().split()
            if (word := "".join(filter(str.isalnum, token)))
        ]

    items = [
        item_words
        for row in stored(corpus, "benchmark")
        if (item_words := tokenize(row["text"]))
    ]
    expected = {}
    for row in stored(corpus, "documents"):
        doc_words = tokenize(row["text"])
        vocabulary = set(doc_words)
        candidates = [
            item
            for item in items
            if sum(word not in vocabulary for word in item) <= len(item) // 5
        ]
        expected[row["doc_id"]] = sum(
            min(min_edit_distances(item, doc_words)) <= len(item) // 5
            for item in candidates
        )
    assert collect_by_id(benchmark_leaks(spark, corpus), "n_items") == expected and any(
        expected.values()
    )
