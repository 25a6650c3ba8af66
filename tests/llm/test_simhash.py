"""Tests for SimHash fingerprints and near-duplicate clusters, checked against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from stockcast.llm.queries import near_duplicates
from stockcast.llm.simhash import (
    _choose_cell_masks,
    _build_tile_pairs,
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash,
)
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents, generate_text


def fingerprint(text, width=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(shingles))) for bits in bit_columns
        ),
        2,
    )


def classes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def links(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "A b\tC",
        "a\x0bb\x0cc\rd",
        "ÄB äb\xa0c d e",
        "a b c d e",
        "x y " * 40_000,
    ]
    actual = collect_by_id(
        documents(spark, texts).withColumn("print", simhash()), "print"
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "cell_size"),
    [(4, 2048, 10**6), (4, 8, 50), (6, 5, 10**6), (0, 4, 9)],
)
def test_tile_and_cell_partitioning_preserves_connected_components(
    spark, radius, tile_size, cell_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        # About a third form a dense cluster around one fingerprint; the rest form chains.
        base = fingerprints[2] if rng.random() < 1 / 3 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(
        fingerprints_df, radius, tile_size, cell_size
    ).collect()
    assert classes(fingerprints, edges) == classes(
        fingerprints, links(fingerprints, radius)
    )


@pytest.mark.parametrize("cells", [1, 100, 10**5, 10**7, 10**9])
def test_any_four_bit_difference_is_disjoint_from_some_mask(cells):
    masks = _choose_cell_masks(4, cells)
    rng = random.Random(0)
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


def test_tiles_with_distant_popcounts_are_not_paired(spark):
    tile_counts_df = spark.createDataFrame(
        [(0, 10, 2), (0, 14, 1), (0, 19, 1), (1, 10, 1)],
        "cell long, ones int, tiles long",
    )
    pairs = [
        (tuple(a), tuple(b)) for a, b in _build_tile_pairs(tile_counts_df, 4).collect()
    ]
    assert len(pairs) == 8
    assert {pair for pair in pairs if pair[0] != pair[1]} == set(
        combinations([(0, 10, 0), (0, 10, 1), (0, 14, 0)], 2)
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = generate_text("original", 3000)
    duplicate_rows = [(43, text), (41, text + " ka"), (42, text.upper()), (None, text)]
    deduplicated_rows = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + duplicate_rows)
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == sorted(
        map(str, [*range(12), 20, *range(23, 29), 28, 41, None])
    )


def test_query_matches_brute_force(spark, corpus, stored):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"]) for row in stored(corpus, "documents")
    }
    min_id_by_fingerprint = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = classes(min_id_by_fingerprint, links(min_id_by_fingerprint, 4))
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(map(min_id_by_fingerprint.get, components[value])),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(map(tuple, near_duplicates(spark, corpus).collect())) == sorted(
        expected
    )
