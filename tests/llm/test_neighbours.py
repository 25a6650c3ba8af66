"""Tests for approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from stockcast.llm import neighbours
from stockcast.llm.neighbours import NeighbourSearchConfig, find_nearest_neighbours
from stockcast.llm.queries import similar_vectors
from stockcast.llm.queries_sql import EXACT_NEIGHBOURS


def make_clustered_vectors(count, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((40, 48))
    return (
        centres[rng.integers(40, size=count)]
        + spread * rng.standard_normal((count, 48))
    ) * 7


@pytest.mark.parametrize("spread", [0.05, 1.0, 100.0])
def test_recall_across_multiple_shards_and_blocks(spark, spread):
    embeddings = make_clustered_vectors(3000, spread)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "embedding": list(embeddings)})
    )
    config = NeighbourSearchConfig(shard_size=1000, block_size=60)
    results = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, config
    ).collect()
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(expected)
    assert [row.score for row in results] == pytest.approx(
        [cosines[r.query_id, r.vec_id] for r in results], abs=1e-12
    )


def test_verifies_only_colliding_candidates(monkeypatch):
    shard = pa.table(
        {
            "id": np.arange(4000),
            "vector": list(make_clustered_vectors(4000, 0.5)),
            "length": [48] * 4000,
        }
    )
    candidate_counts = []
    original_best = neighbours._best
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda ids, *args: candidate_counts.append(len(ids))
        or original_best(ids, *args),
    )
    neighbours._search_shard(
        shard[:50], shard, 5, NeighbourSearchConfig(), exclude_own=True
    )
    assert sum(candidate_counts) < 0.05 * 50 * 4000


@pytest.mark.parametrize(
    "count, projections", [(1, 1), (255, 255), (256, 256), (3000, 96)]
)
def test_collision_counts_match_brute_force_at_every_radius(count, projections):
    table = pa.table(
        {"id": np.arange(count), "vector": list(make_clustered_vectors(count, 1.0))}
    )
    points = neighbours._ScaledVectors(
        table, np.random.default_rng(0).standard_normal((projections, 48))
    )
    index = neighbours._ProjectionIndex(points, threshold=1)
    centre = points.projected[:, 0]
    collisions = np.zeros(count, np.min_scalar_type(projections))
    windows = index._windows(centre, 0)
    for radius in (0.001, 0.01, 0.5, 0.501, 2, 50):
        next_windows = index._windows(centre, radius)
        collisions = index._widen(collisions, windows, next_windows)
        windows = next_windows
        in_window = (
            np.abs(points.projected - centre[:, None]) < neighbours.REACH * radius
        )
        assert collisions.tolist() == in_window.sum(axis=0).tolist()


@pytest.mark.parametrize("length", [7, 47])
def test_identical_vectors_tie_exactly_and_ids_are_deduplicated(length):
    embeddings = make_clustered_vectors(3000, 1.0)[:, :length]
    embeddings[::3] = embeddings[0]
    shard = pa.table(
        {"id": np.arange(3000), "vector": list(embeddings), "length": [length] * 3000}
    )
    results = neighbours._search_shard(
        shard[:1], shard, 5, NeighbourSearchConfig(), exclude_own=True
    )
    assert sorted(results["vec_id"].to_pylist()) == [3, 6, 9, 12, 15]
    ids, _ = neighbours._best(
        np.array([4, 4, 4, 2, 9]), np.array([0.9, 0.9, 0.8, 0.1, 0.2]), 2
    )
    assert ids.tolist() == [4, 9]


def test_handles_ties_and_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 2.0]),
        (3, [2.0, 2.0]),
        (3, [2.0, 2.0]),
        (4, [-1e300, 0.0]),
        (5, [0.0, 1e-300]),
    ]
    rows += [(0, [1.0, 0.0]), (6, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 10)),
        "vec_id long, embedding array<double>",
    )
    results = sorted(
        find_nearest_neighbours(
            vectors_df.filter("vec_id NOT IN (3, 4, 5, 7)"), vectors_df, 5
        ).collect()
    )
    assert [row[:3] for row in results] == [(0, 1, 3), (0, 2, 7), (0, 3, 5), (0, 4, 4)]
    assert [row.score for row in results] == pytest.approx(
        [math.sqrt(0.5), math.sqrt(0.5), 0, -1]
    )


def test_query_meets_recall_target_with_exact_scores(spark, corpus, run_sql):
    expected = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in run_sql(EXACT_NEIGHBOURS).to_pylist()
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in similar_vectors(spark, corpus).collect()
    }
    hits = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert [actual[pair] for pair in hits] == pytest.approx(
        [expected[pair] for pair in hits], abs=1e-12
    )
