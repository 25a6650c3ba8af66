"""Approximate nearest neighbour search by cosine similarity, using query-aware locality-sensitive hashing (LSH).

Each shard of the vectors is indexed as one sorted array per random projection. A query centres a window on its own
projection in each array and widens all windows as the search radius grows, which is equivalent to rehashing with
wider buckets. A vector that falls into enough windows becomes a candidate and is scored by exact cosine similarity.
The search stops when the top candidates lie within the radius. See Huang et al., "Query-aware locality-sensitive
hashing for approximate nearest neighbor search", VLDB 2015.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from stockcast.functions.formulas import to_aliased_columns
from stockcast.llm.arrays import concat_ranges

# Window half-width as a multiple of the radius, chosen so collisions are most informative for vectors near that radius.
REACH = 1.4
FIRST_RADIUS = 1 / 16
GROWTH = math.sqrt(2)
# Collision counts below this are too noisy a distance estimate for choosing the next radius.
FEWEST_COLLISIONS = 8
# Counting one new window entry costs about as much as checking this many positions against the window bounds.
ENTRY_COST = 40


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Index and search settings.

    Attributes:
        projections: Number of random projections. More projections are more selective, so fewer candidates are scored.
        recall: Minimum probability, for any data, that a vector within the search radius becomes a candidate.
        shard_size: Expected number of vectors per index shard.
        block_size: Expected number of queries per block. A task holds one shard and one block at a time.
        seed: Random seed for the projections.
    """

    projections: int = 96
    recall: float = 0.97
    shard_size: int = 8192
    block_size: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall < 1
            or not 1 <= self.projections <= 1000
            or min(self.shard_size, self.block_size) < 1
        ):
            raise ValueError(
                "recall must be between 0 and 1, projections from 1 to 1000, and sizes positive"
            )

    @property
    def threshold(self) -> int:
        """The highest collision threshold that meets ``recall`` at the search radius, from the binomial CDF."""
        p_collision = math.erf(REACH / math.sqrt(2))
        n = self.projections
        cdf = accumulate(
            math.comb(n, hits) * p_collision**hits * (1 - p_collision) ** (n - hits)
            for hits in range(n + 1)
        )
        return sum(probability <= 1 - self.recall for probability in cdf)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: NeighbourSearchConfig = NeighbourSearchConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_own: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity, with ties broken by the smaller ID. A query with fewer than ``k``
    candidates returns all of them. Only vectors of equal dimension are compared. Rows are ignored if the ID or vector
    is null, or the vector is zero or has a null or non-finite component. Duplicate IDs keep only their best score.

    Args:
        queries: Query rows, with an integer ID column and a vector column.
        vectors: Rows to search, with the same two columns. All of them are indexed.
        k: Number of neighbours per query.
        config: Index and search settings.
        key: Name of the ID column.
        vector: Name of the numeric array column.
        exclude_own: Whether to exclude the row with the query's own ID from its results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = math.ceil(vectors.count() / config.shard_size) or 1
    n_blocks = math.ceil(queries.count() / config.block_size) or 1
    vector_groups = _partition_vectors(
        vectors, key, vector, own=("shard", n_shards), every=("block", n_blocks)
    )
    query_groups = _partition_vectors(
        queries, key, vector, own=("block", n_blocks), every=("shard", n_shards)
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, config, exclude_own)

    candidates_df = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _partition_vectors(
    rows: DataFrame, key: str, vector: str, own: tuple[str, int], every: tuple[str, int]
):
    """Group valid rows by dimension, hash-partitioned on ``own`` and replicated to each ``every`` partition."""
    valid_df = rows.select(
        *to_aliased_columns(id=col(key).cast("long"), vector=col(vector))
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    partition_exprs = {
        own[0]: f"int(pmod(xxhash64(id), {own[1]}))",
        every[0]: f"explode(sequence(0, {every[1] - 1}))",
    }
    return valid_df.select(
        "*", *to_aliased_columns(length="size(vector)", **partition_exprs)
    ).groupBy("length", "shard", "block")


class _ScaledVectors:
    """Vectors sorted by ID, each scaled by a power of two to avoid overflow when squaring without changing cosines."""

    def __init__(self, rows: pa.Table, projection_matrix: np.ndarray) -> None:
        rows = rows.sort_by("id")
        values = (
            rows["vector"]
            .combine_chunks()
            .flatten()
            .cast(pa.float64(), safe=False)
            .to_numpy()
        )
        values = values.reshape(len(rows), -1)
        self.ids = rows["id"].to_numpy()
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.projected = projection_matrix @ (self.values / self.norms[:, None]).T


class _ProjectionIndex:
    """LSH index over one shard, with one sorted array per projection."""

    def __init__(self, points: _ScaledVectors, threshold: int) -> None:
        self.points, self.threshold = points, threshold
        order = np.argsort(points.projected, axis=1)
        # Offset the arrays into disjoint value ranges and concatenate them, so one binary search covers all of them.
        self.extent = np.abs(points.projected).max() + 1
        self.shifts = 3 * self.extent * np.arange(len(order))
        self.keys = (
            np.take_along_axis(points.projected, order, axis=1) + self.shifts[:, None]
        ).ravel()
        self.rows = order.ravel()
        # Each vector's position in each array. Only differences within an array matter, so integer wraparound is safe.
        self.places = np.empty(order.shape, np.min_scalar_type(len(points.ids)))
        np.put_along_axis(
            self.places, order, np.arange(order.size).reshape(order.shape), axis=1
        )

    def search(
        self, queries: _ScaledVectors, query_idx: int, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and cosine similarities of one query's top ``k`` vectors that meet the collision threshold."""
        points = self.points
        centre = queries.projected[:, query_idx]
        collisions = np.zeros(len(points.ids), np.min_scalar_type(len(centre)))
        visited = excluded.copy()
        ids, scores = np.empty(0, np.int64), np.empty(0)
        windows = self._windows(centre, 0)
        radius = FIRST_RADIUS
        while not visited.all():
            new_windows = self._windows(centre, radius)
            collisions = self._widen(collisions, windows, new_windows)
            windows = new_windows
            if (
                candidates := np.flatnonzero((collisions >= self.threshold) & ~visited)
            ).size:
                visited[candidates] = True
                # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
                cosines = np.einsum(
                    "ij,j->i",
                    points.values.take(candidates, axis=0),
                    queries.values[query_idx],
                )
                cosines /= points.norms[candidates] * queries.norms[query_idx]
                ids, scores = _best(
                    np.append(ids, points.ids[candidates]),
                    np.append(scores, cosines),
                    k,
                )
            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else math.inf
            )
            if kth_distance <= radius:
                break
            # Collisions are expected to grow no faster than the radius, so skip radii that would yield no candidates.
            required_growth = self.threshold / (collisions * ~visited).max(
                initial=FEWEST_COLLISIONS
            )
            radius = min(radius * max(GROWTH, required_growth), kth_distance)
        return ids, scores

    def _windows(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """Return the window bounds in each sorted array: start positions in row 0 and end positions in row 1."""
        bounds = centre + [[-REACH * radius], [REACH * radius]]
        return np.searchsorted(
            self.keys, bounds.clip(-self.extent, self.extent) + self.shifts
        )

    def _widen(
        self, collisions: np.ndarray, windows: np.ndarray, new_windows: np.ndarray
    ) -> np.ndarray:
        """Return collision counts for the widened windows: incrementally if few entries are new, else by recounting."""
        starts = np.append(new_windows[0], windows[1])
        ends = np.append(windows[0], new_windows[1])
        if ENTRY_COST * (ends - starts).sum() < len(self.rows):
            new_rows = self.rows[concat_ranges(starts, ends - starts)]
            return collisions + np.bincount(new_rows, minlength=len(collisions)).astype(
                collisions.dtype
            )
        lower, upper = new_windows.astype(self.places.dtype)[:, :, None]
        return (
            (self.places - lower < upper - lower)
            .view(np.uint8)
            .sum(axis=0, dtype=collisions.dtype)
        )


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct IDs and their scores, highest score first."""
    if len(ids) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        if len(np.unique(ids[top_mask])) >= k:
            ids, scores = ids[top_mask], scores[top_mask]
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    config: NeighbourSearchConfig,
    exclude_own: bool,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(shard):
        dim = block["length"][0].as_py()
        projection_matrix = np.random.default_rng(config.seed).standard_normal(
            (config.projections, dim)
        )
        queries = _ScaledVectors(block, projection_matrix)
        index = _ProjectionIndex(
            _ScaledVectors(shard, projection_matrix), config.threshold
        )
        for query_idx, query_id in enumerate(queries.ids):
            ids, scores = index.search(
                queries, query_idx, k, (index.points.ids == query_id) & exclude_own
            )
            results.append((np.full(len(ids), query_id), ids, scores))
    table = pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
    return (
        table.group_by(["query_id", "vec_id"])
        .aggregate([("score", "max")])
        .rename_columns({"score_max": "score"})
    )
