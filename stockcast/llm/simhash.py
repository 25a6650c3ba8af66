"""Cluster near-duplicate documents by exact, tiled comparison of SimHash fingerprints.

Distinct fingerprints are grouped into tiles by popcount. The Hamming distance between two fingerprints is at least
the difference in their popcounts, so only tiles with popcounts within the radius are compared, using XOR and
popcount. Each task reduces its edges to a spanning forest, so a dense cluster never emits all of its pairs.

To keep the cost per fingerprint stable as the corpus grows, tiles are built within hash buckets called cells. When
split into ``radius + k`` blocks, two fingerprints within the radius match on at least ``k`` blocks. With one hash
table per combination of ``k`` blocks, they share at least one cell, so no match is missed. See Manku et al.,
"Detecting near-duplicates for web crawling", WWW 2007.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.llm.arrays import make_text_udf
from stockcast.llm.frames import (
    bytes_or_empty,
    id_or_max,
    join_lookup,
    shuffle_join_lookup,
    unique_column_name,
)
from stockcast.operators.components import connected_components
from stockcast.session import get_shuffle_partitions
from stockcast.sources.paths import materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535
ROW_BATCH_SIZE = 64
LINK_BATCH_SIZE = 500_000


def simhash(text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a signed integer.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. A text shorter than one shingle counts as a single shingle; a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return make_text_udf(partial(_compute_fingerprints, width=shingle_words), "long")(
        bytes_or_empty(text)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
    **tiling: int,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``, so all texts with no words share a
    cluster. ``component_id`` is null only if every key in the cluster is null. ``tiling`` is forwarded to
    :func:`build_fingerprint_edges`.
    """
    fingerprints = docs.select(
        col(key).alias("id"), simhash(text, shingle_words).alias("fingerprint")
    )
    clustered = _with_component_min(
        materialize(fingerprints, "fingerprints"), col("id"), radius, **tiling
    )
    return clustered.select(
        col("id").alias(key), "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
    **tiling: int,
) -> DataFrame:
    """Keep the row with the smallest integer key in each cluster, breaking ties by the smallest text hash.

    If several rows have the same key and text, an arbitrary one is kept. ``docs`` is scanned twice.
    """
    join_keys = {"id": id_or_max(key), "content": xxhash64(bytes_or_empty(text))}
    fingerprints = materialize(
        docs.select(
            *to_aliased_columns(**join_keys, fingerprint=simhash(text, shingle_words))
        ),
        "fingerprints",
    )
    clustered = _with_component_min(fingerprints, struct(*join_keys), radius, **tiling)
    marker_col = unique_column_name(docs, "stays")
    canonical = materialize(
        clustered.filter(struct(*join_keys) == col("least"))
        .groupBy(*join_keys)
        .count(),
        "keepers",
    )
    markers = canonical.select(*join_keys, struct(*join_keys).alias(marker_col))
    retained = shuffle_join_lookup(docs, markers, join_keys).filter(
        col(marker_col).isNotNull()
    )
    # Deduplicating rows with the same key and text shuffles the texts again, so only do it when needed.
    return (
        retained
        if canonical.filter("count > 1").isEmpty()
        else retained.dropDuplicates([marker_col])
    ).drop(marker_col)


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 2048, cell_size: int = 8192
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``radius``.

    Args:
        fingerprints: A materialized DataFrame of distinct ``fingerprint`` values.
        radius: Maximum Hamming distance between matching fingerprints.
        tile_size: Expected number of fingerprints in a full tile. Skewed cells get more tiles, not larger ones.
        cell_size: Expected number of fingerprints per cell. Neither size affects the resulting components.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    num_cells = math.ceil(fingerprints.count() / cell_size) or 1
    cell_keys = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_cells))
        + table_index * num_cells
        for table_index, mask in enumerate(_choose_cell_masks(radius, num_cells))
    ]
    bucketed = fingerprints.select(
        "fingerprint",
        *to_aliased_columns(
            cell=explode(array(*cell_keys)), ones="bit_count(fingerprint)"
        ),
    )
    tile_counts = materialize(
        bucketed.groupBy("cell", "ones").agg(
            *to_aliased_columns(tiles=f"ceil(count(*) / {tile_size})")
        ),
        "layers",
    )

    tiled = join_lookup(
        bucketed, tile_counts, {"cell": col("cell"), "ones": col("ones")}
    )
    tiled = with_columns(
        tiled,
        tile="struct(cell, ones, pmod(xxhash64(ones, fingerprint), tiles) AS number)",
    )
    tiles = tiled.groupBy("tile").agg(collect_list("fingerprint").alias("members"))
    pairs = (
        _build_tile_pairs(tile_counts, radius)
        .join(tiles, "tile")
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "other")
    )
    pairs = pairs.join(tiles.selectExpr("tile AS other", "members AS others"), "other")
    return pairs.select("members", "others").mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )


def _with_component_min(
    fingerprints: DataFrame, value: Column, radius: int, **tiling: int
) -> DataFrame:
    """Add ``least``, the minimum ``value`` in each row's cluster. Fingerprints are deduplicated before comparison."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least")), "distinct"
    )
    components = connected_components(
        materialize(build_fingerprint_edges(distinct, radius, **tiling), "links")
    )
    connected = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    component_mins = materialize(
        connected.groupBy("component").agg(F.min("least").alias("least")), "classes"
    )
    singletons = distinct.join(connected, "fingerprint", "left_anti")
    min_lookup = singletons.unionByName(
        connected.drop("least").join(component_mins, "component").drop("component")
    )
    return fingerprints.join(materialize(min_lookup, "least"), "fingerprint")


def _choose_cell_masks(radius: int, num_cells: int) -> list[int]:
    """Return one bit mask per hash table, using the number of matching blocks that minimizes comparisons."""

    def estimate_cost(num_matching: int) -> float:
        num_blocks = radius + num_matching
        return math.comb(num_blocks, num_matching) / min(
            num_cells, 2 ** (64 * num_matching / num_blocks)
        )

    num_matching = min(range(1, 65 - radius), key=estimate_cost)
    num_blocks = radius + num_matching
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(masks) + 2**63) % 2**64 - 2**63
        for masks in combinations(block_masks, num_matching)
    ]


def _build_tile_pairs(tile_counts: DataFrame, radius: int) -> DataFrame:
    """Pair each ``tile`` with itself and, once, with each ``other`` in its cell with a popcount within ``radius``."""
    left = tile_counts.selectExpr(
        "cell",
        "ones",
        "tiles",
        f"explode(sequence(ones, ones + {radius})) AS other_ones",
    )
    right = tile_counts.selectExpr("cell", "ones AS other_ones", "tiles AS other_tiles")
    left_tiles = with_columns(
        left.join(right, ["cell", "other_ones"]),
        number="explode(sequence(0, tiles - 1))",
    )
    left_tiles = with_columns(
        left_tiles, tile="struct(cell, ones, number)"
    ).repartition("tile")
    pairs = with_columns(
        left_tiles,
        number="explode(sequence(IF(ones = other_ones, number, 0), other_tiles - 1))",
    )
    return pairs.selectExpr("tile", "struct(cell, other_ones AS ones, number) AS other")


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for bit_votes, text in zip(votes, texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(width, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            ).reshape(-1, 64)
            bit_votes += bits.sum(axis=0, dtype=np.uint16)
        bit_votes -= len(hashes) // 2
    return pa.array(np.packbits(votes > 0).view("<i8"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = [np.empty((2, 0), np.uint64)]
    num_buffered = 0
    for batch in batches:
        for pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            for start in range(0, len(left), ROW_BATCH_SIZE):
                distances = np.bitwise_count(
                    left[start : start + ROW_BATCH_SIZE, None] ^ right
                )
                if (matches := np.flatnonzero(distances <= radius)).size:
                    edge_buffer.append(
                        np.stack(
                            [
                                left[start + matches // len(right)],
                                right[matches % len(right)],
                            ]
                        )
                    )
                    num_buffered += len(matches)
                if num_buffered >= LINK_BATCH_SIZE:
                    yield _build_spanning_forest(np.hstack(edge_buffer))
                    edge_buffer, num_buffered = edge_buffer[:1], 0
    yield _build_spanning_forest(np.hstack(edge_buffer))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a ``(2, n)`` edge array to one edge from each component's minimum fingerprint to each other member."""
    nodes = np.unique(edges)
    endpoints = np.searchsorted(nodes, edges)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {
            "a": nodes[parent[non_root]].view(np.int64),
            "b": nodes[non_root].view(np.int64),
        }
    )
