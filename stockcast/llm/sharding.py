"""Assign rows to shards by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the row key and the child's name,
with its weight as the rate, and the lowest score is selected. Selection probability is therefore proportional to
weight, and sibling scores are independent. When weights change, a row can only move into or out of a subtree whose
weight changed. See Weil et al., "CRUSH: controlled, scalable, decentralized placement of replicated data", SC 2006.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.llm.frames import unique_column_name, deterministic_uniform
from stockcast.session import get_shuffle_partitions
from stockcast.sources.paths import StorePath, materialize

_LEVEL = "array<array<struct<name: string, weight: double, next: int>>>"
# Blocks are hash-partitioned across tasks, so use several per task to reduce skew from collisions.
BLOCKS_PER_TASK = 8
# Blocks with at most this many rows are too small to be worth splitting, even if skewed.
UNSPLIT_ROWS = 1000


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack numbers are per region; rack and region weights are sums of shard weights."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The hierarchy of shards that rows can be assigned to. Shards with weight 0 receive no rows."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def regular(
        cls, count: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards 0 to ``count - 1``, filling racks and regions in order."""
        return cls(
            tuple(
                Shard(n, *divmod(n // shards_per_rack, racks_per_region))
                for n in range(count)
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy with an extra shard in a new region. Other subtrees are unchanged, so rows only move to it."""
        number = max(shard.number for shard in self.shards) + 1
        region = max(shard.region for shard in self.shards) + 1
        return ShardTree((*self.shards, Shard(number, region, 0, weight)))

    def reweighted(self, number: int, weight: float) -> ShardTree:
        """Return a copy with one shard's weight updated. Rows only move from or to that shard's region."""
        return ShardTree(
            tuple(
                replace(s, weight=weight) if s.number == number else s
                for s in self.shards
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are cast to string, so 7 and ``"7"`` match; null is a valid key."""
        selected = lit(0)
        for level in self._levels():
            children = from_json(lit(json.dumps(level)), _LEVEL)[selected]
            selected = array_min(
                transform(children, lambda child: _rendezvous_score(key, child))
            )["next"]
        return selected

    def _levels(self) -> list[list[list[dict]]]:
        """Return each node's children by level. ``next`` is the child's index, or its shard number at the leaves."""
        levels, parents = [], [()]
        for depth in (1, 2, 3):
            weights = defaultdict(float)
            for shard in self.shards:
                if shard.weight:
                    weights[
                        (shard.region, shard.rack, shard.number)[:depth]
                    ] += shard.weight
            children = {parent: [] for parent in parents}
            for index, (path, weight) in enumerate(weights.items()):
                child = {
                    "name": "/".join(map(str, path)),
                    "weight": weight,
                    "next": path[-1] if depth == 3 else index,
                }
                children[path[:-1]].append(child)
            levels.append(list(children.values()))
            parents = list(weights)
        return levels


def _rendezvous_score(key: Column, child: Column) -> Column:
    score = (
        -ln(deterministic_uniform(key.cast("string"), child["name"])) / child["weight"]
    )
    return struct(score.alias("wait"), child["next"].alias("next"))


def assign_shards(rows: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the row's contiguous zero-based index within its shard.

    Slots are ordered by key hash, which gives each shard a pseudorandom order. Rows are numbered within blocks of the
    hash range and offset by the cumulative size of preceding blocks, so no task processes a whole shard. Rows with
    duplicate or null keys share a shard and get consecutive slots, ordered by content hash. If such rows skew a block
    beyond the average task size, it is range-partitioned before numbering, which does not change the result.

    Args:
        rows: Input rows. Scanned once for the key and once in full, plus once more if any block is skewed.
        tree: The shards and their weights.
        key: The shard key column. No other column affects the shard assignment.
    """
    base_names = ("shard", "order", "content", "block", "part", "offset")
    shard, key_hash, row_hash, block, part, offset = (
        unique_column_name(rows, name) for name in base_names
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    block_bits = max(
        1, (BLOCKS_PER_TASK * num_partitions // len(tree.shards)).bit_length()
    )
    sharded = rows.withColumns(
        {shard: tree.shard_of(col(key)), key_hash: xxhash64(col(key).cast("string"))}
    )
    sharded = sharded.withColumns(
        {
            row_hash: _content_hash(rows),
            block: shiftright(key_hash, 64 - block_bits),
            part: lit(0),
        }
    )

    # Both broadcasts are bounded: block and part counts scale with partitions and shards, not with the row count.
    sizes = materialize(sharded.groupBy(shard, block, part).count(), "blocks")
    skew_threshold = max(
        (sizes.agg(F.sum("count")).first()[0] or 0) / num_partitions, UNSPLIT_ROWS
    )
    skewed = sizes.filter(col("count") > skew_threshold).select(shard, block)
    if not skewed.isEmpty():
        skewed = broadcast(skewed)
        parts = _partition_by_range(
            sharded.join(skewed, [shard, block], "left_semi"),
            [shard, key_hash, row_hash],
            part,
        )
        sharded = sharded.join(skewed, [shard, block], "left_anti").unionByName(parts)
        sizes = sizes.join(skewed, [shard, block], "left_anti").unionByName(
            parts.groupBy(shard, block, part).count()
        )

    offset_window = (
        Window.partitionBy(shard)
        .orderBy(block, part)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        shard,
        block,
        part,
        coalesce(F.sum("count").over(offset_window), lit(0)).alias(offset),
    )
    slot_window = Window.partitionBy(shard, block, part).orderBy(key_hash, row_hash)
    numbered = sharded.join(
        broadcast(offsets), [shard, block, part], "left"
    ).withColumns(
        {"shard": col(shard), "slot": col(offset) + row_number().over(slot_window) - 1}
    )
    return numbered.drop(shard, key_hash, row_hash, block, part, offset)


def write_shards(
    rows: DataFrame,
    tree: ShardTree,
    output_dir: str,
    key: str = "doc_id",
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Write rows as Parquet partitioned by ``shard=<n>/chunk=<m>`` and sorted by slot, and return a file manifest.

    Each chunk holds ``chunk_rows`` consecutive slots, so multiple tasks can write one shard. ``output_dir`` must not
    exist. The manifest lists each ``file`` with its ``shard``, ``chunk``, ``first_slot`` and ``n_rows``. Empty shards
    produce no files.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk has at least one row")
    chunked = with_columns(
        assign_shards(rows, tree, key), chunk=f"slot DIV {chunk_rows}"
    )
    ordered = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    ordered.write.partitionBy("shard", "chunk").parquet(output_dir)
    spark = rows.sparkSession
    written = spark.read.schema("slot long, shard int, chunk long").parquet(
        StorePath(spark, output_dir).pattern
    )
    by_file = written.groupBy(
        *to_aliased_columns(file="_metadata.file_path"), "shard", "chunk"
    )
    return by_file.agg(*to_aliased_columns(first_slot="min(slot)", n_rows="count(*)"))


def _partition_by_range(
    rows: DataFrame, sort_cols: list[str], partition_col: str
) -> DataFrame:
    """Range-partition rows roughly evenly, splitting ties, and store the partition ID in ``partition_col``."""
    row_id = unique_column_name(rows, "row")
    # Materialize row IDs before shuffling on them, so a retried task sends each row to the same partition.
    with_ids = materialize(
        rows.withColumn(row_id, monotonically_increasing_id()), "crowded"
    )
    partitioned = with_ids.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_cols, row_id
    ).drop(row_id)
    return materialize(
        partitioned.withColumn(partition_col, spark_partition_id()), "parts"
    )


def _content_hash(rows: DataFrame) -> Column:
    """Hash all columns except those containing map or variant types, which Spark cannot hash."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*(col(f"`{name.replace('`', '``')}`") for name in hashable_cols))
