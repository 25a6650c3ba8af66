"""Tests for shard assignment: weighted distribution, rebalancing and slot numbering."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id

from stockcast.llm import sharding
from stockcast.llm.queries import shard_assignment
from stockcast.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the number of keys for each ``(old shard, new shard)`` pair."""
    grouped = spark.range(NUM_KEYS).groupBy(
        old_tree.shard_of(col("id")).alias("a"), new_tree.shard_of(col("id")).alias("b")
    )
    return {(src, dst): count for src, dst, count in grouped.count().collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_weights(spark):
    shard_specs = [
        (0, 0, 1.0),
        (0, 0, 3.0),
        (0, 1, 2.0),
        (1, 0, 4.0),
        (1, 1, 0.0),
        (2, 0, 0.0),
    ]
    tree = ShardTree(tuple(Shard(10 + i, *spec) for i, spec in enumerate(shard_specs)))
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert shares == pytest.approx({10: 0.1, 11: 0.3, 12: 0.2, 13: 0.4}, abs=0.01)


@pytest.mark.parametrize("count", [1, 5, 16])
def test_adding_shard_moves_only_its_share_of_keys(spark, count):
    tree = ShardTree.regular(count)
    moves = {
        pair: num_keys
        for pair, num_keys in count_shard_moves(spark, tree, tree.grown()).items()
        if pair[0] != pair[1]
    }
    assert {dst for _, dst in moves} == {count}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(1 / (count + 1), rel=0.06)


def test_increasing_weight_moves_keys_only_into_affected_subtrees(spark):
    tree = ShardTree.regular(24)
    moves = [
        (src, dst)
        for src, dst in count_shard_moves(spark, tree, tree.reweighted(9, 3.0))
        if src != dst
    ]
    assert moves
    for src, dst in moves:
        # At the first level where the old and new paths diverge, the key must move to the subtree containing shard 9.
        subtree_size = next(size for size in (8, 4, 1) if src // size != dst // size)
        assert dst // subtree_size == 9 // subtree_size


def test_slots_do_not_depend_on_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    baseline_rows = sorted(assign_shards(df, ShardTree.regular(3)).collect())
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "31")
    assert (
        sorted(
            assign_shards(
                session.range(0, 3000, 1, 5).toDF("doc_id"), ShardTree.regular(3)
            ).collect()
        )
        == baseline_rows
    )
    assert_contiguous_slots(baseline_rows)


@pytest.mark.parametrize(
    "hot_key, hot_text", [("NULL", "string(id)"), ("7", "'the same'")]
)
def test_hot_key_is_split_across_tasks_without_changing_result(
    spark, monkeypatch, hot_key, hot_text
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "31")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    select_exprs = (
        f"IF(id % 2 = 0, {hot_key}, id) AS doc_id",
        f"IF(id % 2 = 0, {hot_text}, '') AS `a.text`",
        "1 AS count",
    )
    df = session.range(0, 12_000, 1, 3).selectExpr(*select_exprs)
    assigned_rows = (
        assign_shards(df, ShardTree.regular(4))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in assigned_rows).values()) < 2000
    assert_contiguous_slots(assigned_rows)
    monkeypatch.setattr(sharding, "UNSPLIT_ROWS", 12_000)
    unsplit_rows = assign_shards(df, ShardTree.regular(4)).collect()
    assert Counter(row[:-1] for row in assigned_rows) == Counter(
        map(tuple, unsplit_rows)
    )


def test_writes_every_row_once_in_slot_order(spark, tmp_path):
    df = spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    tree = ShardTree.regular(3)
    manifest = write_shards(df, tree, str(tmp_path / "shards"), chunk_rows=70).collect()
    written_rows = []
    for entry in manifest:
        file_rows = pq.ParquetFile(entry.file.removeprefix("file:")).read().to_pylist()
        assert entry.first_slot == 70 * entry.chunk and entry.n_rows <= 70
        assert [row["slot"] for row in file_rows] == list(
            range(entry.first_slot, entry.first_slot + entry.n_rows)
        )
        written_rows += [
            (row["doc_id"], row["text"], entry.shard, row["slot"]) for row in file_rows
        ]
    assert sorted(written_rows) == sorted(map(tuple, assign_shards(df, tree).collect()))
    assert write_shards(df.limit(0), tree, str(tmp_path / "empty")).collect() == []


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "tags.of.row", create_map(lit("k"), "lang")
    )
    assigned_rows = assign_shards(docs, ShardTree.regular(4)).collect()
    assert Counter(tuple(row)[:4] for row in assigned_rows) == Counter(EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == len(
        {row.doc_id for row in assigned_rows}
    )
    assert_contiguous_slots(assigned_rows)


@pytest.mark.parametrize(
    "shards",
    [(), (Shard(0, 0, 0, 0.0),), (Shard(0, 0, 0, -1.0),), (Shard(0, 0, 0),) * 2],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_query_assigns_every_document_to_a_shard_and_slot(spark, corpus, stored):
    rows = shard_assignment(spark, corpus).collect()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in stored(corpus, "documents")
    }
    assert sorted(row[:4] for row in rows) == [
        (i, len(t) + 1, zlib.crc32(t), "key") for i, t in sorted(texts.items())
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
