"""Tests for atomic commits, keyed merges, and scratch directories."""

from pathlib import Path
from unittest import mock

import pytest

from stockcast.schemas import INTEGER, build_schema
from stockcast.sources.paths import (
    StorePath,
    create_scratch_folder,
    short_lived_scratch,
)
from stockcast.sources.tables import MAX_PENDING_MERGES, KeyedTable, Table

SCHEMA = build_schema(id=INTEGER, v=INTEGER)


def rows(spark, ids: range, value_expr: str):
    return spark.range(ids.start, ids.stop).selectExpr(
        "id", f"bigint({value_expr}) AS v"
    )


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    path = StorePath(spark, tmp_path / "odd [name] 5%")
    Table(path, SCHEMA).append(rows(spark, range(2), "1"), {"step": 1})
    with pytest.raises(Exception, match="lost"):
        Table(path, SCHEMA).replace(
            rows(spark, range(100), "IF(id = 99, raise_error('lost'), 2)"), {"step": 2}
        )
    assert dict(Table(path, SCHEMA).read().collect()) == {0: 1, 1: 1}
    assert Table(path, SCHEMA).notes == {"step": 1}


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer, stale_writer = (Table(StorePath(spark, tmp_path), SCHEMA) for _ in range(2))
    writer.append(rows(spark, range(1), "1"))
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(spark, range(1), "2"))
    assert dict(writer.read().collect()) == {0: 1}
    assert len(writer.superseded_folders()) == 1


def test_merge_upserts_and_deletes_before_and_after_compaction(spark, tmp_path):
    table, expected = KeyedTable(StorePath(spark, tmp_path), SCHEMA, ["id"]), {}
    for step in range(MAX_PENDING_MERGES + 3):
        ids = range(step % 4, step % 4 + 5)
        table.merge(rows(spark, ids, f"id + {step}"), delete_where="v % 3 = 0")
        expected = {
            key: value
            for key, value in (expected | {key: key + step for key in ids}).items()
            if value % 3
        }
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(table.commit.folders) == 2


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert str(folder).startswith(checkpoint_dir) and Path(folder.absolute).is_dir()


def test_short_lived_scratch_removes_only_its_own_folders(spark):
    outer_folder = create_scratch_folder(spark, "lasting")
    with short_lived_scratch():
        scoped_folder = create_scratch_folder(spark, "passing")
    assert outer_folder.exists() and not scoped_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "probe")
