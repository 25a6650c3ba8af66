"""Shared utilities for starting and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockcast.sources.paths import StorePath, is_local_mode, short_lived_scratch
from stockcast.sources.tables import Table

# Late postings must always be counted, so state is never evicted and is stored on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ARROW_BATCHES_PER_COMBINE = 32


def read_parquet_stream(
    path: StorePath,
    schema: StructType,
    max_batch_bytes: int | None = None,
    in_subfolders: bool = False,
) -> DataFrame:
    """Stream existing and new Parquet files from a path or, with ``in_subfolders``, its immediate subdirectories.

    With ``max_batch_bytes``, a backlog is processed in multiple micro-batches, oldest files first.
    """
    if path.looks_like_glob:
        raise ValueError(
            f"a stream would count rows twice under a path with glob characters: {path}"
        )
    reader = path.spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # The file source only accepts a single file through a glob, so append an empty alternation.
    return reader.parquet(path.pattern + ("/*" if in_subfolders else "{}"))


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset session configs, so that a starting query can copy them."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Streaming queries don't coalesce shuffle partitions, and each partition opens its own state stores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: StorePath,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that runs until caught up or, given an interval (``"5 minutes"``), until stopped."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).outputMode(
        output_mode
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_stream_defaults(stream_df.sparkSession):
        return triggered_writer.option("checkpointLocation", str(checkpoint)).start()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table has already committed this batch. Spark can replay the last batch after a restart."""
    return table.notes.get("batch_id", -1) >= batch_id


def preaggregate_partitions(
    stream_df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Partially aggregate rows by key within each partition, summing ``sum_columns``, without state or a shuffle.

    Streaming joins and ``dropDuplicates`` have no map-side combine. This adds one, so that a hot key
    reaches its state store as only a few rows per task.
    """
    keys, sum_columns = list(keys), list(sum_columns)

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, ARROW_BATCHES_PER_COMBINE)):
            groups = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            totals = groups.aggregate([(name, "sum") for name in sum_columns])
            yield from totals.select(
                keys + [f"{name}_sum" for name in sum_columns]
            ).rename_columns(keys + sum_columns).to_batches()

    projected_df = stream_df.select(*keys, *sum_columns)
    return projected_df.mapInArrow(combine_batches, projected_df.schema)
