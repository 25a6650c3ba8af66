"""Exact substring deduplication using sharded suffix arrays.

A window is a substring of ``min_bytes`` bytes. It is a first occurrence (``fresh``) if no identical window starts
earlier in the corpus. The job finds the first occurrences and removes every byte covered by any other window. The
result is exact, because hashes are only used to partition the text.

1. Texts are split into passages so that identical windows fall in passages with the same anchor. A passage with a
   unique anchor cannot have duplicates elsewhere, so its text is not shuffled for comparison.
2. The remaining passages are deduplicated, sorted by anchor and split into fixed-size shards. In a shard's suffix
   array, identical windows are adjacent and share a long enough common prefix; the earliest is the first occurrence.
3. An anchor at a shard boundary may continue in other shards, and a very frequent one spans many. Each shard emits
   its windows for those anchors as a sorted run, and the runs are merged by binary search. The merge returns only
   windows that occur earlier in another shard, which are subtracted from the per-shard first-occurrence ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from stockcast.functions.formulas import to_aliased_columns
from stockcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    to_struct_array,
)
from stockcast.llm.frames import (
    with_struct_fields,
    bytes_or_empty,
    id_or_max,
    join_lookup,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from stockcast.llm.passages import split_passages
from stockcast.llm.suffix_array import (
    MAX_TEXT_BYTES,
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from stockcast.session import get_shuffle_partitions

# Schema for a range of windows ``[start, stop)`` in one document. ``variant`` distinguishes texts that share an ID.
_RANGE = "id long, variant int, start long, stop long"
_PLACE = ["id", "variant", "start"]
_EARLIEST_FIRST = [(name, "ascending") for name in _PLACE]
# Per-task memory limits: windows per segment, passage bytes per batch of segments, and bytes per merge partition.
STRETCH_WINDOWS = 8192
PASSAGE_BYTES = 64 << 20
MERGE_BYTES = 16 << 20


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    shard_bytes: int = 1 << 19,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``kept``, the deduplicated bytes of each text, and ``removed``, the maximal spans removed (``end`` exclusive).

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts earlier, either in a document
    with a smaller key or in the same text. Substrings may overlap, never cross documents, and are matched against the
    original input. A span boundary can split a multi-byte character, so ``kept`` is binary. Rows with the same key and
    text are treated as one document; different texts with the same key are ordered by their hash.

    Args:
        docs: Input documents. Scanned three times.
        min_bytes: Minimum length of a duplicate substring to remove, from 16 to 10,000.
        shard_bytes: Bytes of text per suffix array. Does not affect the result.
        key: Name of the integer column that orders the documents.
        text: Name of the text column.
    """
    if (
        not 16 <= min_bytes <= 10_000
        or not 0 < shard_bytes <= MAX_TEXT_BYTES - 2 * min_bytes
    ):
        raise ValueError("min_bytes or shard_bytes is out of range")
    join_keys = {"id": id_or_max(key), "variant": F.hash(bytes_or_empty(text))}
    texts = docs.select(
        *to_aliased_columns(
            **join_keys, start=lit(0).cast("long"), bytes=bytes_or_empty(text)
        )
    )

    unique_ranges_df = materialize_and_clean_shuffle(
        _merge_ranges_per_document(_find_unique_anchor_passages(texts, min_bytes)),
        "unshared",
    )
    segments_df = _extract_remaining_segments(
        texts.join(unique_ranges_df, ["id", "variant"], "left"), min_bytes
    )
    passages_df = _find_shared_passages(
        materialize_and_clean_shuffle(segments_df, "stretches"), min_bytes
    )
    partitioned_df = passages_df.repartitionByRange(
        "anchor", xxhash64("bytes")
    ).sortWithinPartitions("anchor")
    search_fn = partial(_search_shards, length=min_bytes, shard_bytes=shard_bytes)
    shard_results_df = partitioned_df.mapInArrow(
        search_fn, f"{_RANGE}, window binary, shard long, rank long"
    )
    shard_results_df = materialize_and_clean_shuffle(
        shard_results_df.withColumn("task", spark_partition_id()), "firsts"
    )

    first_ranges_df = shard_results_df.filter("window IS NULL").select(*_PLACE, "stop")
    first_ranges_df = first_ranges_df.union(
        unique_ranges_df.selectExpr("id", "variant", "inline(fresh)")
    )
    duplicates_df = _merge_shards(
        shard_results_df.filter("window IS NOT NULL"), min_bytes
    )
    ranges_col = unique_column_name(docs, "fresh")
    first_ranges_df = materialize_and_clean_shuffle(
        _merge_ranges_per_document(first_ranges_df, without=duplicates_df), "fresh"
    )
    joined_df = join_lookup(
        docs, first_ranges_df.withColumnRenamed("fresh", ranges_col), join_keys
    )

    def deduplicate_batch(data: pa.Array, first_ranges: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeated_bytes(data[chunk], first_ranges[chunk], min_bytes)
                for chunk in iter_batch_slices(data)
            ]
        )

    result = arrow_udf(
        deduplicate_batch, "kept binary, removed array<struct<start: long, end: long>>"
    )(bytes_or_empty(text), ranges_col)
    return with_struct_fields(joined_df, result, ["kept", "removed"]).drop(ranges_col)


def _find_unique_anchor_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return the ranges of passages whose anchor occurs exactly once."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_passages(batch[chunk], length)[0]
            for batch in batches
            for chunk in iter_batch_slices(batch["bytes"])
        )

    anchor_counts = texts.mapInArrow(extract_anchors, f"{_RANGE}, anchor long").groupBy(
        "anchor"
    )
    anchor_counts = anchor_counts.agg(
        *to_aliased_columns(
            uses="count(*)", **{name: f"max({name})" for name in (*_PLACE, "stop")}
        )
    )
    return anchor_counts.filter("uses = 1").select(*_PLACE, "stop")


def _merge_ranges_per_document(
    ranges_df: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Collect each document's ranges into a sorted ``fresh`` array, merging adjacent ones and subtracting ``without``."""
    flagged_df = ranges_df.withColumn("hole", lit(False))
    if without is not None:
        flagged_df = flagged_df.union(without.withColumn("hole", lit(True)))
    agg_exprs = {
        f"{endpoint}s": f"collect_list({endpoint}) FILTER (WHERE NOT hole)"
        for endpoint in ("start", "stop")
    }
    agg_exprs |= {
        f"hole_{endpoint}s": f"collect_list({endpoint}) FILTER (WHERE hole)"
        for endpoint in ("start", "stop")
    }
    endpoints_df = (
        flagged_df.repartition("id", "variant")
        .groupBy("id", "variant")
        .agg(*to_aliased_columns(**agg_exprs))
    )

    def build_endpoints_expr(side: str, opposite: str) -> str:
        # A range starts where a subtracted range (hole) stops, and vice versa. Coinciding starts and stops cancel out.
        side_expr = f"concat(array_except({side}, {opposite}), array_except(hole_{opposite}, hole_{side}))"
        opposite_expr = f"concat(array_except({opposite}, {side}), array_except(hole_{side}, hole_{opposite}))"
        return f"sort_array(array_except({side_expr}, {opposite_expr}))"

    starts = build_endpoints_expr("starts", "stops")
    stops = build_endpoints_expr("stops", "starts")
    return endpoints_df.selectExpr(
        "id",
        "variant",
        f"zip_with({starts}, {stops}, (start, stop) -> (start, stop)) AS fresh",
    )


def _extract_remaining_segments(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the text segments whose windows are outside the ``fresh`` ranges, one row each with its ``start`` offset."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_segment_batch(batch[chunk], length)
            for batch in batches
            for chunk in iter_batch_slices(batch["bytes"])
        )

    return texts_df.mapInArrow(extract_segments, f"{_RANGE}, bytes binary")


def _find_shared_passages(segments_df: DataFrame, length: int) -> DataFrame:
    """Return the distinct passages in the segments, each with its ``anchor``, ``bytes`` and earliest position."""

    def extract_distinct_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Use small slices: passages overlap, and a run of one repeated byte produces one passage per window.
            for chunk in iter_batch_slices(batch["bytes"], PASSAGE_BYTES // length):
                yield _deduplicate_passages(
                    batch[chunk].sort_by(_EARLIEST_FIRST), length
                )

    passages_df = segments_df.mapInArrow(
        extract_distinct_passages, f"{_RANGE}, anchor long, bytes binary"
    )
    return (
        passages_df.groupBy("anchor", "bytes")
        .agg(F.min(struct(*_PLACE)).alias("at"))
        .select("anchor", "bytes", "at.*")
    )


def _merge_shards(windows: DataFrame, length: int) -> DataFrame:
    """Return all but the earliest occurrence of each boundary window. Each task merges a bounded partition of all runs."""
    total_bytes = windows.count() * length
    n_partitions = max(
        math.ceil(total_bytes / MERGE_BYTES),
        min(get_shuffle_partitions(windows.sparkSession), total_bytes >> 18),
        1,
    )

    def find_duplicates(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(_EARLIEST_FIRST)
        task, shard, rank = (
            partition[name].to_numpy() for name in ("task", "shard", "rank")
        )
        order = np.lexsort((rank, shard, task))
        window_bytes = flatten_bytes(partition["window"].combine_chunks())[0].view(
            f"S{length}"
        )[order]
        run_offsets = np.flatnonzero(
            np.append(run_start_mask(task[order], shard[order]), True)
        )
        merged = merge_runs(
            [
                SortedRun(window_bytes[start:stop], order[start:stop])
                for start, stop in pairwise(run_offsets)
            ]
        )
        return partition.select([*_PLACE, "stop"]).take(
            np.delete(np.arange(len(partition)), merged.places)
        )

    partitioned_df = windows.withColumn(
        "part", pmod(xxhash64("window"), lit(n_partitions))
    )
    return partitioned_df.groupBy("part").applyInArrow(find_duplicates, _RANGE)


def _extract_passages(
    texts: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return a batch of passage ranges and anchors, the concatenated text bytes, and each passage's offset in them."""
    data, offsets = flatten_bytes(texts["bytes"])
    passages = split_passages(data, offsets, length)
    range_columns = _build_range_columns(
        texts, passages.text, passages.start - offsets[passages.text], passages.windows
    )
    return (
        pa.record_batch({**range_columns, "anchor": passages.anchor}),
        data,
        passages.start,
    )


def _deduplicate_passages(texts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the first occurrence of each distinct passage, with its bytes."""
    passages, data, starts = _extract_passages(texts, length)
    sizes = passages["stop"].to_numpy() - passages["start"].to_numpy() + length - 1
    encoded = pc.dictionary_encode(_slice_bytes(data, starts, sizes))
    is_first = run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy()))
    return passages.filter(is_first).append_column("bytes", encoded.dictionary)


def _build_range_columns(
    texts: pa.RecordBatch,
    text: np.ndarray,
    offset: np.ndarray,
    windows: np.ndarray | int,
) -> dict:
    """Build the ``_RANGE`` columns from row indices into ``texts``, offsets within those rows and window counts."""
    start = texts["start"].to_numpy()[text] + offset
    return {name: texts[name].take(text) for name in ("id", "variant")} | {
        "start": start,
        "stop": start + windows,
    }


def _find_gaps(
    first_ranges: pa.Array, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start byte and end byte of each run of windows not covered by ``first_ranges``."""
    offsets = lengths_to_offsets(
        pc.list_value_length(first_ranges).fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in first_ranges.flatten().flatten())
    gap_starts = np.insert(stops, offsets[:-1], 0)
    gap_stops = np.insert(starts, offsets[1:], sizes - length + 1)
    non_empty = gap_starts < gap_stops
    return (
        offsets_to_row_indices(offsets + np.arange(len(offsets)))[non_empty],
        gap_starts[non_empty],
        gap_stops[non_empty] + length - 1,
    )


def _build_segment_batch(texts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(texts["bytes"])
    text_idx, starts, ends = _find_gaps(texts["fresh"], np.diff(offsets), length)
    # Split long segments into overlapping chunks so that each chunk's passages fit in memory.
    n_chunks = (ends - starts - length) // STRETCH_WINDOWS + 1
    starts = np.repeat(starts, n_chunks) + STRETCH_WINDOWS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    text_idx = np.repeat(text_idx, n_chunks)
    ends = np.minimum(np.repeat(ends, n_chunks), starts + STRETCH_WINDOWS + length - 1)
    segments = _slice_bytes(data, offsets[text_idx] + starts, ends - starts)
    return pa.record_batch(
        {
            **_build_range_columns(texts, text_idx, starts, ends - starts - length + 1),
            "bytes": segments,
        }
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ],
        pa.binary(),
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    shards = (
        batch[chunk]
        for batch in batches
        for chunk in iter_batch_slices(batch["bytes"], shard_bytes)
    )
    for shard_idx, shard in enumerate(shards):
        yield from _search_shard(shard.sort_by(_EARLIEST_FIRST), shard_idx, length)


def _search_shard(
    shard: pa.RecordBatch, number: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield this shard's first-occurrence ranges, then a sorted run of the windows that may also be in other shards."""
    data, offsets = flatten_bytes(shard["bytes"])
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    passage_idx = offsets_to_row_indices(offsets)
    is_full_window = (np.arange(len(data)) + length <= offsets[1:][passage_idx])[
        suffix_array
    ]
    # Passages are in corpus order, so the minimum position among identical windows is the first occurrence.
    first_positions = np.minimum.reduceat(
        suffix_array[is_full_window],
        np.flatnonzero(run_start_mask(group_ids[is_full_window])),
    )
    anchors = shard["anchor"].to_numpy()
    at_boundary = ((anchors == anchors.min()) | (anchors == anchors.max()))[
        passage_idx[first_positions]
    ]

    def build_batch(
        starts: np.ndarray, counts: np.ndarray | int, window: pa.Array
    ) -> pa.RecordBatch:
        range_columns = _build_range_columns(
            shard, passage_idx[starts], starts - offsets[passage_idx[starts]], counts
        )
        run_columns = {
            "shard": np.full(len(starts), number),
            "rank": np.arange(len(starts)),
        }
        return pa.record_batch({**range_columns, "window": window, **run_columns})

    is_first = np.zeros(len(data), bool)
    is_first[first_positions] = True
    starts, stops = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    yield build_batch(starts, stops - starts, pa.nulls(len(starts), pa.binary()))
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[
        first_positions[at_boundary]
    ]
    yield build_batch(
        first_positions[at_boundary],
        1,
        to_binary_array(windows.ravel(), length * np.arange(len(windows) + 1)),
    )


def _remove_repeated_bytes(
    texts: pa.Array, first_ranges: pa.Array, length: int
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_idx, starts, ends = _find_gaps(first_ranges, np.diff(offsets), length)
    is_new_span = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    boundaries = np.concatenate(
        [
            [0],
            (offsets[text_idx, None] + np.stack([starts, ends], axis=1)).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(text_idx, np.arange(len(offsets)))
    ]
    removed = to_list_array(
        to_struct_array(start=starts, end=ends), text_idx, len(texts)
    )
    return to_struct_array(
        kept=to_binary_array(data[keep_mask], offsets - cumulative_removed),
        removed=removed,
    )
