"""Detect benchmark contamination: documents that contain an exact or fuzzy match of a benchmark item."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, getbit, lit, size, sort_array, xxhash64

from stockcast.functions.formulas import to_aliased_columns
from stockcast.llm.arrays import make_text_udf
from stockcast.llm.edit_index import EditIndex
from stockcast.llm.frames import unique_column_name, text_or_empty
from stockcast.sources.paths import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, edits: long>>"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index limits for benchmark leak detection.

    Attributes:
        max_edit_rate: Maximum word substitutions, insertions and deletions, as a fraction of the item's word count.
        recall: Target recall for leaks at the maximum edit distance. Exact matches are always found.
        min_words: Minimum item length in words. Shorter items are skipped because they occur in clean text by chance.
        index_bytes: Maximum bytes of benchmark text in the index sent to the tasks. A larger benchmark is split
            into chunks, each requiring one pass over the documents.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.95
    min_words: int = 6
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edit_rate < 0.5
            or not 0 < self.recall < 1
            or min(self.min_words, self.index_bytes) < 1
        ):
            raise ValueError(
                "max_edit_rate must be under 0.5, recall between 0 and 1, and the sizes positive"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
    into: str = "leaks",
) -> DataFrame:
    """Add a ``leaks`` array with the ``item_id``, position and ``edits`` of the best match of each item found.

    Text is tokenized on whitespace, and words are compared case-insensitively by their letters and digits. Word
    positions are zero-based. Every leak is verified by its exact edit distance. Null items are treated as empty,
    and benchmark items are deduplicated.

    Args:
        docs: Documents to search. They are not shuffled.
        benchmark: Benchmark items, with an integer ``item_id`` column and a ``text`` column.
        config: Match thresholds and index limits.
        text_col: Name of the text column in ``docs``.
        into: Name of the output column.
    """
    for chunk_idx, chunk in enumerate(
        _iter_benchmark_chunks(benchmark, config.index_bytes)
    ):
        ids, texts = (column.combine_chunks() for column in chunk.columns)
        index = EditIndex(
            ids, texts, config.max_edit_rate, config.recall, config.min_words
        )
        leaks = make_text_udf(index.search, _LEAKS_SCHEMA)(text_or_empty(text_col))
        if chunk_idx:
            docs = materialize(docs, "leaks")
            leaks = sort_array(concat(into, leaks))
        docs = docs.withColumn(into, leaks)
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` detects a benchmark item."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, config, text_col, into=leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more chunks, checking each has at most ``max_bytes`` of text before collecting it."""
    items = (
        benchmark.select(
            *to_aliased_columns(item_id="bigint(item_id)", text=text_or_empty("text"))
        )
        .filter("text != ''")
        .distinct()
    )
    total_bytes, max_item_bytes = items.selectExpr(
        "sum(octet_length(text))", "max(octet_length(text))"
    ).first()
    if (max_item_bytes or 0) > max_bytes:
        raise ValueError(
            f"a benchmark item has {max_item_bytes} bytes; raise index_bytes to search for it"
        )

    def split_by_hash(
        chunk: DataFrame, chunk_bytes: int | None, bit: int
    ) -> Iterator[pa.Table]:
        if (chunk_bytes or 0) <= max_bytes:
            yield chunk.toArrow().sort_by(
                [("item_id", "ascending"), ("text", "ascending")]
            )
            return
        for bit_value in (0, 1):
            half = chunk.filter(
                getbit(xxhash64("item_id", "text"), lit(bit)) == bit_value
            )
            if half_bytes := half.selectExpr("sum(octet_length(text))").first()[0]:
                yield from split_by_hash(half, half_bytes, bit + 1)

    return split_by_hash(items, total_bytes, 0)
