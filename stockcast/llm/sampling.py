"""Deterministic holdout splits and size-limited stratified samples for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from stockcast.llm.frames import join_lookup, deterministic_uniform
from stockcast.sources.paths import materialize

MAX_LABELS = 256


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Flag holdout rows: true if the CRC-32 of the key as a string is a multiple of ``folds``, false for null keys."""
    return coalesce(crc32(col(key).cast("string")) % folds == 0, lit(False))


def sample_per_label(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` rows per non-null ``label`` by hashing ``id``. Labels with fewer rows are kept in full.

    Duplicate rows are dropped, and the total sample is capped at ``size`` times the number of labels.
    """
    df = df.filter("label IS NOT NULL")
    label_counts_df = materialize(df.groupBy("label").count(), "labels")
    if (n_labels := label_counts_df.count()) > MAX_LABELS:
        raise ValueError(f"cannot learn {n_labels} labels; the most is {MAX_LABELS}")
    approx_rank = deterministic_uniform(col("id")) * col("count")
    sampled_df = (
        join_lookup(df, label_counts_df, {"label": col("label")})
        .filter(approx_rank < size)
        .distinct()
    )
    return (
        sampled_df.orderBy(approx_rank, *df.columns)
        .limit(size * n_labels)
        .select(*df.columns)
    )
