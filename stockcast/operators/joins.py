"""Skew-resistant equi-joins for tables dominated by a few hot keys.

Ledgers are naturally skewed: every issue without an invoice number maps to number 0, and one fast-moving item can
have more rows than the rest of the catalogue. Adaptive query execution (AQE) splits a skewed partition only when
both sides come directly from a shuffle, which is not the case when one side is an aggregate, or in streaming.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from stockcast.functions.formulas import (
    with_columns,
    filter_not_null,
    to_aliased_columns,
)
from stockcast.schemas import INTEGER, build_schema
from stockcast.session import create_local_df, get_shuffle_partitions
from stockcast.sources.paths import materialize

HOT_KEY_SAMPLE_FRACTION = 0.02
# Salted keys are hash-partitioned, so keep each well below the average partition size in case several collide.
SALTS_PER_SHARE = 8
# Maximum 64-bit words in a broadcast Bloom filter. More keys raise the false positive rate but cause no false negatives.
MAX_FILTER_WORDS = 2**22


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot ``_key`` with the number of ``_salts`` it needs, or None if there are no hot keys.

    A key is hot if it exceeds the average partition size in a sample, so there are fewer hot keys than partitions.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    sample = df.select(struct(*keys).alias("_key")).sample(
        fraction=HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    top_keys = (
        sample.rollup("_key")
        .count()
        .orderBy(desc("count"), "_key")
        .limit(num_partitions + 1)
    )
    counts = dict(top_keys.collect())
    avg_size = counts.pop(None, 0) / num_partitions
    hot_keys = [
        (key, math.ceil(SALTS_PER_SHARE * count / avg_size))
        for key, count in counts.items()
        if count > avg_size
    ]
    return (
        create_local_df(
            spark,
            hot_keys,
            build_schema(_key=sample.schema["_key"].dataType, _salts=INTEGER),
        )
        if hot_keys
        else None
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    right_repeats: bool = False,
    left_profile: DataFrame | None = None,
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, salting hot keys to spread them across partitions.

    The right side is broadcast if its estimated size is within the threshold. Otherwise the left rows of each hot
    key are distributed over as many salts as the key needs, and only the right rows of those keys are replicated.

    Args:
        left: The side that may have hot keys. Select only the required columns first.
        right: The lookup side.
        keys: Columns to join on.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        right_repeats: Whether ``right`` may also have hot keys. Supported for ``inner`` and ``left`` joins only.
        left_profile: Rows to sample for hot keys when ``left`` is a stream or expensive to compute.
    """
    if how not in (
        ("inner", "left")
        if right_repeats
        else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"cannot balance a {how} join")
    keys = list(keys)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys, how)

    right = filter_not_null(right, *keys)
    hot_left = find_hot_keys(left if left_profile is None else left_profile, keys)
    hot_right = find_hot_keys(right, keys) if right_repeats else None
    salt_cols = []
    if hot_left is not None:
        salt_cols.append("_left_salt")
        left = _assign_salts(left, keys, hot_left, "_left_salt")
        right = _replicate_per_salt(right, keys, hot_left, "_left_salt")
    if hot_right is None:
        return left.join(right, keys + salt_cols, how).drop(*salt_cols)

    salt_cols.append("_right_salt")
    right = _assign_salts(right, keys, hot_right, "_right_salt").withColumn(
        "_matched", lit(True)
    )
    joined = _replicate_per_salt(left, keys, hot_right, "_right_salt").join(
        right, keys + salt_cols, how
    )
    # A hot key on the right is non-null and always has matches, so unmatched replicas are not real outer join rows.
    return joined.filter("_right_salt = 0 OR _matched").drop("_matched", *salt_cols)


def sparse_left_join(
    left: DataFrame, right: DataFrame, key: str, left_profile: DataFrame | None = None
) -> DataFrame:
    """Left join for cases where few left rows match, avoiding a shuffle of the unmatched rows.

    Spark often overestimates the size of a computed side, so ``right`` is materialized to get its actual size. If it is
    still too large, a Bloom filter of its keys is broadcast instead, and only the left rows that pass it are joined.
    If ``left`` is a stream, ``right`` is always materialized and ``left_profile`` is required to detect hot keys.
    """
    if left.isStreaming or not fits_broadcast(right):
        right = materialize(right, "lookup")
    if fits_broadcast(right):
        return left.join(broadcast(right), key, "left")

    key_hash = f"xxhash64({key})"
    word_index = (
        f"pmod({key_hash}, {min(right.count() // 2, MAX_FILTER_WORDS - 1) | 1})"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter = materialize(
        right.groupBy(*to_aliased_columns(_word=word_index)).agg(
            *to_aliased_columns(_bits=f"bit_or({mask})")
        ),
        "filter",
    )

    def apply_bloom_filter(df: DataFrame, is_candidate: bool) -> DataFrame:
        probed = with_columns(df, _word=word_index).join(
            broadcast(bloom_filter), "_word", "left"
        )
        might_contain = f"{key} IS NOT NULL AND (~coalesce(_bits, 0) & ({mask})) = 0"
        return probed.filter(f"({might_contain}) = {is_candidate}").select(*df.columns)

    if left.isStreaming:
        joined = skew_join(
            apply_bloom_filter(left, True),
            right,
            [key],
            "left",
            left_profile=apply_bloom_filter(left_profile, True),
        )
    else:
        # Both sides come directly from a shuffle, so AQE splits the skewed partitions.
        joined = apply_bloom_filter(left, True).join(right, key, "left")
    return joined.unionByName(apply_bloom_filter(left, False), allowMissingColumns=True)


def _with_salt_count(df: DataFrame, keys: list[str], hot_keys: DataFrame) -> DataFrame:
    return (
        df.withColumn("_key", struct(*keys))
        .join(broadcast(hot_keys), "_key", "left")
        .drop("_key")
    )


def _assign_salts(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Assign each hot-key row a salt from 1 to ``_salts``, and other rows 0. Deterministic across task retries."""
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), "_salts") + 1
    return (
        _with_salt_count(df, keys, hot_keys)
        .withColumn(salt_col, coalesce(salt, lit(0)))
        .drop("_salts")
    )


def _replicate_per_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each hot-key row once per salt, and assign other rows salt 0."""
    exploded_salts = expr("explode(coalesce(sequence(1L, _salts), array(0L)))")
    return (
        _with_salt_count(df, keys, hot_keys)
        .withColumn(salt_col, exploded_salts)
        .drop("_salts")
    )
