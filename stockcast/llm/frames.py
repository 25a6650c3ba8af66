"""DataFrame helpers for null-safe column access and for adding result columns without affecting the others."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from stockcast.sources.paths import materialize

MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def bytes_or_empty(column: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def id_or_max(column: str) -> Column:
    """Cast an ID column to long, replacing null with ``MAX_ID``."""
    return coalesce(col(column).cast("long"), lit(MAX_ID))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deterministic_uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1), so task retries produce the same value."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, fields: Iterable[str]
) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    struct_col = unique_column_name(df, "result")
    return (
        df.withColumn(struct_col, struct_expr)
        .withColumns({name: col(struct_col)[name] for name in fields})
        .drop(struct_col)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join a lookup table with null-safe equality and add its non-key columns.

    ``join_keys`` maps lookup columns to expressions on ``df``. Lookup keys must be unique; unmatched rows get nulls.
    Materialize the lookup first, so Spark broadcasts it only if its actual size allows, or else splits skewed partitions.
    """
    struct_col = unique_column_name(df, "found")
    key_aliases = {key: unique_column_name(df, f"key_{key}") for key in join_keys}
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    packed = lookup_df.select(
        *(col(key).alias(name) for key, name in key_aliases.items()),
        struct(*value_cols).alias(struct_col),
    )
    joined = df.join(
        packed,
        [join_keys[key].eqNullSafe(col(name)) for key, name in key_aliases.items()],
        "left",
    )
    return joined.withColumns(
        {name: col(struct_col)[name] for name in value_cols}
    ).drop(struct_col, *key_aliases.values())


def shuffle_join_lookup(
    docs: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Run :func:`join_lookup` as a shuffle hash join, for a narrow lookup table with one row per document.

    Such a table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the documents.
    """
    return join_lookup(docs, lookup_df.hint("shuffle_hash"), join_keys)


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately, as they are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
