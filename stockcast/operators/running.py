"""Running sums and maxima in row order, for groups too large for one task.

A window partitioned by item sends all of an item's postings to one task. This module range-partitions large groups
into slices of consecutive rows, evaluates the window within each slice, and then combines the result with the totals
of the group's preceding slices. Slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Slices are hash-partitioned, so use several per task to even out collisions.
SLICES_PER_TASK = 4
SAMPLED_ROWS_PER_SLICE = 24


def assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Split large groups into range slices, each a fraction of the average partition size.

    Adds a ``_slice`` index that is non-decreasing in sort order, and ``_is_cut``, which flags groups that were split.
    """
    with_sort_key = df.withColumn("_place", struct(*order_cols))
    boundaries, max_boundaries = _sample_slice_boundaries(
        with_sort_key, keys, df.count() if at_most is None else at_most
    )
    sliced = with_columns(
        with_sort_key.join(broadcast(boundaries), list(keys), "left"),
        _is_cut="_cuts IS NOT NULL",
        **{SLICE_COLUMN: "0"},
    )
    # Binary search for the number of boundaries at or before each row, unrolled so that it stays in generated code.
    for power in reversed(range(max_boundaries.bit_length())):
        step = f"{SLICE_COLUMN} + IF(get(_cuts, {SLICE_COLUMN} + {2**power - 1}) <= _place, {2**power}, 0)"
        sliced = with_columns(sliced, **{SLICE_COLUMN: step})
    return sliced.drop("_place", "_cuts")


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[DataFrame, int]:
    """Return the sorted slice boundaries (``_cuts``) of each large group, and the maximum number in any group.

    The sample size, and so the number of boundaries, scales with the partition count rather than the row count.
    Boundaries are collected to the driver once so that every plan branch and task retry uses the same slices.
    """
    spark = df.sparkSession
    sample_size = (
        SAMPLED_ROWS_PER_SLICE * SLICES_PER_TASK * get_shuffle_partitions(spark)
    )
    sample = df.select(*keys, "_place").sample(
        fraction=min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    every_nth = f"filter(sort_array(collect_list(_place)), (place, i) -> (i + 1) % {SAMPLED_ROWS_PER_SLICE} = 0)"
    boundaries = (
        sample.groupBy(*keys)
        .agg(*to_aliased_columns(_cuts=every_nth))
        .filter("size(_cuts) > 0")
        .toArrow()
    )
    return spark.createDataFrame(boundaries), max(
        map(len, boundaries["_cuts"]), default=0
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add the running sum or running maximum of each named expression within each group.

    Args:
        df: Scanned several times, so materialize it first if it is expensive to compute.
        keys: Grouping columns. Must not be null.
        order_cols: Columns to sort by, ascending. Must be unique within a group.
        sums: Expressions to sum, by output column name. Must not be null.
        maxima: Expressions to take the maximum of, by output column name. Nulls are ignored, so a struct whose
            first field is increasing forward-fills its latest value.
        at_most: A tight upper bound on the row count, which avoids a ``count()``.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(maxima, "max")}
    aggregates = {
        name: F.expr(f"{agg_funcs[name]}({expr})")
        for name, expr in {**sums, **maxima}.items()
    }
    sliced = assign_range_slices(df, keys, order_cols, at_most)

    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = with_columns(
        sliced,
        **{
            name: aggregate.over(slice_window) for name, aggregate in aggregates.items()
        },
    )

    # Only split groups need offsets, so this has at most two rows per boundary.
    slice_totals = (
        sliced.filter("_is_cut")
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*to_aliased_columns(**aggregates))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = {
        f"_{name}_before": F.expr(f"{agg_funcs[name]}({name})").over(preceding_window)
        for name in aggregates
    }
    offsets = broadcast(
        slice_totals.select(*keys, SLICE_COLUMN, *to_aliased_columns(**offset_exprs))
    )

    return with_columns(
        local_totals.join(offsets, [*keys, SLICE_COLUMN], "left"),
        **{name: f"{name} + coalesce(_{name}_before, 0)" for name in sums},
        **{name: f"greatest({name}, _{name}_before)" for name in maxima},
    ).select(*df.columns, *aggregates)
