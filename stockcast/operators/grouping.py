"""Memory-bounded aggregation for high-cardinality keys, where there are about as many groups as rows.

A plain ``groupBy`` holds all groups of an input split in one task for partial aggregation, and then all groups of a
shuffle partition. That works well with few groups. With many, both grow with the table and the shuffle is no smaller.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stockcast.functions.formulas import to_aliased_columns
from stockcast.operators.joins import find_hot_keys
from stockcast.session import get_shuffle_partitions

GROUPS_PER_TASK = 500_000


def repartition_for_grouping(
    rows: DataFrame,
    partition_col: str,
    agg_exprs: Mapping[str, str],
    groups_per_row: int = 1,
) -> DataFrame:
    """Repartition with a partition count scaled to the row count, so a following ``groupBy`` needs no further shuffle.

    Only hot keys are pre-aggregated, which reduces them to a few rows before the shuffle.

    Args:
        rows: Scanned up to four times. Select only the required columns first.
        partition_col: The column to partition by, which must be one of the ``groupBy`` keys.
        agg_exprs: An aggregate expression for each non-key column. It must be safe to reapply to its own partial results.
        groups_per_row: The maximum number of groups that one row contributes to.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() * groups_per_row / GROUPS_PER_TASK),
    )
    if (hot_keys := find_hot_keys(rows, [partition_col])) is not None:
        hot_values = broadcast(hot_keys.select("_key.*"))
        keys = [name for name in rows.columns if name not in agg_exprs]
        pre_aggregated = (
            rows.join(hot_values, partition_col, "left_semi")
            .groupBy(*keys)
            .agg(*to_aliased_columns(**agg_exprs))
        )
        rows = rows.join(hot_values, partition_col, "left_anti").unionByName(
            pre_aggregated
        )
    return rows.repartition(num_partitions, partition_col)


def aggregate_duplicates(rows: DataFrame, **agg_exprs: str) -> DataFrame:
    """Merge rows that match on every column not in ``agg_exprs``. See :func:`repartition_for_grouping` for ``agg_exprs``."""
    keys = [name for name in rows.columns if name not in agg_exprs]
    # The hash only selects the partition; rows are still grouped by all keys, so collisions are harmless.
    partitioned = repartition_for_grouping(
        rows.withColumn("_route", F.hash(*keys)), "_route", agg_exprs
    )
    return (
        partitioned.groupBy("_route", *keys)
        .agg(*to_aliased_columns(**agg_exprs))
        .drop("_route")
    )
