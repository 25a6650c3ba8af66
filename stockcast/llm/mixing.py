"""Mix data sources to target weights using pivotal sampling (dependent rounding).

A source sampled at a rate of 1.4 gives every document one copy, plus an extra copy with probability 0.4.
Independent Bernoulli draws would miss the target by a random amount. Instead, undecided documents are paired and
expected size is transferred between them, randomly and without bias, until one is selected or rejected. The other
carries over to the next pairing, up a reduction tree of small groups. Each document keeps its exact inclusion
probability, and each source is within one document's size of its target. See Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", Biometrika 1998.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.llm.frames import (
    join_lookup,
    shuffle_join_lookup,
    unique_column_name,
    deterministic_uniform,
)
from stockcast.sources.paths import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFn = Callable[[DataFrame], DataFrame]


def word_count(column: str) -> Column:
    """Count the tokens delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(col(column), lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingFn:
    """Return a weighting function that looks up each source's weight by name."""
    if not all(0 <= weight < math.inf for weight in (default, *weights.values())):
        raise ValueError("weights must be finite and not negative")
    weight_cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightingFn:
    """Return a weighting function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        partitioned = sources.repartitionByRange(asc_nulls_last("source")).withColumn(
            "part", spark_partition_id()
        )
        partitioned = materialize(partitioned, "sources")
        # This global window processes only one row per partition, regardless of the number of sources.
        partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
        offsets = (
            partitioned.groupBy("part")
            .count()
            .select("part", partition_offset.alias("before"))
        )
        local_idx = (
            row_number().over(
                Window.partitionBy("part").orderBy(asc_nulls_last("source"))
            )
            - 1
        )
        weight = lit([float(w) for w in weights])[
            ((col("before") + local_idx) % len(weights)).cast("int")
        ]
        return partitioned.join(broadcast(offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` size, computed from its ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_copies`` times
    its source's size, and the excess is redistributed until none exceeds its cap. If every source is capped, the
    mix is smaller than requested.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * size_per_weight))
        size_per_weight = (share * total_size - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped


@dataclass(frozen=True)
class MixConfig:
    """Output size, sampling settings and input column names for a data mix.

    Attributes:
        share: Target size of the mix, relative to the total size of all documents.
        max_copies: Maximum number of copies of any document.
        seed: Random seed. With the documents and ``fan_in`` it determines the result, regardless of partitioning.
        fan_in: Number of documents grouped at each node of the reduction tree.
        key: Name of the document ID column.
        source: Name of the source column.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 64
    key: str = "doc_id"
    source: str = "source"

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "share must be at least 0, max_copies at least 1 and fan_in at least 2"
            )

    def identity(self, size: Column) -> Column:
        """Return a document's composite key within its source: ``key`` plus ``size``, as keys can repeat or be null."""
        return struct(
            *to_aliased_columns(
                key=col(self.key), size=greatest(size.cast("long"), lit(0))
            )
        )


def plan_mix(
    docs: DataFrame, weighting: WeightingFn, size: Column, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Add the number of ``copies`` of each document in the mix, with its source's ``source_size`` and ``target``.

    Null is treated as a regular source. Rows with the same source, key and size are rounded together as one document.
    A zero-size document gets the integer part of its source's sampling rate, and a zero-size source yields no copies.

    Args:
        docs: Input documents. Scanned twice.
        weighting: The result of :func:`fixed_weights` or :func:`cyclic_weights`, or a custom weighting function.
        size: Expression for each document's size, such as :func:`word_count`. Null and negative sizes count as 0.
        mix: Output size, sampling settings and input column names.
    """
    return _join_plan(docs, _compute_copy_counts(docs, weighting, size, mix), size, mix)


def sample_mix(
    docs: DataFrame, weighting: WeightingFn, size: Column, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row by the number of copies that :func:`plan_mix` assigns it, keeping the input columns."""
    copies_col = unique_column_name(docs, "copies")
    selected = _compute_copy_counts(docs, weighting, size, mix).filter("copies > 0")
    planned = _join_plan(
        docs,
        selected.select("source", "id", col("copies").alias(copies_col)),
        size,
        mix,
    )
    return planned.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _join_plan(
    docs: DataFrame, plan: DataFrame, size: Column, mix: MixConfig
) -> DataFrame:
    """Left join the plan to the documents on ``source`` and ``id``, adding its non-key columns."""
    identity_col = unique_column_name(docs, "identity")
    join_keys = {"source": col(mix.source), "id": col(identity_col)}
    return shuffle_join_lookup(
        docs.withColumn(identity_col, mix.identity(size)),
        materialize(plan, "copies"),
        join_keys,
    ).drop(identity_col)


def _compute_copy_counts(
    docs: DataFrame, weighting: WeightingFn, size: Column, mix: MixConfig
) -> DataFrame:
    doc_keys = docs.select(
        *to_aliased_columns(source=col(mix.source), id=mix.identity(size))
    )
    doc_sizes = materialize(
        doc_keys.groupBy("source", "id").agg(F.sum("id.size").alias("size")), "sizes"
    )
    sources = doc_sizes.groupBy("source").agg(
        *to_aliased_columns(
            source_size="sum(size)", leaves=f"ceil(count(*) / {mix.fan_in})"
        )
    )
    targets = compute_source_targets(
        materialize(weighting(sources), "weights"), mix.share, mix.max_copies
    )

    doc_rates = join_lookup(doc_sizes, targets, {"source": col("source")})
    doc_rates = with_columns(
        doc_rates,
        rate=f"least(coalesce(try_divide(target, source_size), 0D), {mix.max_copies})",
    )
    leaf_id = pmod(xxhash64(lit(mix.seed), "id"), "leaves")
    candidates = doc_rates.select(
        "source",
        "id",
        "size",
        *to_aliased_columns(mass="size * (rate - floor(rate))", node=leaf_id),
    )
    extra_copies = _select_extra_copies(
        candidates.filter("mass > 0"),
        targets.agg(F.max("leaves")).first()[0] or 1,
        mix.fan_in,
        mix.seed,
    )
    joined = join_lookup(
        doc_rates,
        with_columns(extra_copies, extra="1"),
        {"source": col("source"), "id": col("id")},
    )
    copies_expr = "int(floor(rate)) + coalesce(extra, 0) AS copies"
    return joined.selectExpr("source", "id", "source_size", "target", copies_expr)


def _select_extra_copies(
    candidates: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``source`` and ``id`` of documents that get an extra copy, given the maximum leaf count per source."""
    selected_dfs = []
    while n_nodes:
        draw = deterministic_uniform(
            lit(seed), lit(len(selected_dfs)), col("source"), col("id")
        )
        members = sort_array(
            collect_list(struct("id", "size", "mass", draw.alias("draw")))
        )
        nodes_df = candidates.groupBy("source", "node").agg(members.alias("members"))
        nodes_df = materialize(
            nodes_df.select(
                "source", "node", expr(_pivotal_sampling_expr()).alias("outcome")
            ),
            "meetings",
        )
        selected_dfs.append(nodes_df.selectExpr("source", "explode(outcome.won) AS id"))
        candidates = nodes_df.selectExpr(
            "source",
            "outcome.held.id",
            "outcome.held.size",
            "outcome.mass",
            f"node DIV {fan_in} AS node",
        )
        n_nodes = math.ceil(n_nodes / fan_in) if n_nodes > 1 else 0
    final_draw = deterministic_uniform(lit(seed), lit(-1), col("source"), col("id"))
    selected_dfs.append(
        candidates.filter(final_draw * col("size") < col("mass")).select("source", "id")
    )
    return reduce(DataFrame.unionByName, selected_dfs)


def _pivotal_sampling_expr() -> str:
    """Build the SQL expression that applies pivotal sampling to a node's ``members``.

    The result has the selected IDs (``won``), the undecided document (``held``) and its expected size (``mass``).
    In each pair, one document takes the combined mass up to its size, with a probability preserving both expectations.
    """
    total_mass = "(so_far.mass + next.mass)"
    max_mass = f"least(so_far.held.size, {total_mass})"
    min_mass = f"greatest(0, {total_mass} - next.size)"

    def carry_over_expr(doc: str) -> str:
        return f"named_struct('held', {doc}, 'mass', {total_mass}, 'won', so_far.won)"

    def select_doc_expr(doc: str, other_doc: str) -> str:
        selected_ids = f"array_append(so_far.won, {doc}.id)"
        return f"named_struct('held', {other_doc}, 'mass', {total_mass} - {doc}.size, 'won', {selected_ids})"

    return f"""
        aggregate(
            slice(members, 2, size(members)),
            named_struct('held', members[0], 'mass', members[0].mass, 'won', slice(members.id, 1, 0)),
            (so_far, next) -> IF(
                next.draw * ({max_mass} - {min_mass}) < so_far.mass - {min_mass},
                IF({total_mass} < so_far.held.size, {carry_over_expr("so_far.held")}, {select_doc_expr("so_far.held", "next")}),
                IF({total_mass} < next.size, {carry_over_expr("next")}, {select_doc_expr("next", "so_far.held")})
            )
        )
    """
