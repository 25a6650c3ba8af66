"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in large baskets.

A basket of n items has n²/2 pairs. A spurious reference number on many issues creates a large basket, almost all of
whose pairs occur nowhere else. Large baskets are therefore prefix-filtered, as in set-similarity joins: a pair that
shares at least t baskets still shares one after each item's t - 1 largest are dropped. The filtered baskets are only
used to generate candidate pairs, whose shared large baskets are then counted exactly by joining to the memberships.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.operators.joins import skew_join
from stockcast.operators.running import add_running_totals
from stockcast.sources.paths import materialize

# Baskets up to this size are paired within one row. Larger ones are split into blocks of about this size.
BLOCK_SIZE = 64

_ITEM_LIST = "sort_array(collect_list(item_id))"
_PAIR = ["item_a", "item_b"]


def find_frequent_pairs(
    members: DataFrame,
    min_baskets: int,
    min_jaccard: Fraction = Fraction(0),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that meet both thresholds, with ``baskets_both``, ``baskets_a`` and ``baskets_b``.

    Args:
        members: Distinct ``(basket, item_id)`` rows. Scanned several times.
        min_baskets: Minimum number of baskets that a pair must share.
        min_jaccard: Minimum Jaccard similarity: baskets with both items divided by baskets with either.
        block_size: See ``BLOCK_SIZE``. Controls how the work is partitioned and does not affect the result.
    """
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator

    def meets_thresholds(support: str) -> str:
        return f"{support} >= {min_baskets} AND ({support}) * {denominator + numerator} >= (baskets_a + baskets_b) * {numerator}"

    frequent_items = (
        members.groupBy("item_id")
        .agg(*to_aliased_columns(baskets="count(*)"))
        .filter(f"baskets >= {min_baskets}")
    )
    with_sizes = _with_basket_sizes(
        materialize(
            skew_join(members, frequent_items, ["item_id"]), "frequent-members"
        ),
        block_size,
    )
    large_members = materialize(with_sizes.filter("size IS NOT NULL"), "large-members")
    item_counts = with_sizes.groupBy("item_id").agg(
        *to_aliased_columns(baskets="count(*)", large="count(size)")
    )

    min_overlap = f"greatest({min_baskets}, (baskets * {numerator} + {denominator - 1}) DIV {denominator})"
    large_pairs = _pairs_by_blocks(
        _prefix_filter_baskets(large_members, min_overlap), block_size
    )
    pairs = (
        _explode_basket_pairs(with_sizes.filter("size IS NULL"))
        .union(large_pairs)
        .groupBy(*_PAIR)
        .agg(*to_aliased_columns(met="sum(met)"))
    )
    item_counts = materialize(item_counts, "basket-items")
    for side in "ab":
        key_expr = f"item_id AS item_{side}"
        side_counts = item_counts.selectExpr(
            key_expr, f"baskets AS baskets_{side}", f"large AS large_{side}"
        )
        pairs = skew_join(
            pairs,
            side_counts,
            [f"item_{side}"],
            left_profile=members.selectExpr(key_expr),
        )
    candidates = materialize(
        pairs.filter(meets_thresholds("met + least(large_a, large_b)")),
        "possible-pairs",
    )
    pair_counts = candidates.join(
        _count_shared_large_baskets(candidates, large_members), _PAIR, "left"
    )
    support_expr = "met + coalesce(shared, 0) AS baskets_both"
    return pair_counts.selectExpr(
        *_PAIR, support_expr, "baskets_a", "baskets_b"
    ).filter(meets_thresholds("baskets_both"))


def _with_basket_sizes(members: DataFrame, size_threshold: int) -> DataFrame:
    """Add each member's basket ``size``, which is null unless it exceeds ``size_threshold``."""
    sizes = (
        members.groupBy("basket")
        .agg(*to_aliased_columns(size="count(*)"))
        .filter(f"size > {size_threshold}")
    )
    return skew_join(members, materialize(sizes, "basket-sizes"), ["basket"], "left")


def _prefix_filter_baskets(large_members: DataFrame, min_overlap: str) -> DataFrame:
    """Drop each item from its ``min_overlap`` - 1 largest baskets, then recompute sizes and discard singletons."""
    ranked = add_running_totals(
        with_columns(large_members, smallness="-size"),
        ["item_id"],
        ["smallness", "basket"],
        {"place": "1"},
    )
    prefixes = materialize(
        ranked.filter(f"place >= {min_overlap}").select("basket", "item_id"), "prefixes"
    )
    return _with_basket_sizes(prefixes, 1).filter("size IS NOT NULL")


def _count_shared_large_baskets(
    pairs: DataFrame, large_members: DataFrame
) -> DataFrame:
    """Count the large baskets ``shared`` by each pair, probing from the item that appears in fewer of them."""
    probe_exprs = (
        "IF(large_a <= large_b, item_a, item_b) AS item_id",
        "IF(large_a <= large_b, item_b, item_a) AS other",
    )
    probes = pairs.filter("least(large_a, large_b) > 0").selectExpr(
        *_PAIR, *probe_exprs
    )
    probe_baskets = skew_join(
        probes,
        large_members.select("item_id", "basket"),
        ["item_id"],
        right_repeats=True,
    )
    shared_baskets = probe_baskets.join(
        large_members.selectExpr("item_id AS other", "basket"),
        ["other", "basket"],
        "left_semi",
    )
    return shared_baskets.groupBy(*_PAIR).agg(*to_aliased_columns(shared="count(*)"))


def _explode_basket_pairs(members: DataFrame) -> DataFrame:
    item_lists = members.groupBy("basket").agg(*to_aliased_columns(items=_ITEM_LIST))
    exploded = item_lists.selectExpr("items", "posexplode(items) AS (place, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b", "1 AS met"
    )


def _pairs_by_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Generate candidate pairs from large baskets, with each pair of blocks as a separate unit of work.

    These pairs are only candidates, so their co-occurrence count ``met`` is 0.
    """
    blocks = with_columns(
        with_columns(members, blocks=f"ceil(size / {block_size})"),
        block="pmod(xxhash64(item_id), blocks)",
    )
    item_lists = blocks.groupBy("basket", "blocks", "block").agg(
        *to_aliased_columns(items=_ITEM_LIST)
    )
    low_blocks = item_lists.selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "items",
    )
    high_blocks = item_lists.selectExpr(
        "basket",
        "explode(sequence(0L, block)) AS low",
        "block AS high",
        "items AS others",
    )
    block_pairs = low_blocks.join(high_blocks.hint("merge"), ["basket", "low", "high"])
    pairs = with_columns(
        with_columns(block_pairs, one="explode(items)"), other="explode(others)"
    ).filter("low < high OR one < other")
    return pairs.selectExpr(
        "least(one, other) AS item_a", "greatest(one, other) AS item_b", "0 AS met"
    )
