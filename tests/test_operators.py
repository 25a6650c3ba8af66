"""Test the operators that handle data skew against naive implementations of the same logic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from stockcast.operators import baskets
from stockcast.operators.baskets import find_frequent_pairs
from stockcast.operators.components import connected_components
from stockcast.operators.joins import skew_join, sparse_left_join
from stockcast.operators.running import (
    SLICE_COLUMN,
    add_running_totals,
    assign_range_slices,
)
from tests.support import assert_same_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(ROW_COUNT).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 997) AS k", "pmod(hash(id), 100) - 50L AS v"
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def get_max_group_fraction(df, group_cols) -> float:
    return (
        df.groupBy(group_cols).count().agg(F.max("count") / F.sum("count")).first()[0]
    )


@pytest.mark.parametrize("keys", [["k"], ["k", "v"]])
def test_running_totals_match_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("v", "id")
    sparse_expr = "IF(id % 5000 = 0, id, NULL)"
    expected_df = skewed.withColumns(
        {
            "total": F.sum("v").over(window),
            "peak": F.max(expr(sparse_expr)).over(window),
        }
    )
    assert_same_rows(
        add_running_totals(
            skewed, keys, ["v", "id"], {"total": "v"}, {"peak": sparse_expr}
        ),
        expected_df,
    )


def test_hot_key_is_split_into_range_slices(skewed):
    assert (
        get_max_group_fraction(
            assign_range_slices(skewed, ["k"], ["id"]), ["k", SLICE_COLUMN]
        )
        < 1 / 16
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, no_broadcast, how):
    left = skewed.selectExpr("nullif(k, 5) AS k", "v")
    right = spark.range(900).selectExpr("nullif(id % 600, 7) AS k", "id AS w")
    assert_same_rows(skew_join(left, right, ["k"], how), left.join(right, ["k"], how))


@pytest.mark.parametrize(
    "hot_on_the_left, hot_on_the_right", [(0, 0), (1, 0), ("NULL", "NULL")]
)
def test_skew_left_join_handles_hot_keys_on_both_sides(
    spark, no_broadcast, hot_on_the_left, hot_on_the_right
):
    left = spark.range(600).selectExpr(
        f"IF(id % 3 = 0, {hot_on_the_left}, id - 1) AS k", "id AS v"
    )
    right = spark.range(600).selectExpr(
        f"IF(id % 2 = 0, {hot_on_the_right}, id) AS k", "id % 4 AS w"
    )
    assert_same_rows(
        skew_join(left, right, ["k"], "left", right_repeats=True),
        left.join(right, ["k"], "left"),
    )


def test_sparse_left_join_matches_regular_join_and_shuffles_few_rows(
    spark, skewed, no_broadcast
):
    left = skewed.selectExpr("nullif(id, 5) AS k", "v")
    right = spark.range(0, ROW_COUNT, 100).selectExpr(
        "nullif(id DIV 200 * 200, 400) AS k", "id AS w"
    )
    with mock.patch.object(
        type(left), "join", autospec=True, side_effect=type(left).join
    ) as join_spy:
        joined_df = sparse_left_join(left, right, "k")
    assert_same_rows(joined_df, left.join(right, "k", "left"))
    [shuffled_df] = [
        call.args[0] for call in join_spy.call_args_list if call.args[2] == "k"
    ]
    assert shuffled_df.count() < 0.02 * ROW_COUNT


def test_skew_join_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(997).selectExpr("id AS k", "id AS w")
    max_fractions = [
        get_max_group_fraction(
            joined_df.withColumn("task", spark_partition_id()), "task"
        )
        for joined_df in (
            skewed.join(lookup_df, "k"),
            skew_join(skewed, lookup_df, ["k"]),
        )
    ]
    assert max_fractions[0] > 0.5 and max_fractions[1] < 0.25


@pytest.mark.parametrize("block_size", [4, 19])
@pytest.mark.parametrize(
    "min_baskets, min_jaccard",
    [(3, Fraction(0)), (1, Fraction(0)), (2, Fraction(1, 4))],
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, min_jaccard, block_size):
    rng = random.Random(min_baskets)
    random_baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 4, 9, 20, 45])) for _ in range(60)
    ]
    item_counts = Counter(str(item) for basket in random_baskets for item in basket)
    pair_counts = Counter(
        pair
        for basket in random_baskets
        for pair in combinations(sorted(map(str, basket)), 2)
    )
    expected = [
        (a, b, support, item_counts[a], item_counts[b])
        for (a, b), support in pair_counts.items()
        if support >= min_baskets
        and Fraction(support, item_counts[a] + item_counts[b] - support) >= min_jaccard
    ]
    rows = [
        (basket_id, str(item))
        for basket_id, basket in enumerate(random_baskets)
        for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "basket long, item_id string")
    pairs_df = find_frequent_pairs(
        basket_items_df, min_baskets, min_jaccard, block_size
    )
    assert expected and sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_frequent_pairs_avoid_pair_explosion_for_huge_baskets(spark):
    # Two baskets of 200,000 items would generate 40 billion pairs; only one pair also occurs in a third basket.
    huge_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "string(id DIV 2) AS item_id"
    )
    basket_items_df = huge_baskets_df.union(
        spark.sql("VALUES (2, '5'), (2, '6'), (3, '7')")
    )
    assert list(map(tuple, find_frequent_pairs(basket_items_df, 3).collect())) == [
        ("5", "6", 3, 3, 3)
    ]


def test_frequent_pairs_avoid_pair_explosion_for_many_large_baskets(spark):
    # 5,000 large baskets would generate 25 million pairs. Each item is in two of them and in one two-item basket.
    large_baskets_df = spark.range(500_000).selectExpr(
        "id DIV 200 * 2 + id % 2 AS basket", "string(id DIV 2) AS item_id"
    )
    small_baskets_df = spark.range(250_000).selectExpr(
        "-1 - id DIV 2 AS basket", "string(id) AS item_id"
    )
    with mock.patch.object(
        baskets, "_pairs_by_blocks", wraps=baskets._pairs_by_blocks
    ) as block_pairs_spy:
        assert (
            find_frequent_pairs(large_baskets_df.union(small_baskets_df), 3).count()
            == 125_000
        )
    assert block_pairs_spy.call_args.args[0].isEmpty()


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1000 + n) for n in range(1, 50)]
        + [(2000, 2001)]
    )
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (0, 150, 151),
        (1000, 1049, 50),
        (2000, 2001, 2),
    ]
