"""Tests for source mixing: per-source targets and dependent rounding."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from stockcast.llm.mixing import (
    MixConfig,
    cyclic_weights,
    fixed_weights,
    plan_mix,
    compute_source_targets,
    sample_mix,
    word_count,
)
from stockcast.llm.queries import source_mix
from stockcast.llm.queries_sql import SOURCE_SIZES
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import assert_same_rows


def compute_expected_targets(sizes):
    """Allocate the total size by cyclic weights 1, 2, 3 in name order (nulls last), capping each source at 3x its size."""
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: Fraction(remaining * weight, sum(uncapped_weights.values()))
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped_weights
                if targets[name] > 3 * sizes[name]
            }
        ):
            return {
                name: float(target) for name, target in {**targets, **capped}.items()
            }
        capped.update(newly_capped)


def assert_valid_mixture(rows):
    """Assert that targets are exact, copies are the rate's floor or ceiling, and each source's error is under one document."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    targets = compute_expected_targets(
        {
            name: sum(row.size for row in source_rows)
            for name, source_rows in rows_by_source.items()
        }
    )
    for name, source_rows in rows_by_source.items():
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        rate = targets[name] / (source_rows[0].source_size or 1)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        max_doc_size = max(
            sum(other.size for other in source_rows if other.doc_id == row.doc_id)
            for row in source_rows
        )
        assert abs(
            sum(row.size * row.copies for row in source_rows) - targets[name]
        ) < max(max_doc_size, 1)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 110, 3.0),
        ("c", 880, 2.0),
        ("d", 0, 1.0),
        ("e", 0, 0.0),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    for share, expected in (
        (1.0, [30, 330, 640, 0, 0]),
        (9.0, [30, 330, 2640, 0, 0]),
        (0.0, [0] * 5),
    ):
        assert [
            row.target
            for row in sorted(compute_source_targets(sources_df, share, 3).collect())
        ] == pytest.approx(expected)


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(spark):
    source_expr = "IF(id % 3 = 0, 'hot', element_at(array('Z', 'a', 'é', '😀', '\uffff', null, ''), int(log2(id)) % 7 + 1))"
    docs = spark.range(1, 1500).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "pmod(hash(id), 50) AS size"
    )
    baseline_rows, repartitioned_rows = (
        sorted(
            plan_mix(
                df, cyclic_weights([1, 2, 3]), col("size"), MixConfig(fan_in=6)
            ).collect()
        )
        for df in (docs, docs.repartition(5))
    )
    assert baseline_rows == repartitioned_rows
    assert_valid_mixture(baseline_rows)


def test_expected_copies_are_independent_of_document_size(spark):
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "string(id DIV 6) AS source", "int(pow(3, id % 6)) AS size"
    )
    plan_df = plan_mix(
        docs, fixed_weights({}, default=1), col("size"), MixConfig(share=1.3, fan_in=2)
    )
    assert [
        mean for _, mean in plan_df.groupBy("size").avg("copies").collect()
    ] == pytest.approx([1.3] * 6, abs=0.025)


@pytest.mark.parametrize("hot_key", ["NULL", "7"])
def test_documents_with_duplicate_keys_are_rounded_separately(spark, hot_key):
    docs = spark.range(900).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS doc_id", "'web' AS source", "id AS size"
    )
    sampled_rows = sample_mix(
        docs, fixed_weights({"web": 1}), col("size"), MixConfig(share=0.2)
    ).collect()
    assert abs(sum(row.size for row in sampled_rows) - 0.2 * sum(range(900))) < 900
    assert 30 < sum(row.size % 3 == 0 for row in sampled_rows) < 90


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    weights = cyclic_weights([1, 2, 3])
    planned_rows = plan_mix(
        docs.withColumn("size", word_count("text")), weights, col("size")
    ).collect()
    assert Counter(row[:4] for row in planned_rows) == Counter(EDGE_CASE_ROWS)
    assert_valid_mixture(planned_rows)
    sampled_rows = sample_mix(docs, weights, word_count("text")).collect()
    assert Counter(map(tuple, sampled_rows)) == Counter(
        row[:4] for row in planned_rows for _ in range(row.copies)
    )


def test_excludes_sources_without_weight(spark):
    sampled_df = sample_mix(
        make_edge_case_documents(spark),
        fixed_weights({"s1": 1, None: 2}),
        lit(1),
        MixConfig(max_copies=1),
    )
    assert Counter(row.source for row in sampled_df.collect()) == {"s1": 8, None: 3}


def test_query_matches_sql_sizes_and_meets_targets(spark, corpus, run_sql):
    mix_df = source_mix(spark, corpus)
    assert_same_rows(
        mix_df.select("doc_id", "size", "source_size").toArrow(), run_sql(SOURCE_SIZES)
    )
    rows = mix_df.collect()
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_valid_mixture(rows)
