"""Tests for audits and ledger repair on small, hand-checkable datasets with synthetic data quality issues."""

from datetime import date

import pytest

from stockcast.operators import grouping
from stockcast.plans import audits
from stockcast.plans.forecasts import stock_forecast
from stockcast.plans.repairs import ledger_repair
from stockcast.plans.working_copy import WorkingCopy
from tests.support import (
    item,
    packed,
    get_physical_plan,
    make_posting,
    make_stock_row,
    write_warehouse,
)

FIVE = make_posting("A", qty=5)
LATE = make_posting("A", "2020-12-31", -1)


def collect_tuple_set(df) -> set[tuple]:
    rows = df.collect()
    assert len(set(rows)) == len(rows)
    return set(map(tuple, rows))


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    """Issues (seq 10, 20, ...) with a duplicate, mistyped and unknown IDs, a null quantity, and a backdated posting."""
    return write_warehouse(
        tmp_path_factory.mktemp("audits"),
        issues=[
            FIVE,
            FIVE,
            make_posting("a ", qty=2),
            make_posting("Z"),
            make_posting("A", qty=None),
            LATE,
        ],
        adjustments=[FIVE, make_posting("A", qty=3)],
        item_master=[item("A")],
        stock=[make_stock_row("A", prior_issues=5, prior_adjust=8, mtd_receipts=4)],
        ledger_exports=packed(
            {
                "issues_1": [FIVE],
                "issues_2": [FIVE, "cut,short", LATE, FIVE, LATE],
                "old/issues_3": [],
                "notes": [FIVE],
            }
        ),
    )


def test_ledger_status(spark, books):
    assert collect_tuple_set(audits.ledger_status(spark, books)) == {
        ("issues", 6, 60, "A", date(2020, 12, 31), -1, ""),
        ("receipts", 0, None, None, None, None, None),
        ("adjustments", 2, 20, "A", date(2021, 6, 1), 3, ""),
    }


def test_yearly_item_activity(spark, books):
    activity_df = audits.yearly_item_activity(spark, books).filter("item_id = 'A'")
    assert collect_tuple_set(activity_df) == {
        ("A", 2020, -1, 1, 0, 0, 0, 0),
        ("A", 2021, 10, 3, 0, 0, 8, 2),
    }


def test_stock_reconciliation(spark, books):
    expected = {("A", "prior_issues", 5, 10, -5), ("A", "mtd_receipts", 4, 0, 4)}
    assert collect_tuple_set(audits.stock_reconciliation(spark, books)) == expected


def test_ledger_quality_audit(spark, books):
    assert collect_tuple_set(audits.ledger_quality_audit(spark, books)) == {
        ("issues", 2020, 1, 0, 0, 0, 0, 0, 1),
        ("issues", 2021, 5, 1, 0, 2, 1, 1, 0),
        ("adjustments", 2021, 2, 0, 0, 0, 0, 0, 0),
    }


def test_backdated_postings(spark, books):
    expected = ("issues", 60, "A", date(2020, 12, 31), -1, date(2021, 6, 1), 152, True)
    assert collect_tuple_set(audits.backdated_postings(spark, books)) == {expected}


def test_demand_definition_gap(spark, books):
    assert collect_tuple_set(audits.demand_definition_gap(spark, books)) == {
        ("A", 2021, 10, 5, 3, 8)
    }


def test_repeated_postings(spark, books):
    assert collect_tuple_set(audits.repeated_postings(spark, books)) == {
        ("issues", 10, 20, "A", date(2021, 6, 1), 5, "", 2, 5)
    }


def test_duplicate_detection_scales_partitions_and_skips_map_side_aggregation(
    spark, make_books, monkeypatch
):
    monkeypatch.setattr(grouping, "GROUPS_PER_TASK", 100)
    duplicates_df = audits.repeated_postings(
        spark, make_books(issues=[make_posting(qty=n % 4999) for n in range(5000)])
    )
    plan = get_physical_plan(duplicates_df)
    assert "Aggregate" not in plan.partition("\n\n")[0].partition("Exchange")[2]
    assert ", 50), REPARTITION_BY_NUM" in plan
    assert collect_tuple_set(
        duplicates_df.select("first_seq", "last_seq", "copies")
    ) == {(10, 50_000, 2)}


def test_duplicate_detection_handles_hot_keys_signed_zeros_nans_and_nulls(
    spark, make_books
):
    edge_cases = [
        make_posting("B", unit_price=price)
        for price in (0.0, -0.0, float("nan"), -float("nan"), None, None)
    ]
    swapped_nulls = [
        make_posting("C", status=None, closes=1),
        make_posting("C", status=1, closes=None),
    ]
    duplicates_df = audits.repeated_postings(
        spark, make_books(issues=edge_cases + swapped_nulls + [FIVE] * 2000)
    )
    expected = {(10, 20, 2), (30, 40, 2), (50, 60, 2), (90, 20_080, 2000)}
    assert (
        collect_tuple_set(duplicates_df.select("first_seq", "last_seq", "copies"))
        == expected
    )


def test_item_id_corrections(spark, books):
    assert collect_tuple_set(audits.item_id_corrections(spark, books)) == {
        ("a ", "A", 1, 2)
    }


def test_ledger_repair_is_idempotent_and_feeds_forecast(spark, books, tmp_path):
    for _ in range(2):
        rows = sorted(ledger_repair(spark, books, str(tmp_path)).collect())
        expected_outcomes = (
            "repeated kept kept repeated corrected unknown_item incomplete kept"
        )
        assert [row.outcome for row in rows] == expected_outcomes.split() and rows[4][
            2:4
        ] == ("a ", "A")
    assert (
        stock_forecast(spark, WorkingCopy(spark, books, str(tmp_path)).books)
        .first()
        .demand_2021
        == 5 + 2 + 3
    )
