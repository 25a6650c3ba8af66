"""Tests for costing, stock levels, and item classification on small, hand-checkable datasets."""

from datetime import date

import pytest

from stockcast.plans.audits import unusual_issues
from stockcast.plans.costing import (
    fifo_issue_costs,
    issue_margins,
    moving_average_cost,
    stock_aging,
)
from stockcast.plans.monthly import demand_patterns
from stockcast.plans.purchasing import abc_classes, purchase_cost_trend
from stockcast.plans.stock_levels import inventory_turnover, stockout_spells
from tests.support import make_posting, make_stock_row


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.fixture
def one_item(make_books):
    """Receipts of 10 units at 1.00 and 10 at 3.00, with issues of 4, 12, and 9 that exceed the total received."""
    return make_books(
        receipts=[
            make_posting(day=day, qty=10, actual_cost=cost)
            for day, cost in [("2021-01-01", 1), ("2021-03-01", 3)]
        ],
        issues=[
            make_posting(day=day, qty=qty)
            for day, qty in [("2021-02-01", 4), ("2021-03-01", 12), ("2021-12-01", 9)]
        ],
        stock=[make_stock_row("A", 23)],
    )


def test_fifo_costs_handle_multiple_lots_and_partial_coverage(spark, one_item):
    costs = collect_sorted_tuples(
        fifo_issue_costs(spark, one_item),
        "qty",
        "covered_qty",
        "lot_count",
        "fifo_cost",
    )
    assert costs == [(4, 4, 1, 4.0), (9, 4, 1, 12.0), (12, 12, 2, 24.0)]


def test_moving_average_applies_same_day_receipts_first_and_clamps_units_at_zero(
    spark, one_item
):
    assert tuple(moving_average_cost(spark, one_item).first()) == (
        "A",
        0,
        (6 * 1 + 10 * 3) / 16,
        0,
    )


def test_issue_margins_use_same_day_receipt_cost(spark, one_item):
    assert tuple(issue_margins(spark, one_item).first()) == (
        "A",
        2021,
        3,
        0,
        50,
        4 * 1 + 21 * 3,
        -17,
    )


def test_stock_aging_allocates_latest_lots_and_marks_remainder_unknown(spark, one_item):
    bands = collect_sorted_tuples(
        stock_aging(spark, one_item), "age_band", "band_qty", "band_value"
    )
    assert bands == [("366-730", 10, 10.0), ("91-365", 10, 30.0), ("unknown", 3, None)]


def test_stockouts_and_turnover(spark, make_books):
    # Stock on hand is 5 through 10 January, then 0, then -2, then 73 for ten days in June, and 0 afterwards.
    books = make_books(
        issues=[
            make_posting(day=day, qty=qty)
            for day, qty in [("2021-01-11", 5), ("2021-02-01", 2), ("2021-06-11", 73)]
        ],
        receipts=[make_posting(day="2021-06-01", qty=75)],
        stock=[make_stock_row("A", 0)],
    )
    assert collect_sorted_tuples(
        stockout_spells(spark, books),
        "start_date",
        "restocked_date",
        "days_out",
        "lowest_qty",
    ) == [
        (date(2021, 1, 11), date(2021, 6, 1), 141, -2),
        (date(2021, 6, 11), None, 250, 0),
    ]
    assert collect_sorted_tuples(
        inventory_turnover(spark, books), "demand", "avg_stock"
    ) == [(80, (10 * 5 + 10 * 73) / 365)]


def test_abc_thresholds_are_exclusive(spark, make_books):
    books = make_books(
        issues=[
            make_posting(item_id, cumulative_cost=cost)
            for item_id, cost in zip("wxyz", (80, 15, 2.5, 2.5))
        ]
    )
    classes = collect_sorted_tuples(
        abc_classes(spark, books), "value_rank", "item_id", "abc_class"
    )
    assert classes == [(1, "w", "A"), (2, "x", "B"), (3, "y", "C"), (4, "z", "C")]


def test_cv2_at_threshold_counts_as_high_variability(spark, make_books):
    books = make_books(
        issues=[
            make_posting(day="2021-01-01", qty=3),
            make_posting(day="2021-02-01", qty=17),
        ]
    )
    assert collect_sorted_tuples(
        demand_patterns(spark, books), "cv2", "pattern_name"
    ) == [(0.49, "lumpy")]


def test_constant_cost_has_exactly_zero_trend(spark, make_books):
    receipts = [
        make_posting(day=f"2019-0{month}-07", actual_cost=0.1)
        for month in (1, 1, 1, 4, 9)
    ]
    assert tuple(purchase_cost_trend(spark, make_books(receipts=receipts)).first()) == (
        "A",
        5,
        0.1,
        0,
        0.1,
    )


def test_unusual_issues_flags_quantities_above_ten_times_median(spark, make_books):
    books = make_books(issues=[make_posting(qty=qty) for qty in (1, 1, 2, 3, 25, 26)])
    assert collect_sorted_tuples(unusual_issues(spark, books), "qty", "median_qty") == [
        (26, 2.5)
    ]
