"""Tests for forecast, purchasing, and customer reports on small, hand-checkable datasets."""

from datetime import date
from math import sqrt

import pytest

from stockcast.plans import (
    backtests,
    customers,
    forecasts,
    purchasing,
    reports,
    stock_levels,
    worksheets,
)
from tests.support import (
    index_by_key,
    make_invoice,
    item,
    make_posting,
    make_stock_row,
    write_warehouse,
    make_yearly_postings,
)


def assert_rows_approx_equal(df, *expected) -> None:
    actual = df.collect()
    assert len(actual) == len(expected), actual
    assert all(
        any(row == pytest.approx(expected_row) for row in actual)
        for expected_row in expected
    ), actual


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    """Two items with linear demand trending up to 73 and down to -5 in 2022, and one last issued in 2015."""
    receipts = [
        ("2019-01-01", 10, 2.0),
        ("2019-01-01", 5, 4.0),
        ("2019-01-11", 15, 3.0),
        ("2020-01-11", 30, 5.0),
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("planning"),
        issues=[
            *make_yearly_postings("up", [23, 33, 43, 53, 63]),
            *make_yearly_postings("down", [20, 15, 10, 5, 0]),
            make_posting("idle", "2015-02-15"),
            make_posting("up", "2022-01-20", 11),
        ],
        receipts=[
            *(
                make_posting("up", day, qty, actual_cost=cost)
                for day, qty, cost in receipts
            ),
            make_posting("up", "2020-05-01", -10, actual_cost=9.0),
            make_posting("idle", "2020-05-01", 8, actual_cost=2.5),
        ],
        item_master=[item("up", "V1"), item("down", "V1"), item("idle", None)],
        stock=[
            make_stock_row("up", 20, on_order=15, committed_qty=5),
            make_stock_row("down", 4, committed_qty=6),
            make_stock_row("idle", 8, on_order=3),
        ],
    )


def test_available_stock_accounts_for_orders_and_commitments(spark, books):
    assert_rows_approx_equal(
        worksheets.available_stock(spark, books), ("up", 30), ("down", -2), ("idle", 11)
    )


def test_receipt_profile(spark, books):
    up = ("up", 10.0, 0, 0, 30, 20, 0, 1.0, 0, 0, 3, 2, 0)
    idle = ("idle", 1.6, 0, 0, 0, 8, 0, 0.2, 0, 0, 0, 1, 0)
    assert_rows_approx_equal(reports.receipt_profile(spark, books), up, idle)


def test_stock_projection_treats_negative_bound_as_zero_usage(spark, books):
    projection_df = forecasts.stock_projection(spark, books).filter("days_ahead = 90")
    assert_rows_approx_equal(
        projection_df, ("up", 90, 30, 18, 18, 12, 12), ("down", 90, -2, 0, 0, -2, -2)
    )


def test_prediction_intervals(spark, make_books):
    # The regression line for 0, 0, 5, 0, 0 is constant at 1, with a residual sum of squares of 20.
    books = make_books(
        issues=make_yearly_postings("A", [0, 0, 5, 0, 0]), item_master=[item("A")]
    )
    half_widths = {
        2016 + x: 1.638 * sqrt(20 / 3 * (1.2 + (x - 3) ** 2 / 10)) for x in (6, 7, 8)
    }
    expected = [
        ("A", year, 1, 1 - half_width, 1 + half_width)
        for year, half_width in half_widths.items()
    ]
    assert_rows_approx_equal(
        forecasts.forecast_prediction_intervals(spark, books), *expected
    )


def test_r_squared_is_rounded_to_four_decimal_places(spark, make_books):
    # The regression explains 12.1 of the total sum of squares of 17.2.
    books = make_books(
        issues=make_yearly_postings("A", [1, 0, 4, 3, 5]), item_master=[item("A")]
    )
    assert_rows_approx_equal(
        worksheets.trend_quality(spark, books), ("A", 17.2, 5.1, 0.7035)
    )


def test_vendor_forecast_rollup(spark, books):
    totals = (2, 43, 48, 53, 58, 63, 5, 68, 68, 68)
    assert_rows_approx_equal(
        forecasts.vendor_forecast_rollup(spark, books),
        (False, "V1", *totals),
        (True, None, *totals),
    )


def test_forecast_tracking_after_46_days(spark, books):
    assert_rows_approx_equal(
        forecasts.forecast_tracking(spark, books),
        ("up", 11, 9.2, 9.2, "above"),
        ("down", 0, 0, 0, "within"),
    )


def test_forecast_method_scores(spark, make_books):
    books = make_books(
        issues=make_yearly_postings("A", [1, 2, 3, 4, 5, 7], 2016)
        + make_yearly_postings("B", [2, 2, 2, 2, 2, 1], 2016)
    )
    scores_df = (
        backtests.forecast_method_scores(spark, books)
        .filter("forecast_year = 2021")
        .drop("forecast_year")
    )
    trend = (1, 1, 0)
    mean = (2.5, sqrt(8.5), -1.5)
    last_year = (1.5, sqrt(2.5), -0.5)
    assert_rows_approx_equal(
        scores_df,
        (5, "trend", 2, *trend),
        (5, "mean", 2, *mean),
        (5, "last_year", 2, *last_year),
    )


def test_reorder_list(spark, books):
    up = ("up", "V1", 30, 73, 43, 5, 215)
    down = ("down", "V1", -2, -5, 2, None, None)
    assert_rows_approx_equal(purchasing.reorder_list(spark, books), up, down)


def test_all_stock_is_excess_for_item_without_demand(spark, books):
    assert_rows_approx_equal(
        purchasing.excess_stock(spark, books), ("idle", None, 11, 0, 11, 3, 27.5)
    )


def test_safety_stock(spark, books):
    mean, stddev = 63 / 365, 63 * sqrt(364) / 365
    safety_stock = 1.645 * stddev * sqrt(30)
    expected = ("up", mean, stddev, safety_stock, 30 * mean + safety_stock, 30, True)
    assert_rows_approx_equal(purchasing.safety_stock_levels(spark, books), expected)


def test_vendor_spend(spark, books):
    assert_rows_approx_equal(
        purchasing.vendor_spend(spark, books),
        ("V1", 2019, 3, 1, 85, 1, None, None),
        ("V1", 2020, 2, 1, 60, 0.75, 85, -25),
        (None, 2020, 1, 1, 20, 0.25, None, None),
    )


def test_receipt_intervals(spark, books):
    rows_by_item = index_by_key(purchasing.receipt_intervals(spark, books), "item_id")
    assert rows_by_item["up"][1:] == (
        3,
        date(2019, 1, 1),
        date(2020, 1, 11),
        20,
        187.5,
        187.5,
        365,
    )
    assert rows_by_item["idle"][-4:] == (8, None, None, None)


def test_dead_stock(spark, books):
    down = ("down", 4, date(2020, 6, 1), 624, None, None)
    idle = ("idle", 8, date(2015, 2, 15), 2557, 2.5, 20)
    assert_rows_approx_equal(stock_levels.dead_stock(spark, books), down, idle)


@pytest.fixture
def billed(make_books):
    """Invoice 1 has two customers, 2 is duplicated, 3 is billed to the house account, and 9 is missing."""
    issues = [
        (2020, 4, 1),
        (2021, 2, 1),
        (2021, 6, 2),
        (2021, 3, 3),
        (2021, 1, 4),
        (2021, 50, 9),
    ]
    invoice_rows = [
        (1, "bo"),
        (1, "al"),
        (2, "cy"),
        (2, "cy"),
        (3, "house"),
        (4, "di"),
        (5, "al"),
    ]
    return make_books(
        issues=[
            make_posting("A", f"{year}-06-01", qty, f"Invoice # {invoice_no}")
            for year, qty, invoice_no in issues
        ],
        invoices=[make_invoice(*row) for row in invoice_rows],
    )


def test_customer_demand_trend(spark, billed):
    assert index_by_key(customers.customer_demand_trend(spark, billed), "customer_id")[
        "al"
    ][2:] == (2, 6, 0.8, 3.6)


def test_top_customers_break_ties_by_name(spark, billed):
    expected = (
        ("A", 1, "al", 6, 6 / 16, 4),
        ("A", 2, "cy", 6, 6 / 16, 4),
        ("A", 3, "house", 3, 3 / 16, 4),
    )
    assert_rows_approx_equal(customers.top_customers_per_item(spark, billed), *expected)


def test_external_issue_sizes(spark, billed):
    # The external issue quantities are 4, 4, 2, 2, 6, 6, and 1.
    assert_rows_approx_equal(
        customers.external_issue_sizes(spark, billed),
        ("A", 7, 25 / 7, 113 / 7 - (25 / 7) ** 2, 6, 1),
    )


def test_invoice_match_audit(spark, billed):
    duplicates = (1, 2, 2, 2, "repeated"), (2, 1, 2, 1, "repeated")
    unmatched = (5, 0, 1, 1, "no_issues"), (9, 1, 0, 0, "no_invoice")
    assert_rows_approx_equal(
        customers.invoice_match_audit(spark, billed), *duplicates, *unmatched
    )
