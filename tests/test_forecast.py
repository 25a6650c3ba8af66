"""Tests for the yearly forecast: worked examples, a NumPy reference fit, and property-based checks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast import ForecastConfig
from stockcast.config import DEFAULT_CONFIG
from stockcast.operators.forecast import fit_trend_forecast
from stockcast.plans.backtests import forecast_backtest
from stockcast.plans.forecasts import (
    forecast_coverage,
    regression_diagnostics,
    stock_forecast,
)
from stockcast.plans.reports import inventory_detail
from tests.support import (
    index_by_key,
    item,
    make_posting,
    make_stock_row,
    make_yearly_postings,
)

# Each case is (yearly demand, on-hand stock, expected). The expected values are the mean, slope,
# intercept, R-squared, slope standard error, forecast bounds, mean bounds and days of supply.
WORKED_EXAMPLES = {
    "line": ([10, 20, 30, 40, 50], 120, (30, 10, 0, 1, 0, 60, 60, 30, 30, 730, 730)),
    "noisy": (
        [12, 15, 11, 20, 22],
        40,
        (16, 2.5, 8.5, 0.6649, 1.02, 29.51, 17.49, 17.68, 14.32, 495, 835),
    ),
    "flat": ([7, 7, 7, 7, 7], 14, (7, 0, 7, None, 0, 7, 7, 7, 7, 730, 730)),
    "to zero": (
        [50, 40, 30, 20, 10],
        30,
        (30, -10, 60, 1, 0, 0, 0, 30, 30, None, None),
    ),
    "negative": (
        [100, 60, 30, 5, 0],
        25,
        (39, -25.5, 115.5, 0.9397, 3.73, -15.61, -59.39, 45.11, 32.89, -585, -154),
    ),
    "unstocked": (
        [0, 0, 9, 0, 0],
        None,
        (1.8, 0, 1.8, 0, 1.47, 10.42, -6.82, 4.21, -0.61, None, None),
    ),
    "cancels": (
        [5, -5, 0, 0, 0],
        -3,
        (0, -0.5, 1.5, 0.05, 1.26, 5.88, -8.88, 2.06, -2.06, -186, 123),
    ),
    "tie": ([730] * 5, 5, (730, 0, 730, None, 0, 730, 730, 730, 730, 2, 2)),
}


def test_forecast_matches_worked_examples(spark, make_books):
    data_dir = make_books(
        issues=[
            row
            for name, (demand, _, _) in WORKED_EXAMPLES.items()
            for row in make_yearly_postings(name, demand)
        ],
        item_master=[item(name) for name in WORKED_EXAMPLES],
        stock=[
            make_stock_row(name, on_hand)
            for name, (_, on_hand, _) in WORKED_EXAMPLES.items()
            if on_hand is not None
        ],
    )
    fit_cols = ["avg_demand", "slope", "intercept", "r2", "slope_se"]
    bound_cols = [
        "forecast_upper",
        "forecast_lower",
        "mean_upper",
        "mean_lower",
        "days_at_upper",
        "days_at_lower",
    ]
    rows = (
        stock_forecast(spark, data_dir)
        .select("item_id", *fit_cols, *bound_cols)
        .collect()
    )
    assert {row[0]: tuple(row[1:]) for row in rows} == {
        name: case[2] for name, case in WORKED_EXAMPLES.items()
    }


def test_forecast_deduplicates_postings_but_report_counts_every_issue(
    spark, make_books
):
    row = make_posting(qty=4)
    data_dir = make_books(
        issues=[row, row],
        adjustments=[row, {**row, "closes": 1}],
        item_master=[item("A")],
    )
    assert stock_forecast(spark, data_dir).first().demand_2021 == 8
    assert (
        inventory_detail(spark, make_books(issues=[row] * 3, item_master=[item("A")]))
        .first()
        .demand_2021
        == 12
    )


def test_forecast_eligibility_and_coverage_outcomes(spark, make_books):
    issues = [
        make_posting(name) for name in ("TST-1", "tst-1", "XTST-1", "unknown", None)
    ]
    issues += [make_posting("cancels", qty=5), make_posting("cancels", qty=-5)]
    issues += [
        make_posting("outside", "2016-12-31"),
        make_posting("outside", "2022-01-01"),
    ]
    issues += [make_posting("edges", "2017-01-01"), make_posting("edges", "2021-12-31")]
    known_items = [
        item(name)
        for name in ("TST-1", "tst-1", "XTST-1", "cancels", "outside", "edges")
    ]
    data_dir = make_books(
        issues=issues, item_master=known_items, stock=[make_stock_row("edges")]
    )
    assert set(index_by_key(stock_forecast(spark, data_dir), "item_id")) == {
        "XTST-1",
        "edges",
    }
    assert {
        row.item_id: (row.outcome, row.active_years)
        for row in forecast_coverage(spark, data_dir).collect()
    } == {
        "TST-1": ("excluded_prefix", 1),
        "tst-1": ("excluded_prefix", 1),
        "XTST-1": ("no_stock", 1),
        "unknown": ("unknown_item", 1),
        "cancels": ("no_demand", 0),
        "outside": ("no_demand", 0),
        "edges": ("covered", 2),
    }


def test_sse_is_exact_for_large_totals(spark, make_books):
    base = 10**15
    issues = make_yearly_postings(
        "line", [base + 3 * x for x in range(5)]
    ) + make_yearly_postings("bump", [base, base, base + 5, base, base])
    data_dir = make_books(issues=issues, item_master=[item("line"), item("bump")])
    rows = index_by_key(regression_diagnostics(spark, data_dir), "item_id")
    assert (rows["line"].sse, rows["line"].t_stat, rows["bump"].sse) == (0, None, 20)


def test_custom_history_window_and_horizon(spark, make_books):
    cfg = ForecastConfig(
        first_year=2001,
        n_periods=3,
        horizon=2,
        t_trend=1.376,
        t_mean=3.078,
        excluded_prefixes=(),
    )
    data_dir = make_books(
        issues=make_yearly_postings("TST", [4, 6, 8, 10, 12, 14], first_year=1998),
        item_master=[item("TST")],
    )
    row = stock_forecast(spark, data_dir, cfg).first()
    assert (row.demand_2001, row.demand_2003, row.forecast_upper) == (10, 14, 18)
    backtest_rows = forecast_backtest(spark, data_dir, cfg).collect()
    assert {
        (row.forecast_year, row.predicted, row.actual) for row in backtest_rows
    } == {(2002, 12, 12), (2003, 14, 14)}


@pytest.mark.parametrize(
    "fields",
    [
        {"n_periods": 2},
        {"n_periods": 6},
        {"invoice_length": 19},
        {"excluded_prefixes": "TST"},
    ],
)
def test_rejects_invalid_config(fields):
    with pytest.raises(ValueError):
        ForecastConfig(**fields)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-(10**5), 10**5), min_size=5, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_fit_matches_numpy_and_is_shift_invariant(spark, all_series):
    rows = [
        (series_idx, shift, *(y + shift for y in ys))
        for series_idx, ys in enumerate(all_series)
        for shift in (0, 10**12)
    ]
    series_df = spark.createDataFrame(
        rows, ["place", "shift", *DEFAULT_CONFIG.columns("demand")]
    )
    fits = index_by_key(fit_trend_forecast(series_df, DEFAULT_CONFIG), "place", "shift")
    for series_idx, ys in enumerate(all_series):
        fit = fits[series_idx, 0]
        shifted_fit = fits[series_idx, 10**12]
        (slope, intercept), covariance = np.polyfit(range(1, 6), ys, 1, cov=True)
        expected = slope, intercept, covariance[0, 0] ** 0.5
        assert (fit.slope, fit.intercept, fit.slope_se) == pytest.approx(
            expected, abs=1e-6
        )
        assert (shifted_fit.slope, shifted_fit.slope_se, shifted_fit.r2) == (
            fit.slope,
            fit.slope_se,
            fit.r2,
        )
        assert fit.forecast_lower <= fit.predicted <= fit.forecast_upper
        assert fit.r2 is None or 0 <= fit.r2 <= 1
