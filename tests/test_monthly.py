"""Test the monthly forecasts against NumPy least squares and reference implementations in Python."""

from datetime import date

import numpy as np
import pytest

from stockcast.plans.monthly import (
    intermittent_forecast,
    monthly_trend,
    seasonal_forecast,
    smoothed_forecast,
)
from tests.support import make_posting

X = np.arange(1, 61)
Y = np.random.default_rng(4).integers(-3, 30, 60) * (X % 7 > 1) + X // 10 * (
    X % 12 == 5
)


@pytest.fixture
def books(make_books):
    return make_books(
        issues=[
            make_posting(day=date(2017 + x // 12, x % 12 + 1, 28), qty=int(y))
            for x, y in enumerate(Y)
        ]
    )


def test_monthly_trend_matches_polyfit(spark, books):
    (slope, intercept), covariance = np.polyfit(X, Y, 1, cov=True)
    next_year_demand = (slope * np.arange(61, 73) + intercept).sum()
    expected = (
        np.count_nonzero(Y),
        slope,
        intercept,
        np.corrcoef(X, Y)[0, 1] ** 2,
        covariance[0, 0] ** 0.5,
        next_year_demand,
    )
    assert monthly_trend(spark, books).first()[1:] == pytest.approx(expected)


def test_seasonal_forecast_matches_least_squares(spark, books):
    slope, *intercepts = np.linalg.lstsq(
        np.column_stack([X, np.tile(np.eye(12), (5, 1))]), Y
    )[0]
    expected = [
        (slope, intercept - np.mean(intercepts), slope * x + intercept)
        for x, intercept in enumerate(intercepts, 61)
    ]
    rows = seasonal_forecast(spark, books).orderBy("forecast_month").collect()
    assert np.array([row[2:] for row in rows]) == pytest.approx(np.array(expected))


def test_smoothed_forecast_matches_holt_method(spark, books):
    level, trend, errors = Y[:12].mean(), 0, []
    for y in Y:
        errors.append(y - level - trend)
        new_level = 0.2 * y + 0.8 * (level + trend)
        level, trend = new_level, 0.1 * (new_level - level) + 0.9 * trend
    expected = (
        level,
        trend,
        12 * level + 78 * trend,
        np.sqrt(np.mean(np.square(errors))),
    )
    assert smoothed_forecast(spark, books).first()[1:] == pytest.approx(expected)


def test_intermittent_forecast_matches_croston_method(spark, books):
    (interval, size), *remaining = zip(np.diff(X[Y > 0], prepend=0), Y[Y > 0])
    for gap, y in remaining:
        interval = 0.9 * interval + 0.1 * gap
        size = 0.9 * size + 0.1 * y
    expected = (len(remaining) + 1, size, interval, 12 * size / interval)
    assert intermittent_forecast(spark, books).first()[1:] == pytest.approx(expected)
