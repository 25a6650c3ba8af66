"""Next-year demand bounds and days of cover, derived from a fitted linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.config import ForecastConfig
from stockcast.functions.formulas import with_columns, double_literal, round_even
from stockcast.operators.regression import fit_line_from_columns
from stockcast.operators.series import add_period_average

AVAILABLE_QTY_EXPR = "on_hand + on_order - committed_qty"


def add_forecast_bounds(fit: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Add ``predicted``, ``forecast_upper`` and ``forecast_lower`` for the forecast year, rounded to 2 decimals.

    The bounds vary the slope by ``t_trend`` standard errors. They reflect uncertainty in the
    trend and are not a prediction interval. They can be negative.
    """
    x = cfg.n_periods + cfg.horizon
    slope_margin = f"{double_literal(cfg.t_trend)} * slope_se"
    return with_columns(
        fit,
        predicted=round_even(f"{x} * slope + intercept", 2),
        forecast_upper=round_even(f"{x} * (slope + {slope_margin}) + intercept", 2),
        forecast_lower=round_even(f"{x} * (slope - {slope_margin}) + intercept", 2),
    )


def add_mean_bounds(fit: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Add ``mean_upper`` and ``mean_lower``: ``avg_demand`` plus or minus ``t_mean`` standard errors of the slope."""
    margin = f"{double_literal(cfg.t_mean)} * slope_se"
    return with_columns(
        fit,
        mean_upper=round_even(f"avg_demand + {margin}", 2),
        mean_lower=round_even(f"avg_demand - {margin}", 2),
    )


def add_daily_demand(bounds: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Add ``daily_upper`` and ``daily_lower``, the rounded yearly bounds as daily rates."""
    days = cfg.days_per_period
    return with_columns(
        bounds,
        daily_upper=f"forecast_upper / {days}",
        daily_lower=f"forecast_lower / {days}",
    )


def compute_available_quantity(stock: DataFrame) -> DataFrame:
    """Return each item's available ``quantity``: on hand plus on order minus committed. It can be negative."""
    return stock.selectExpr("item_id", f"{AVAILABLE_QTY_EXPR} AS quantity")


def attach_stock(items: DataFrame, stock: DataFrame) -> DataFrame:
    """Add the available ``quantity``, which is null for an item without a stock row."""
    return items.join(compute_available_quantity(stock), "item_id", "left")


def add_days_of_cover(items: DataFrame) -> DataFrame:
    """Add the days of cover for ``quantity`` at each daily rate, rounded to whole days; null where the rate is 0."""
    return with_columns(
        items,
        days_at_upper="bigint(rint(try_divide(quantity, daily_upper)))",
        days_at_lower="bigint(rint(try_divide(quantity, daily_lower)))",
    )


def fit_trend_forecast(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Fit a linear trend to each row's ``demand_<year>`` columns and add the forecast bounds."""
    return add_forecast_bounds(
        fit_line_from_columns(series, cfg.columns("demand")), cfg
    )


def forecast_with_cover(
    series: DataFrame, stock: DataFrame, cfg: ForecastConfig
) -> DataFrame:
    """Add all stock forecast columns to a DataFrame of yearly demand per item."""
    bounds = add_mean_bounds(
        fit_trend_forecast(add_period_average(series, "demand", cfg), cfg), cfg
    )
    with_cover = add_days_of_cover(attach_stock(add_daily_demand(bounds, cfg), stock))
    return with_columns(
        with_cover, r2=round_even("r2", 4), slope_se=round_even("slope_se", 2)
    )


def forecast_columns(cfg: ForecastConfig) -> list[str]:
    """Return the stock forecast column names in report order."""
    cover_cols = [
        "item_id",
        "description",
        "quantity",
        "days_at_upper",
        "days_at_lower",
    ]
    bound_cols = [
        "avg_demand",
        "forecast_upper",
        "forecast_lower",
        "mean_upper",
        "mean_lower",
    ]
    return [
        *cover_cols,
        *bound_cols,
        *cfg.columns("demand"),
        "slope",
        "intercept",
        "r2",
        "slope_se",
    ]
