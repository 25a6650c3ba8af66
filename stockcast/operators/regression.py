"""Ordinary least squares regression on integer totals at x = 1..n, with one fit per row.

Sums of squares are computed as 38-digit integers and divided only at the end. Results are therefore independent
of partitioning, large totals avoid catastrophic cancellation, and perfectly linear totals have a residual
of exactly 0. Spark's ``regr_*`` aggregates offer none of these guarantees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockcast.functions.formulas import (
    with_columns,
    to_aliased_columns,
    total,
    to_wide_decimal,
)


def _x_moment_literals(n: int) -> dict[str, str]:
    return {
        "n": f"{n}L",
        "sum_x": f"{n * (n + 1) // 2}L",
        "sum_xx": f"{n * (n + 1) * (2 * n + 1) // 6}L",
    }


def add_regression_moments(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``n`` and the sums of x, x^2, y, xy and y^2 for the totals in ``columns``, ordered oldest first."""
    return with_columns(
        series,
        **_x_moment_literals(len(columns)),
        sum_y=total(columns),
        sum_xy=total([f"{x} * {column}" for x, column in enumerate(columns, start=1)]),
        sum_yy=total([f"{to_wide_decimal(column)} * {column}" for column in columns]),
    )


def moment_aggregates(n: int) -> dict[str, str]:
    """Return aggregate expressions for the moments and count (``points``) of ``(x, y)`` rows. A missing y counts as 0."""
    sums = {
        "sum_y": "sum(y)",
        "sum_xy": "sum(x * y)",
        "sum_yy": f"sum({to_wide_decimal('y')} * y)",
    }
    return {**_x_moment_literals(n), **sums, "points": "int(count(*))"}


def aggregate_moments_by_item(points: DataFrame, n: int) -> DataFrame:
    """Aggregate ``(item_id, x, y)`` rows into one row of regression moments per item."""
    return points.groupBy("item_id").agg(*to_aliased_columns(**moment_aggregates(n)))


def add_centered_sums(moments: DataFrame) -> DataFrame:
    """Add the centered sums of squares and cross products, ``ss_*``, and their exact integer multiples ``n_ss_*``."""
    scaled_sums = with_columns(
        moments,
        n_ss_xx="n * sum_xx - sum_x * sum_x",
        n_ss_xy=f"n * {to_wide_decimal('sum_xy')} - sum_x * {to_wide_decimal('sum_y')}",
        n_ss_yy=f"n * sum_yy - {to_wide_decimal('sum_y')} * sum_y",
    )
    return with_columns(
        scaled_sums,
        ss_xx="n_ss_xx / n",
        ss_xy="double(n_ss_xy) / n",
        ss_yy="double(n_ss_yy) / n",
    )


def linear_trend(centered_sums: DataFrame) -> DataFrame:
    """Add the ``slope`` and ``intercept`` of the regression line."""
    return with_columns(
        centered_sums,
        slope="double(n_ss_xy) / n_ss_xx",
        intercept=f"double(sum_xx * {to_wide_decimal('sum_y')} - sum_x * {to_wide_decimal('sum_xy')}) / n_ss_xx",
    )


def add_residual_error(centered_sums: DataFrame) -> DataFrame:
    """Add the residual sum of squares ``sse`` and the residual standard error, with n - 2 degrees of freedom."""
    with_sse = with_columns(
        centered_sums,
        sse="double(n_ss_xx * n_ss_yy - n_ss_xy * n_ss_xy) / (n * n_ss_xx)",
    )
    return with_columns(with_sse, residual_se="sqrt(sse / (n - 2))")


def add_slope_std_error(fit: DataFrame) -> DataFrame:
    """Add ``slope_se``, the standard error of the slope."""
    return with_columns(fit, slope_se="sqrt(sse / (n - 2) / ss_xx)")


def add_r_squared(centered_sums: DataFrame) -> DataFrame:
    """Add ``r2``, the proportion of variance explained. It is null for a constant series, which has zero variance."""
    return with_columns(
        centered_sums,
        r2="try_divide(double(n_ss_xy * n_ss_xy), double(n_ss_xx * n_ss_yy))",
    )


def fit_line_from_moments(moments: DataFrame) -> DataFrame:
    """Add the regression coefficients, standard errors and R-squared to rows of raw moments, without rounding."""
    return add_r_squared(
        add_slope_std_error(
            add_residual_error(linear_trend(add_centered_sums(moments)))
        )
    )


def fit_line_from_columns(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a regression line to the totals in ``columns`` for each row."""
    return fit_line_from_moments(add_regression_moments(series, columns))


def fitted_total_expr(first_x: int, last_x: int) -> str:
    """Return a SQL expression for the sum of fitted values from ``first_x`` to ``last_x`` inclusive."""
    periods = range(first_x, last_x + 1)
    return f"({sum(periods)} * slope + {len(periods)} * intercept)"
