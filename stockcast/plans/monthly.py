"""Forecasts from monthly totals, which capture trend changes, seasonality and intermittency that yearly totals hide.

Unless a job states otherwise, an item's series is its monthly issued quantity over the history, with empty months
zero-filled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import (
    with_columns,
    double_literal,
    to_aliased_columns,
    to_wide_decimal,
)
from stockcast.models.huber import huber_correction
from stockcast.models.selection import select_best_model
from stockcast.models.smoothing import croston, holt
from stockcast.operators.regression import (
    fit_line_from_moments,
    aggregate_moments_by_item,
    fitted_total_expr,
    moment_aggregates,
)
from stockcast.operators.series import build_monthly_series, aggregate_monthly_totals
from stockcast.sources.warehouse import WarehouseLike, open_warehouse

# Thresholds on average demand interval (ADI) and squared coefficient of variation (CV2) for the four demand patterns.
ADI_THRESHOLD = Fraction("1.32")
CV2_THRESHOLD = Fraction("0.49")


def _read_issues(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig
) -> DataFrame:
    return open_warehouse(spark, data_dir).scan("issues", years=cfg.years)


def _next_year_demand_expr(cfg: ForecastConfig) -> str:
    return (
        f"{fitted_total_expr(cfg.n_months + 1, cfg.n_months + 12)} AS next_year_demand"
    )


def monthly_trend(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a least-squares line to each item's monthly totals and forecast total demand for the next twelve months."""
    fit = fit_line_from_moments(
        aggregate_moments_by_item(
            aggregate_monthly_totals(_read_issues(spark, data_dir, cfg), cfg),
            cfg.n_months,
        )
    )
    return fit.selectExpr(
        "item_id",
        "points AS active_months",
        "slope",
        "intercept",
        "r2",
        "slope_se",
        _next_year_demand_expr(cfg),
    )


def seasonal_forecast(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast each month of next year from a shared slope and twelve calendar-month intercepts.

    Every calendar month occurs once a year, so least squares has a closed form: the slope depends only on
    the yearly totals, and each month's line passes through that month's mean. Sums are scaled by a common
    denominator so that they stay integers until the final division.
    """
    n = cfg.n_periods
    scale = 48 * n * (n * n - 1)
    monthly_totals = aggregate_monthly_totals(_read_issues(spark, data_dir, cfg), cfg)
    calendar_month_sums = ", ".join(
        f"sum(IF((x - 1) % 12 = {month}, y, 0))" for month in range(12)
    )
    doubled_year_offset = f"(2 * ((x - 1) DIV 12) - {n - 1})"
    aggregates = to_aliased_columns(
        half_slope=f"sum({doubled_year_offset} * y)",
        sum_y="sum(y)",
        sums=f"array({calendar_month_sums})",
    )
    month_sums = (
        monthly_totals.groupBy("item_id")
        .agg(*aggregates)
        .selectExpr("*", "posexplode(sums) AS (place, month_sum)")
    )
    scaled_means = with_columns(
        month_sums,
        month_mean=f"month_sum * {scale // n}",
        overall_mean=f"sum_y * {scale // (12 * n)}",
    )
    return scaled_means.selectExpr(
        "item_id",
        f"make_date({cfg.last_year + 1}, place + 1, 1) AS forecast_month",
        f"2 * half_slope / {scale} AS slope",
        f"(month_mean - overall_mean - half_slope * (2 * place - 11)) / {scale} AS seasonal_effect",
        f"(month_mean + half_slope * {12 * (n + 1)}) / {scale} AS predicted",
    )


def demand_patterns(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify demand as smooth, erratic, intermittent or lumpy, to show where a linear trend is appropriate.

    The classes combine demand frequency (ADI) with the variability of demand size (CV2).
    Both thresholds are compared in integer arithmetic, so rounding cannot misclassify an item on a boundary.
    """
    demand_months = aggregate_monthly_totals(
        _read_issues(spark, data_dir, cfg), cfg
    ).filter("y > 0")
    squared_sum = f"{to_wide_decimal('sum_y')} * sum_y"
    moments = with_columns(
        aggregate_moments_by_item(demand_months, cfg.n_months),
        spread=f"points * sum_yy - {squared_sum}",
        scale=squared_sum,
    )
    is_low_adi = f"n * {ADI_THRESHOLD.denominator} < points * {ADI_THRESHOLD.numerator}"
    is_low_cv2 = (
        f"spread * {CV2_THRESHOLD.denominator} < scale * {CV2_THRESHOLD.numerator}"
    )
    return moments.selectExpr(
        "item_id",
        "points AS demand_months",
        "n / points AS avg_interval",
        "double(spread) / double(scale) AS cv2",
        f"IF({is_low_adi}, IF({is_low_cv2}, 'smooth', 'erratic'), IF({is_low_cv2}, 'intermittent', 'lumpy')) AS pattern_name",
    )


def smoothed_forecast(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    alpha: float = 0.2,
    beta: float = 0.1,
) -> DataFrame:
    """Forecast with Holt's exponential smoothing, which weights recent months more heavily than a linear fit."""
    series = build_monthly_series(_read_issues(spark, data_dir, cfg), cfg)
    return with_columns(series, fit=holt("series", alpha, beta)).selectExpr(
        "item_id",
        "fit.level AS final_level",
        "fit.trend AS final_trend",
        f"12 * fit.level + {sum(range(1, 13))} * fit.trend AS next_year_demand",
        f"sqrt(fit.squared_misses / {cfg.n_months}) AS rmse",
    )


def intermittent_forecast(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    alpha: float = 0.1,
) -> DataFrame:
    """Forecast slow-moving items with Croston's method, which smooths demand sizes and intervals separately."""
    demand_months = aggregate_monthly_totals(
        _read_issues(spark, data_dir, cfg), cfg
    ).filter("y > 0")
    demands = demand_months.groupBy("item_id").agg(
        *to_aliased_columns(demands="sort_array(collect_list(struct(x, y)))")
    )
    return with_columns(demands, fit=croston("demands", alpha)).selectExpr(
        "item_id",
        "size(demands) AS demand_months",
        "fit.size AS smoothed_size",
        "fit.gap AS smoothed_interval",
        "12 * fit.size / fit.gap AS next_year_demand",
    )


def robust_trend(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    tuning: float = 1.345,
) -> DataFrame:
    """Fit a monthly trend with Huber loss, which is less sensitive to one-off spikes and data entry errors.

    Residuals beyond ``cutoff`` (``tuning`` times the residual standard error of the least-squares fit) are
    penalized linearly rather than quadratically.
    """
    moments = build_monthly_series(
        _read_issues(spark, data_dir, cfg), cfg, **moment_aggregates(cfg.n_months)
    )
    ols_fit = with_columns(
        fit_line_from_moments(moments), cutoff=f"{double_literal(tuning)} * residual_se"
    )
    with_correction = with_columns(
        ols_fit, shift=huber_correction("series", "slope", "intercept", "cutoff")
    )
    robust_fit = with_columns(
        with_correction,
        slope="slope + shift.slope",
        intercept="intercept + shift.intercept",
    )
    return robust_fit.selectExpr(
        "item_id", "cutoff", "slope", "intercept", _next_year_demand_expr(cfg)
    )


def auto_model_forecast(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Tune several model families on each item's history and forecast each month of next year with the best model.

    Demand is the deduplicated union of issues and adjustments. ``validation_error`` is the selected model's error
    against actual demand in held-out months, and is the lowest of all candidates. ``baseline_error`` is the same
    metric for untuned smoothing with a low smoothing factor.
    """
    best_models = select_best_model(
        build_monthly_series(open_warehouse(spark, data_dir).demand(cfg.years), cfg),
        cfg.n_months,
    )
    return best_models.selectExpr(
        "*", "posexplode(forecast) AS (place, predicted)"
    ).selectExpr(
        "item_id",
        f"make_date({cfg.last_year + 1}, place + 1, 1) AS forecast_month",
        "predicted",
        "next_year_demand",
        "model_family",
        "model_settings",
        "validation_error",
        "baseline_error",
    )
