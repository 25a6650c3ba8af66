"""Backtests of the yearly forecast over the most recent years of history. Demand includes issues only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import count_nonzero, to_aliased_columns
from stockcast.operators.forecast import add_forecast_bounds
from stockcast.operators.regression import fit_line_from_columns
from stockcast.operators.series import filter_active_items, pivot_yearly_demand
from stockcast.sources.warehouse import WarehouseLike, Warehouse, open_warehouse


def _history_columns(cfg: ForecastConfig) -> list[str]:
    return [f"y{x}" for x in range(1, cfg.n_periods + 1)]


def _fit_backtest_trends(
    warehouse: Warehouse, cfg: ForecastConfig, replayed_years: int
) -> DataFrame:
    """Fit a trend per item and ``forecast_year`` on its training window, keeping the ``actual`` demand."""
    target_years = range(cfg.last_year - replayed_years + 1, cfg.last_year + 1)
    lookback_years = cfg.n_periods + cfg.horizon - 1
    years = range(target_years[0] - lookback_years, target_years[-1] + 1)
    demand = pivot_yearly_demand(warehouse.scan("issues", years=years), years)

    def build_window_struct(target_year: int) -> str:
        history_exprs = [
            f"demand_{year} AS {name}"
            for year, name in enumerate(
                _history_columns(cfg), start=target_year - lookback_years
            )
        ]
        return f"struct({target_year} AS forecast_year, demand_{target_year} AS actual, {', '.join(history_exprs)})"

    windows = demand.selectExpr(
        "item_id", f"inline(array({', '.join(map(build_window_struct, target_years))}))"
    )
    return fit_line_from_columns(
        filter_active_items(windows, _history_columns(cfg)), _history_columns(cfg)
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    replayed_years: int = 2,
) -> DataFrame:
    """Compare the trend forecast with each item's actual demand for the last ``replayed_years`` years."""
    forecasts = add_forecast_bounds(
        _fit_backtest_trends(open_warehouse(spark, data_dir), cfg, replayed_years), cfg
    )
    within_bounds_expr = (
        "actual BETWEEN forecast_lower AND forecast_upper AS within_bounds"
    )
    forecast_cols = ["predicted", "forecast_upper", "forecast_lower"]
    return forecasts.selectExpr(
        "item_id", "forecast_year", *forecast_cols, "actual", within_bounds_expr
    )


def forecast_method_scores(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    replayed_years: int = 2,
) -> DataFrame:
    """Score the trend against mean and last-year baselines, by forecast year and number of active years."""
    fits = _fit_backtest_trends(open_warehouse(spark, data_dir), cfg, replayed_years)
    method_errors_expr = f"""stack(3, 'trend', {cfg.n_periods + cfg.horizon} * slope + intercept - actual,
                           'mean', sum_y / n - actual,
                           'last_year', double({_history_columns(cfg)[-1]} - actual)) AS (method_name, miss)"""
    errors = fits.selectExpr(
        "forecast_year",
        f"{count_nonzero(_history_columns(cfg))} AS active_years",
        method_errors_expr,
    )
    metric_aggs = to_aliased_columns(
        item_count="count(*)",
        mae="avg(abs(miss))",
        rmse="sqrt(avg(miss * miss))",
        bias="avg(miss)",
    )
    return errors.groupBy("forecast_year", "active_years", "method_name").agg(
        *metric_aggs
    )
