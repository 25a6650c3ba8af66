"""The yearly stock forecast and its diagnostics, projections and rollups.

Demand is the union of issues and adjustments, deduplicated on all columns except ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import (
    count_nonzero,
    with_columns,
    double_literal,
    to_aliased_columns,
    round_even,
    total,
)
from stockcast.functions.text import starts_with_any
from stockcast.operators.forecast import (
    add_daily_demand,
    forecast_columns,
    forecast_with_cover,
    fit_trend_forecast,
)
from stockcast.operators.regression import fit_line_from_columns
from stockcast.operators.series import select_reportable_series, pivot_yearly_demand
from stockcast.sources.warehouse import WarehouseLike, Warehouse, open_warehouse


def aggregate_yearly_demand(warehouse: Warehouse, cfg: ForecastConfig) -> DataFrame:
    """Aggregate yearly demand per item ID, including IDs missing from the item master."""
    return pivot_yearly_demand(warehouse.demand(cfg.years), cfg.years)


def get_forecast_items(warehouse: Warehouse, cfg: ForecastConfig) -> DataFrame:
    """Return the item master rows eligible for a forecast, with their yearly demand."""
    return select_reportable_series(
        warehouse.item_master, aggregate_yearly_demand(warehouse, cfg), "demand", cfg
    )


def stock_forecast(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a trend to each item's yearly demand, bound next year's demand and give the days of stock left.

    With positive figures the upper bound gives the fewer days. Nothing is clamped: a falling trend can give
    negative bounds and days, and an item without a stock row has null days.
    """
    warehouse = open_warehouse(spark, data_dir)
    return forecast_with_cover(
        get_forecast_items(warehouse, cfg), warehouse.stock, cfg
    ).selectExpr(*forecast_columns(cfg))


def regression_diagnostics(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each trend's unrounded sums, errors and t-statistic for assessing forecast reliability."""
    fits = fit_line_from_columns(
        get_forecast_items(open_warehouse(spark, data_dir), cfg), cfg.columns("demand")
    )
    sum_exprs = ["sum_y", "sum_xy", "double(sum_yy) AS sum_yy", "ss_yy", "ss_xy"]
    return fits.selectExpr(
        "item_id",
        *sum_exprs,
        "sse",
        "residual_se",
        "slope_se",
        "try_divide(slope, slope_se) AS t_stat",
    )


def forecast_coverage(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether each item ID gets a forecast with days of cover and, if not, which rule excludes it."""
    warehouse = open_warehouse(spark, data_dir)
    demand_cols = cfg.columns("demand")
    demand = aggregate_yearly_demand(warehouse, cfg).select(
        "item_id",
        *to_aliased_columns(
            active=count_nonzero(demand_cols), demand=total(demand_cols)
        ),
    )
    item_rows = demand
    for source in (
        warehouse.item_master.selectExpr("item_id", "true AS known"),
        warehouse.stock.selectExpr("item_id", "true AS stocked"),
        warehouse.issues.select("item_id"),
        warehouse.adjustments.select("item_id"),
    ):
        item_rows = item_rows.unionByName(source, allowMissingColumns=True)
    item_aggs = to_aliased_columns(
        known="any(known)",
        stocked="any(stocked)",
        active_years="coalesce(max(active), 0)",
        total_demand="coalesce(max(demand), 0)",
    )
    items = item_rows.filter("item_id IS NOT NULL").groupBy("item_id").agg(*item_aggs)
    outcome_expr = """CASE WHEN known IS NULL THEN 'unknown_item' WHEN excluded THEN 'excluded_prefix'
                      WHEN active_years = 0 THEN 'no_demand' WHEN stocked IS NULL THEN 'no_stock'
                      ELSE 'covered' END AS outcome"""
    flagged_items = with_columns(
        items, excluded=starts_with_any("item_id", cfg.excluded_prefixes)
    )
    return flagged_items.selectExpr(
        "item_id", outcome_expr, "active_years", "total_demand"
    )


def stock_projection(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    days_ahead: Sequence[int] = (30, 90, 180, 365),
) -> DataFrame:
    """Project usage and remaining stock for each horizon at both forecast bounds, assuming no further receipts.

    Negative bounds are clamped to zero. Items without a stock row are excluded.
    """
    stocked_items = stock_forecast(spark, data_dir, cfg).filter("quantity IS NOT NULL")
    usage_exprs = {
        f"usage_at_{bound}": f"greatest(forecast_{bound}, 0) * days_ahead / {cfg.days_per_period}"
        for bound in ("upper", "lower")
    }
    horizons = stocked_items.withColumn("days_ahead", explode(lit(list(days_ahead))))
    projected = horizons.select(
        "item_id", "days_ahead", "quantity", *to_aliased_columns(**usage_exprs)
    )
    return with_columns(
        projected,
        stock_at_upper="quantity - usage_at_upper",
        stock_at_lower="quantity - usage_at_lower",
    )


def forecast_prediction_intervals(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    years_ahead: int = 3,
) -> DataFrame:
    """Extrapolate the trend ``years_ahead`` years with prediction intervals (80% with the default ``t_mean``).

    Unlike the forecast bounds, these include a single year's residual variance as well as the fitted line's error.
    """
    fits = fit_line_from_columns(
        get_forecast_items(open_warehouse(spark, data_dir), cfg), cfg.columns("demand")
    )
    future_periods = with_columns(
        fits, x=f"explode(sequence({cfg.n_periods + 1}, {cfg.n_periods + years_ahead}))"
    )
    margin_expr = f"{double_literal(cfg.t_mean)} * residual_se * sqrt(1 + 1 / n + pow(x - sum_x / n, 2) / ss_xx)"
    return with_columns(
        future_periods, predicted="intercept + slope * x", margin=margin_expr
    ).selectExpr(
        "item_id",
        f"x + {cfg.first_year - 1} AS forecast_year",
        "predicted",
        "predicted - margin AS interval_lower",
        "predicted + margin AS interval_upper",
    )


def vendor_forecast_rollup(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the demand trend and forecast bounds per vendor, plus a grand total row."""
    demand_cols = cfg.columns("demand")
    rollup_aggs = to_aliased_columns(
        is_total="grouping(vendor_id) = 1",
        item_count="count(*)",
        **{name: f"sum({name})" for name in demand_cols},
    )
    vendor_demand = (
        get_forecast_items(open_warehouse(spark, data_dir), cfg)
        .rollup("vendor_id")
        .agg(*rollup_aggs)
    )
    trend_exprs = [
        f"{round_even('slope', 2)} AS slope",
        "predicted",
        "forecast_upper",
        "forecast_lower",
    ]
    return fit_trend_forecast(vendor_demand, cfg).selectExpr(
        "is_total", "vendor_id", "item_count", *demand_cols, *trend_exprs
    )


def forecast_tracking(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify year-to-date demand in the forecast year as ``above``, ``within`` or ``below`` the forecast bounds.

    The bounds are prorated by the days elapsed through ``as_of``, with negative bounds clamped to zero.
    """
    warehouse = open_warehouse(spark, data_dir)
    forecast_year = cfg.forecast_year
    years = range(cfg.first_year, forecast_year + 1)
    postings = warehouse.demand(years).filter(f"txn_date <= DATE '{cfg.as_of}'")
    items = select_reportable_series(
        warehouse.item_master, pivot_yearly_demand(postings, years), "demand", cfg
    )
    elapsed_days = min(
        max((cfg.as_of - date(forecast_year, 1, 1)).days + 1, 0), cfg.days_per_period
    )
    year_to_date = add_daily_demand(fit_trend_forecast(items, cfg), cfg).selectExpr(
        "item_id",
        f"demand_{forecast_year} AS demand_to_date",
        f"greatest(daily_lower, 0) * {elapsed_days} AS expected_lower",
        f"greatest(daily_upper, 0) * {elapsed_days} AS expected_upper",
    )
    # Round the bounds outward because demand is in whole units: if 0.5 is expected, both 0 and 1 are within bounds.
    pace_expr = """CASE WHEN demand_to_date > ceil(expected_upper) THEN 'above'
                   WHEN demand_to_date < floor(expected_lower) THEN 'below' ELSE 'within' END"""
    return with_columns(year_to_date, pace=pace_expr)
