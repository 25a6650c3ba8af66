"""Historical stock level analysis: balances, stockouts, turnover, dead stock and lost demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import with_columns, to_aliased_columns, total
from stockcast.operators.balances import (
    compute_closing_balances,
    compute_daily_movements,
    days_in_year_expr,
    build_stock_level_spans,
    lost_demand,
    compute_stock_exposure,
    find_stockout_runs,
)
from stockcast.operators.costing import filter_goods_movements, get_latest_costs
from stockcast.operators.forecast import fit_trend_forecast
from stockcast.operators.series import filter_active_items
from stockcast.sources.warehouse import WarehouseLike, Warehouse, open_warehouse


def _get_daily_movements(warehouse: Warehouse, cfg: ForecastConfig) -> DataFrame:
    return compute_daily_movements(
        warehouse.issues, warehouse.receipts, warehouse.adjustments, cfg.as_of
    )


def daily_stock_balance(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each stock item's closing balance for every day with a movement. The last balance equals ``on_hand``."""
    warehouse = open_warehouse(spark, data_dir)
    return compute_closing_balances(
        _get_daily_movements(warehouse, cfg), warehouse.stock
    ).select("item_id", "txn_date", "net_qty", "closing_qty")


def stockout_spells(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each stockout period with its duration and lowest balance. Ongoing stockouts count through ``as_of``."""
    stockouts_df = find_stockout_runs(daily_stock_balance(spark, data_dir, cfg))
    days_out_expr = f"datediff(coalesce(restocked_date, DATE '{cfg.as_of}' + 1), start_date) AS days_out"
    return stockouts_df.selectExpr(
        "item_id", "start_date", "restocked_date", days_out_expr, "lowest_qty"
    )


def inventory_turnover(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each item's inventory turnover and days of supply for last year.

    Average stock is the mean closing balance over every day of the year, with negative balances treated as 0.
    """
    warehouse = open_warehouse(spark, data_dir)
    year = cfg.last_year
    days_in_year = cfg.days_in_last_year
    yearly_aggs = to_aliased_columns(
        demand=f"sum(IF(year(until) = {year}, demand, 0))",
        avg_stock=f"sum(double(greatest(level, 0)) * {days_in_year_expr('since', 'until', year)}) / {days_in_year}",
    )
    item_stats_df = (
        build_stock_level_spans(
            _get_daily_movements(warehouse, cfg), warehouse.stock, [year]
        )
        .groupBy("item_id")
        .agg(*yearly_aggs)
    )
    days_of_supply_expr = f"IF(demand > 0, {days_in_year} * avg_stock / demand, NULL)"
    return with_columns(
        item_stats_df,
        turnover="try_divide(demand, avg_stock)",
        days_of_supply=days_of_supply_expr,
    )


def dead_stock(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    min_idle_days: int = 365,
) -> DataFrame:
    """Return on-hand items that were never issued or are idle for at least ``min_idle_days``, with their stock value."""
    warehouse = open_warehouse(spark, data_dir)
    as_of_filter = f"txn_date <= DATE '{cfg.as_of}'"
    issues_df = filter_goods_movements(warehouse.issues).filter(as_of_filter)
    last_issues_df = issues_df.groupBy("item_id").agg(
        *to_aliased_columns(last_issue_date="max(txn_date)")
    )
    in_stock_df = (
        warehouse.stock.filter("on_hand > 0")
        .select("item_id", "on_hand")
        .join(last_issues_df, "item_id", "left")
    )
    idle_days_df = with_columns(
        in_stock_df, idle_days=f"datediff(DATE '{cfg.as_of}', last_issue_date)"
    )
    dead_stock_df = idle_days_df.filter(
        f"idle_days IS NULL OR idle_days >= {min_idle_days}"
    )
    with_costs_df = dead_stock_df.join(
        get_latest_costs(warehouse.receipts.filter(as_of_filter)), "item_id", "left"
    )
    return with_columns(with_costs_df, stock_value="on_hand * last_cost")


def lost_demand_estimate(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    prior_days: int = 90,
) -> DataFrame:
    """Estimate the demand lost during stockouts and recompute the forecast with it included.

    Issues understate demand during a stockout, so a forecast based on them keeps the item understocked. Demand
    on out-of-stock days is therefore imputed from the in-stock demand rate, and the trend is refitted. No demand
    is imputed before an item's first movement.
    """
    warehouse = open_warehouse(spark, data_dir)
    exposure_df = compute_stock_exposure(
        build_stock_level_spans(
            _get_daily_movements(warehouse, cfg),
            warehouse.stock,
            cfg.years,
            from_launch=True,
        ),
        cfg,
    )
    lost_demand_df = lost_demand(
        filter_active_items(exposure_df, cfg.columns("demand")), cfg, prior_days
    )
    observed_df = with_columns(
        fit_trend_forecast(lost_demand_df, cfg),
        observed_demand="sum_y",
        observed_forecast="predicted",
    )
    corrected_df = with_columns(
        observed_df,
        **{f"demand_{year}": f"demand_{year} + lost_{year}" for year in cfg.years},
    )
    return fit_trend_forecast(corrected_df, cfg).selectExpr(
        "item_id",
        f"{total(cfg.columns('days_out'))} AS days_out",
        "observed_demand",
        f"{total(cfg.columns('lost'))} AS lost_demand",
        *cfg.columns("lost"),
        "observed_forecast",
        "predicted AS corrected_forecast",
        "forecast_upper AS corrected_upper",
        "forecast_lower AS corrected_lower",
    )
