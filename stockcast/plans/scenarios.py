"""Inventory simulations that replay or resample historical demand. Demand includes issues only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.models.replenishment import (
    simulate_order_up_to,
    estimate_shortfall_risks,
)
from stockcast.operators.forecast import compute_available_quantity
from stockcast.operators.series import build_monthly_series
from stockcast.plans.backtests import forecast_backtest
from stockcast.sources.warehouse import WarehouseLike, open_warehouse


def replenishment_replay(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    lead_days: int = 30,
    cover_days: int = 90,
) -> DataFrame:
    """Simulate last year under a forecast-driven order-up-to policy and return lost demand and average stock per item.

    The reorder point is ``lead_days`` of demand and the target level is ``cover_days`` of demand, both at the
    upper forecast fitted on the preceding years.
    """
    if lead_days < 1 or cover_days < 0:
        raise ValueError("lead_days must be at least 1, and cover_days at least 0")
    warehouse = open_warehouse(spark, data_dir)
    policy_df = forecast_backtest(spark, warehouse, cfg, replayed_years=1).selectExpr(
        "item_id",
        f"ceil({lead_days} * greatest(forecast_upper, 0) / {cfg.days_per_period}) AS reorder_point",
        f"ceil({cover_days} * greatest(forecast_upper, 0) / {cfg.days_per_period}) AS target_level",
    )
    issues_df = warehouse.scan("issues", years=[cfg.last_year]).filter(
        "item_id IS NOT NULL AND qty > 0"
    )
    daily_demand_df = issues_df.groupBy(
        "item_id", *to_aliased_columns(day="dayofyear(txn_date) - 1")
    ).agg(*to_aliased_columns(qty="sum(qty)"))
    item_demand_df = daily_demand_df.groupBy("item_id").agg(
        *to_aliased_columns(
            days="collect_list(struct(day, qty))", demand_qty="sum(qty)"
        )
    )
    simulation_expr = simulate_order_up_to(
        "days", "reorder_point", "target_level", cfg.days_in_last_year, lead_days
    )
    return with_columns(
        policy_df.join(item_demand_df, "item_id", "left"), replay=simulation_expr
    ).selectExpr(
        *policy_df.columns,
        "coalesce(demand_qty, 0) AS demand_qty",
        "replay.*",
        "(demand_qty - replay.lost_qty) / demand_qty AS fill_rate",
    )


def stockout_risk(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    months: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """Estimate each item's stockout probability for each horizon in ``months`` by resampling its monthly demand.

    Assumes no receipts beyond the available stock. A month with more returns than issues counts as zero demand.
    """
    if min(months, default=0) < 1:
        raise ValueError("months must hold positive numbers")
    warehouse = open_warehouse(spark, data_dir)
    monthly_demand_df = build_monthly_series(
        warehouse.scan("issues", years=cfg.years), cfg, peak="max(y)"
    ).filter("peak > 0")
    items_df = monthly_demand_df.join(
        compute_available_quantity(warehouse.stock), "item_id"
    )
    risks_expr = estimate_shortfall_risks(
        "series", "quantity", cfg.n_months, list(months)
    )
    risk_by_horizon_df = items_df.select(
        "item_id", "quantity", posexplode(risks_expr).alias("place", "risk")
    )
    return risk_by_horizon_df.select(
        "item_id",
        lit(list(months))[col("place")].alias("months_ahead"),
        "quantity",
        "risk",
    )
