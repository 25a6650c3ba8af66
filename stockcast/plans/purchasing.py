"""Purchasing analytics: reorder quantities, safety and excess stock, spend, cost trends and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, datediff, lag

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import (
    with_columns,
    double_literal,
    filter_not_null,
    to_aliased_columns,
    to_wide_decimal,
)
from stockcast.operators.costing import (
    filter_goods_movements,
    get_latest_costs,
    filter_priced_lots,
)
from stockcast.operators.forecast import (
    AVAILABLE_QTY_EXPR,
    attach_stock,
    fit_trend_forecast,
)
from stockcast.operators.regression import add_centered_sums, aggregate_moments_by_item
from stockcast.operators.running import add_running_totals
from stockcast.operators.series import (
    exclude_prefixes,
    filter_item_movements,
    filter_by_years,
    zero_fill_series,
)
from stockcast.plans.forecasts import aggregate_yearly_demand, get_forecast_items
from stockcast.sources.paths import materialize
from stockcast.sources.warehouse import WarehouseLike, open_warehouse


def reorder_list(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the order quantities needed to cover next year's upper forecast, valued at the latest purchase cost."""
    warehouse = open_warehouse(spark, data_dir)
    items = attach_stock(
        fit_trend_forecast(get_forecast_items(warehouse, cfg), cfg), warehouse.stock
    )
    orders = with_columns(
        items, order_qty="ceil(greatest(forecast_upper, 0)) - coalesce(quantity, 0)"
    ).filter("order_qty > 0")
    return orders.join(
        get_latest_costs(warehouse.receipts), "item_id", "left"
    ).selectExpr(
        "item_id",
        "vendor_id",
        "quantity",
        "forecast_upper",
        "order_qty",
        "last_cost",
        "order_qty * last_cost AS order_value",
    )


def safety_stock_levels(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    lead_days: int = 30,
    service_factor: float = 1.645,
) -> DataFrame:
    """Compute safety stock and reorder points from last year's daily demand variability, alongside available stock.

    The default ``service_factor`` gives a 95% service level over the lead time.
    """
    warehouse = open_warehouse(spark, data_dir)
    issues = filter_by_years(
        filter_item_movements(warehouse.scan("issues", years=[cfg.last_year])),
        [cfg.last_year],
    )
    daily_totals = (
        issues.groupBy("item_id", *to_aliased_columns(x="dayofyear(txn_date)"))
        .agg(*to_aliased_columns(y="sum(qty)"))
        .filter("y != 0")
    )
    moments = add_centered_sums(
        aggregate_moments_by_item(daily_totals, cfg.days_in_last_year)
    )
    daily_stats = moments.selectExpr(
        "item_id", "sum_y / n AS daily_mean", "sqrt(ss_yy / n) AS daily_sd"
    )
    with_safety_stock = with_columns(
        daily_stats,
        safety_stock=f"{double_literal(service_factor)} * daily_sd * sqrt({lead_days})",
    )
    levels = with_columns(
        with_safety_stock, reorder_point=f"{lead_days} * daily_mean + safety_stock"
    )
    return with_columns(
        attach_stock(levels, warehouse.stock),
        below_reorder_point="quantity < reorder_point",
    )


def vendor_spend(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return yearly spend per vendor, with its share of the yearly total and the year-over-year change.

    Receipts of unknown items are grouped under a null vendor. Receipts are pre-aggregated per item so that
    high-volume items and vendors do not skew the join.
    """
    warehouse = open_warehouse(spark, data_dir)
    priced_receipts = filter_not_null(
        warehouse.receipts, "txn_date", "qty", "actual_cost"
    )
    purchases = with_columns(
        priced_receipts, txn_year="year(txn_date)", paid="qty * actual_cost"
    )
    item_totals = purchases.groupBy("item_id", "txn_year").agg(
        *to_aliased_columns(receipt_rows="count(*)", spend="sum(paid)")
    )
    aggregates = to_aliased_columns(
        receipt_rows="sum(receipt_rows)",
        item_count="count(item_id)",
        spend="sum(spend)",
    )
    vendor_totals = (
        item_totals.join(warehouse.item_master, "item_id", "left")
        .groupBy("vendor_id", "txn_year")
        .agg(*aggregates)
    )
    yearly_totals = broadcast(
        purchases.groupBy("txn_year").agg(*to_aliased_columns(year_spend="sum(paid)"))
    )
    prior_year_window = (
        Window.partitionBy("vendor_id").orderBy("txn_year").rangeBetween(-1, -1)
    )
    with_prior_spend = with_columns(
        vendor_totals, prior_spend=F.max("spend").over(prior_year_window)
    ).join(yearly_totals, "txn_year")
    share_expr = "try_divide(spend, year_spend) AS spend_share"
    return with_prior_spend.selectExpr(
        *vendor_totals.columns,
        share_expr,
        "prior_spend",
        "spend - prior_spend AS spend_change",
    )


def receipt_intervals(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Summarize each item's delivery intervals and average delivery size. Same-day receipts count as one delivery."""
    receipts = filter_goods_movements(open_warehouse(spark, data_dir).receipts)
    deliveries = receipts.groupBy("item_id", "txn_date").agg(
        *to_aliased_columns(qty="sum(qty)")
    )
    previous_date = lag("txn_date").over(
        Window.partitionBy("item_id").orderBy("txn_date")
    )
    aggregates = to_aliased_columns(
        deliveries="count(*)",
        first_date="min(txn_date)",
        last_date="max(txn_date)",
        avg_delivery_qty="sum(qty) / count(*)",
        avg_gap_days="avg(gap)",
        median_gap_days="median(gap)",
        max_gap_days="max(gap)",
    )
    return (
        with_columns(deliveries, gap=datediff("txn_date", previous_date))
        .groupBy("item_id")
        .agg(*aggregates)
    )


def purchase_cost_trend(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    min_dates: int = 3,
) -> DataFrame:
    """Regress each item's purchase cost on time and predict it for the middle of next year, for budgeting.

    Each receipt is one observation. Observations are aggregated per day, and costs are offset by the item's lowest
    daily cost, so that a constant cost yields a slope of exactly 0 with no floating-point error.
    """
    lots = filter_by_years(
        filter_priced_lots(
            open_warehouse(spark, data_dir).scan("receipts", years=cfg.years)
        ),
        cfg.years,
    )
    daily_costs = lots.groupBy(
        "item_id",
        *to_aliased_columns(x=f"datediff(txn_date, DATE '{cfg.last_year + 1}-07-01')"),
    ).agg(
        *to_aliased_columns(
            w="count(*)",
            cost="least(greatest(avg(actual_cost), min(actual_cost)), max(actual_cost))",
        )
    )
    points = with_columns(
        with_columns(
            daily_costs, base=F.min("cost").over(Window.partitionBy("item_id"))
        ),
        y="cost - base",
    )
    aggregates = to_aliased_columns(
        dates="count(*)",
        base="min(base)",
        n="sum(w)",
        sum_x="sum(w * x)",
        sum_xx=f"sum({to_wide_decimal('w * x')} * x)",
        sum_y="sum(w * y)",
        sum_xy="sum(w * x * y)",
    )
    moments = points.groupBy("item_id").agg(*aggregates).filter(f"dates >= {min_dates}")
    daily_slope_expr = f"try_divide(n * sum_xy - sum_x * sum_y, double(n * sum_xx - {to_wide_decimal('sum_x')} * sum_x))"
    return with_columns(
        moments, per_day=daily_slope_expr, avg_cost="base + sum_y / n"
    ).selectExpr(
        "item_id",
        "n AS receipt_rows",
        "avg_cost",
        f"per_day * {cfg.days_per_period} AS cost_change_per_year",
        "avg_cost - per_day * sum_x / n AS predicted_cost",
    )


def abc_classes(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank items by last year's usage value, in whole cents, and classify them as A, B or C.

    An item gets the first class whose percentage threshold exceeds the cumulative share of the items ranked above it.
    """
    columns = ["txn_year", "item_id", "cumulative_cost"]
    issues = (
        open_warehouse(spark, data_dir)
        .scan("issues", columns, [cfg.last_year])
        .filter("item_id IS NOT NULL")
    )
    item_totals = issues.groupBy("txn_year", "item_id").agg(
        *to_aliased_columns(usage_cents="sum(bigint(round(cumulative_cost * 100)))")
    )
    usage = materialize(item_totals.filter("usage_cents > 0"), "usage")
    running_total_exprs = {"value_rank": "1", "so_far": "usage_cents"}
    ranked = add_running_totals(
        with_columns(usage, descending="-usage_cents"),
        ["txn_year"],
        ["descending", "item_id"],
        running_total_exprs,
    )
    preceding_total = to_wide_decimal("so_far - usage_cents")
    grand_total = to_wide_decimal("whole")
    return with_columns(
        ranked, whole=usage.agg(F.sum("usage_cents")).scalar()
    ).selectExpr(
        "item_id",
        "usage_cents",
        "value_rank",
        "so_far / whole AS cumulative_share",
        f"""CASE WHEN {preceding_total} * 100 < {grand_total} * {a_percent} THEN 'A'
                 WHEN {preceding_total} * 100 < {grand_total} * {b_percent} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def excess_stock(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    years_of_cover: int = 2,
) -> DataFrame:
    """Return stock exceeding ``years_of_cover`` at the upper forecast, and the part avoidable by cancelling orders.

    An item with no demand history has a forecast of 0, so all of its stock is excess.
    """
    warehouse = open_warehouse(spark, data_dir)
    stock = warehouse.stock.selectExpr(
        "item_id", "on_order", f"{AVAILABLE_QTY_EXPR} AS quantity"
    )
    demand = zero_fill_series(
        exclude_prefixes(warehouse.item_master, cfg.excluded_prefixes),
        aggregate_yearly_demand(warehouse, cfg),
    )
    items = fit_trend_forecast(demand, cfg).join(stock, "item_id")
    excess = with_columns(
        items,
        excess_qty=f"quantity - ceil({years_of_cover} * greatest(forecast_upper, 0))",
    )
    with_costs = excess.filter("excess_qty > 0").join(
        get_latest_costs(warehouse.receipts), "item_id", "left"
    )
    return with_costs.selectExpr(
        "item_id",
        "vendor_id",
        "quantity",
        "forecast_upper",
        "excess_qty",
        "least(excess_qty, greatest(on_order, 0)) AS cancellable_qty",
        "excess_qty * last_cost AS excess_value",
    )
