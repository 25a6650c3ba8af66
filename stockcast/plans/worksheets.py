"""Intermediate results of the forecast and the purchasing report, one table per step.

Use these to trace an unexpected figure in a report: they show which postings were included, how they were
aggregated, which items were filtered out, and each stage of the regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import round_even
from stockcast.ingest.ledgers import ledger_append
from stockcast.operators import forecast, regression, series
from stockcast.operators.anchors import ledger_count, ledger_tail
from stockcast.operators.invoices import extract_invoice_no
from stockcast.operators.profiles import (
    ISSUE_SIZE_COLUMNS,
    issue_sizes,
    receipt_columns,
    aggregate_yearly_receipts,
)
from stockcast.operators.reports import attach_profiles, filter_by_vendor
from stockcast.plans.forecasts import aggregate_yearly_demand, get_forecast_items
from stockcast.schemas import LEDGER_SCHEMA, LEDGERS
from stockcast.sources.paths import resolve_work_folder
from stockcast.sources.tables import YearPartitionedTable
from stockcast.sources.warehouse import WarehouseLike, open_warehouse, union_ledgers


def all_postings(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return all stored postings from the three ledgers."""
    return open_warehouse(spark, data_dir).postings


def ledger_sizes(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Count the postings in each ledger."""
    warehouse = open_warehouse(spark, data_dir)
    return union_ledgers({name: ledger_count(warehouse.scan(name)) for name in LEDGERS})


def ledger_tails(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return the most recently stored posting of each ledger, with all columns."""
    warehouse = open_warehouse(spark, data_dir)
    return union_ledgers({name: ledger_tail(warehouse.scan(name)) for name in LEDGERS})


def ledger_by_year(
    spark: SparkSession,
    data_dir: WarehouseLike,
    ledger: str = "issues",
    out_dir: str | None = None,
) -> DataFrame:
    """Append a ledger's postings to a table partitioned by year and return that table."""
    table = YearPartitionedTable(
        resolve_work_folder(spark, out_dir, "ledger") / ledger, LEDGER_SCHEMA
    )
    ledger_append(table, open_warehouse(spark, data_dir).scan(ledger))
    return table.read().drop("txn_year")


def demand_postings(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return the deduplicated union of issues and adjustments, used as demand by the forecast."""
    warehouse = open_warehouse(spark, data_dir)
    return series.union_demand_postings(warehouse.issues, warehouse.adjustments)


def issues_in_history(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the issues dated within the history window, with their transaction year."""
    return series.filter_by_years(
        open_warehouse(spark, data_dir).scan("issues", years=cfg.years), cfg.years
    )


def quoted_invoices(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each issue's comment and the invoice number parsed from it."""
    return extract_invoice_no(open_warehouse(spark, data_dir).issues, cfg).select(
        "seq", "txn_comment", "invoice_no"
    )


def demand_per_year(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate demand by item ID and year."""
    return series.aggregate_period_demand(demand_postings(spark, data_dir), cfg.years)


def receipts_per_year(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate received quantity and receipt count by item ID and year."""
    return series.aggregate_period_receipts(
        open_warehouse(spark, data_dir).scan("receipts", years=cfg.years), cfg.years
    )


def demand_by_item(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot demand to one row per item ID and one column per year."""
    return aggregate_yearly_demand(open_warehouse(spark, data_dir), cfg)


def catalogue_demand(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every item in the item master with its yearly demand, filling missing values with 0."""
    warehouse = open_warehouse(spark, data_dir)
    return series.zero_fill_series(
        warehouse.item_master, aggregate_yearly_demand(warehouse, cfg)
    )


def items_with_demand(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the item master rows with demand in at least one year, before prefix exclusions are applied."""
    return series.filter_active_items(
        catalogue_demand(spark, data_dir, cfg), cfg.columns("demand")
    )


def reportable_items(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the item master without items that have an excluded prefix."""
    return series.exclude_prefixes(
        open_warehouse(spark, data_dir).item_master, cfg.excluded_prefixes
    )


def vendor_items(
    spark: SparkSession, data_dir: WarehouseLike, vendor: str = "RFD"
) -> DataFrame:
    """Filter the item master by vendor ID prefix."""
    return filter_by_vendor(open_warehouse(spark, data_dir).item_master, vendor)


def item_profiles(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every item in the item master with its receipt and issue-size profiles, or nulls where missing."""
    warehouse = open_warehouse(spark, data_dir)
    receipts_df = aggregate_yearly_receipts(warehouse.receipts, cfg)
    issue_sizes_df = issue_sizes(warehouse.issues, warehouse.invoices, cfg)
    profiles_df = attach_profiles(warehouse.item_master, receipts_df, issue_sizes_df)
    return profiles_df.selectExpr("item_id", *receipt_columns(cfg), *ISSUE_SIZE_COLUMNS)


def available_stock(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Compute each stock item's available quantity: on hand plus on order, minus committed."""
    return forecast.compute_available_quantity(open_warehouse(spark, data_dir).stock)


def stock_beside_demand(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each forecast item's yearly demand and available stock, which is null without a stock row."""
    warehouse = open_warehouse(spark, data_dir)
    with_stock_df = forecast.attach_stock(
        get_forecast_items(warehouse, cfg), warehouse.stock
    )
    return with_stock_df.selectExpr("item_id", *cfg.columns("demand"), "quantity")


def mean_demand(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each forecast item's yearly demand and its mean."""
    with_average_df = series.add_period_average(
        get_forecast_items(open_warehouse(spark, data_dir), cfg), "demand", cfg
    )
    return with_average_df.selectExpr("item_id", *cfg.columns("demand"), "avg_demand")


def _fit_demand_trend(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig
) -> DataFrame:
    return regression.fit_line_from_columns(
        mean_demand(spark, data_dir, cfg), cfg.columns("demand")
    )


def trend_sums(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the raw sums used in each item's least-squares fit."""
    sum_exprs = ["sum_x", "sum_xx", "sum_y", "sum_xy", "double(sum_yy) AS sum_yy"]
    return _fit_demand_trend(spark, data_dir, cfg).selectExpr("item_id", *sum_exprs)


def trend_spreads(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each item's centered sums of squares and cross products."""
    return _fit_demand_trend(spark, data_dir, cfg).select(
        "item_id", "ss_xx", "ss_xy", "ss_yy"
    )


def trend_lines(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the slope and intercept of each item's trend line."""
    return _fit_demand_trend(spark, data_dir, cfg).select(
        "item_id", "slope", "intercept"
    )


def trend_residuals(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each item's residual sum of squares and residual standard error."""
    return _fit_demand_trend(spark, data_dir, cfg).select(
        "item_id", "sse", "residual_se"
    )


def slope_errors(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each item's slope and its unrounded standard error."""
    return _fit_demand_trend(spark, data_dir, cfg).select(
        "item_id", "slope", "slope_se"
    )


def trend_quality(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each item's total and residual sums of squares, and R-squared rounded to 4 decimal places."""
    return _fit_demand_trend(spark, data_dir, cfg).selectExpr(
        "item_id", "ss_yy", "sse", f"{round_even('r2', 4)} AS r2"
    )


def demand_bounds(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each item's predicted demand for the forecast year, with upper and lower bounds."""
    bounds_df = forecast.add_forecast_bounds(
        _fit_demand_trend(spark, data_dir, cfg), cfg
    )
    return bounds_df.select("item_id", "predicted", "forecast_upper", "forecast_lower")


def mean_demand_band(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each item's mean yearly demand, with upper and lower bounds."""
    mean_bounds_df = forecast.add_mean_bounds(
        _fit_demand_trend(spark, data_dir, cfg), cfg
    )
    return mean_bounds_df.select("item_id", "avg_demand", "mean_upper", "mean_lower")


def daily_rates(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Convert each item's forecast bounds to daily demand rates."""
    rates_df = forecast.add_daily_demand(demand_bounds(spark, data_dir, cfg), cfg)
    return rates_df.select("item_id", "daily_upper", "daily_lower")


def stock_cover(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each item's daily demand rates, available stock and days of cover at each rate."""
    warehouse = open_warehouse(spark, data_dir)
    return forecast.add_days_of_cover(
        forecast.attach_stock(daily_rates(spark, warehouse, cfg), warehouse.stock)
    )
