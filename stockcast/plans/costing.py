"""Inventory valuation and issue costing using FIFO, moving average and replacement cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import (
    with_columns,
    filter_not_null,
    to_aliased_columns,
)
from stockcast.operators.costing import (
    attach_cost_as_of,
    compute_fifo_costs,
    allocate_stock_to_lots,
    compute_moving_average_costs,
)
from stockcast.sources.warehouse import WarehouseLike, open_warehouse


def stock_aging(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    band_upper_bounds: Sequence[int] = (90, 365, 730),
) -> DataFrame:
    """Allocate on-hand stock to the latest receipts and sum its quantity and value by age band, in days.

    Units not allocated to any receipt go in the ``unknown`` band with a null value.
    """
    warehouse = open_warehouse(spark, data_dir)
    stock = warehouse.stock
    lots = allocate_stock_to_lots(
        stock, warehouse.receipts.filter(f"txn_date <= DATE '{cfg.as_of}'")
    )
    age_expr = f"datediff(DATE '{cfg.as_of}', txn_date)"
    band_cases = [
        f"WHEN {age_expr} <= {end} THEN '{prev_end + 1}-{end}'"
        for prev_end, end in zip([-1, *band_upper_bounds], band_upper_bounds)
    ]
    age_band = to_aliased_columns(
        age_band=f"CASE {' '.join(band_cases)} ELSE '{band_upper_bounds[-1] + 1}+' END"
    )
    band_aggs = to_aliased_columns(
        band_qty="sum(units)", band_value="sum(units * actual_cost)"
    )
    allocated_bands = lots.groupBy("item_id", *age_band).agg(*band_aggs)
    all_bands = allocated_bands.union(
        stock.selectExpr("item_id", "'unknown'", "on_hand", "double(NULL)")
    )
    allocated_qty = expr("sum(IF(age_band = 'unknown', 0, band_qty))").over(
        Window.partitionBy("item_id")
    )
    net_bands = with_columns(
        with_columns(all_bands, traced=allocated_qty),
        band_qty="band_qty - IF(age_band = 'unknown', traced, 0)",
    )
    return net_bands.filter("band_qty > 0").drop("traced")


def fifo_issue_costs(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Compute the FIFO cost of each issue. Once receipts are exhausted, ``covered_qty`` is less than ``qty``."""
    warehouse = open_warehouse(spark, data_dir)
    return compute_fifo_costs(warehouse.issues, warehouse.receipts)


def moving_average_cost(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Value each item at its moving average cost. Receipts are applied before issues on the same day."""
    warehouse = open_warehouse(spark, data_dir)
    return with_columns(
        compute_moving_average_costs(warehouse.issues, warehouse.receipts),
        stock_value="final_units * avg_cost",
    )


def issue_margins(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Compute yearly revenue and margin per item, using the latest receipt cost as of each issue date.

    Issues dated before the item's first receipt are counted as uncosted and excluded from the amounts.
    """
    warehouse = open_warehouse(spark, data_dir)
    valid_issues = filter_not_null(
        warehouse.issues, "item_id", "txn_date", "qty", "unit_price"
    )
    daily_aggs = to_aliased_columns(
        postings="count(*)", qty="sum(qty)", sales="sum(qty * unit_price)"
    )
    daily_sales = valid_issues.groupBy("item_id", "txn_date").agg(*daily_aggs)
    yearly_aggs = to_aliased_columns(
        costed_rows="sum(IF(unit_cost IS NULL, 0, postings))",
        uncosted_rows="sum(IF(unit_cost IS NULL, postings, 0))",
        revenue="sum(IF(unit_cost IS NULL, 0, sales))",
        replacement_cost="coalesce(sum(qty * unit_cost), 0)",
    )
    yearly_totals = (
        attach_cost_as_of(daily_sales, warehouse.receipts)
        .groupBy("item_id", *to_aliased_columns(txn_year="year(txn_date)"))
        .agg(*yearly_aggs)
    )
    return with_columns(yearly_totals, margin="revenue - replacement_cost")
