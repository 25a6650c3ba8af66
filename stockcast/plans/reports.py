"""Build item profiles, and build and publish the purchasing report.

Demand in these reports includes issues only, and postings are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.operators.forecast import (
    attach_stock,
    forecast_columns,
    forecast_with_cover,
)
from stockcast.operators.profiles import (
    ISSUE_SIZE_COLUMNS,
    issue_sizes,
    aggregate_issue_sizes_and_demand,
    receipt_columns,
    aggregate_yearly_receipts,
)
from stockcast.operators.reports import (
    attach_profiles,
    purchasing_columns,
    filter_by_vendor,
    explode_vendor_sections,
)
from stockcast.operators.series import add_period_average, select_reportable_series
from stockcast.sources.outputs import read_report, publish_report
from stockcast.sources.paths import resolve_work_folder
from stockcast.sources.warehouse import WarehouseLike, Warehouse, open_warehouse

ISSUES_BY_VENDOR = """
SELECT vendor_id, sum(issue_rows) AS issue_rows, count(*) AS item_count, sum(issued_qty) AS issued_qty
FROM (
    SELECT item_id, count(*) AS issue_rows, sum(qty) AS issued_qty
    FROM issues
    WHERE txn_date BETWEEN :from_date AND :to_date
    GROUP BY item_id
) JOIN item_master USING (item_id)
GROUP BY vendor_id
"""


def receipt_profile(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return yearly received quantities and receipt counts, with their means, for items with non-zero net receipts."""
    warehouse = open_warehouse(spark, data_dir)
    yearly_receipts = aggregate_yearly_receipts(
        warehouse.scan("receipts", years=cfg.years), cfg
    )
    profile = select_reportable_series(
        warehouse.item_master, yearly_receipts, "received", cfg
    )
    return profile.selectExpr("item_id", *receipt_columns(cfg))


def issue_size_profile(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the count, mean, variance and range of each item's issue sizes.

    An issue is counted once per matching invoice row, so duplicate invoices increase its weight.
    """
    warehouse = open_warehouse(spark, data_dir)
    return issue_sizes(warehouse.issues, warehouse.invoices, cfg)


def _get_profiled_items(warehouse: Warehouse, cfg: ForecastConfig) -> DataFrame:
    """Return the reportable items with their yearly demand, issue sizes and receipts."""
    issue_stats = aggregate_issue_sizes_and_demand(
        warehouse.issues, warehouse.invoices, cfg
    )
    items = select_reportable_series(warehouse.item_master, issue_stats, "demand", cfg)
    return attach_profiles(
        items,
        aggregate_yearly_receipts(warehouse.scan("receipts", years=cfg.years), cfg),
    )


def inventory_detail(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the forecast, issue sizes, vendor and yearly receipts for each active item."""
    warehouse = open_warehouse(spark, data_dir)
    detail = forecast_with_cover(
        _get_profiled_items(warehouse, cfg), warehouse.stock, cfg
    )
    vendor_columns = ["vendor_id", "vendor_name"]
    return detail.selectExpr(
        *forecast_columns(cfg),
        *ISSUE_SIZE_COLUMNS,
        *vendor_columns,
        *receipt_columns(cfg),
    )


def vendor_report(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    vendor: str = "",
) -> DataFrame:
    """Build the purchasing report: stock, recent demand, issue sizes and receipt frequency for each active item.

    ``vendor`` filters by vendor ID prefix, case-insensitively, with ``%`` and ``_`` as wildcards.
    """
    warehouse = open_warehouse(spark, data_dir)
    items = add_period_average(
        filter_by_vendor(_get_profiled_items(warehouse, cfg), vendor), "demand", cfg
    )
    return attach_stock(items, warehouse.stock).selectExpr(*purchasing_columns(cfg))


def report_sections(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Explode the purchasing report into one row per item and matching configured section."""
    return explode_vendor_sections(vendor_report(spark, data_dir, cfg), cfg.sections)


def report_publish(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
    run_date: date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the purchasing report by section, as Parquet or CSV, and read back the written output.

    ``run_date`` defaults to ``cfg.as_of``. Republishing a date overwrites only that date's output.
    """
    report_dir = resolve_work_folder(spark, out_dir, "reports")
    run_date = run_date or cfg.as_of
    sections = report_sections(spark, data_dir, cfg)
    publish_report(sections, report_dir, run_date, file_format)
    return read_report(report_dir, run_date, file_format, sections.schema)


def report_as_csv(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the purchasing report as spreadsheet-compatible CSV files and read back the written output."""
    return report_publish(spark, data_dir, cfg, out_dir, file_format="csv")


def adhoc_sql(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    statement: str = ISSUES_BY_VENDOR,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query with named parameters against the six warehouse tables. Defaults to issues per vendor.

    ``:from_date`` and ``:to_date`` span the last year of history unless overridden in ``parameters``.
    """
    default_parameters = {
        "from_date": date(cfg.last_year, 1, 1),
        "to_date": date(cfg.last_year, 12, 31),
    }
    return open_warehouse(spark, data_dir).sql(
        statement, {**default_parameters, **(parameters or {})}
    )
