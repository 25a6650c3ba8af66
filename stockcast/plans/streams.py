"""Streaming jobs that process all available input, then return a snapshot of their output table.

Tables and checkpoints are written to ``work_dir``. Rerunning a job with the same directory processes only new files
and loads. To run a job continuously, start it from :mod:`stockcast.streaming` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.operators.forecast import fit_trend_forecast
from stockcast.plans.forecasts import get_forecast_items
from stockcast.plans.working_copy import LEDGER_EXPORTS, STOCK_EXPORTS, WorkingCopy
from stockcast.schemas import STOCK_SCHEMA
from stockcast.session import get_shuffle_partitions
from stockcast.sources.paths import StorePath, resolve_work_folder
from stockcast.sources.warehouse import Warehouse
from stockcast.streaming.alerts import start_overrun_alerts_stream
from stockcast.streaming.exports import watch_ledger_exports, watch_stock_exports
from stockcast.streaming.feeds import TableFeed
from stockcast.streaming.views import (
    start_customer_usage_stream,
    start_issue_sizes_stream,
    start_rolling_demand_stream,
    start_stock_forecast_stream,
)

BATCH_BYTES_PER_TASK = 128 * 2**20


def _read_table_stream(
    warehouse: Warehouse, table_name: str, path: StorePath, whole_backlog: bool = False
) -> DataFrame:
    max_batch_bytes = (
        None
        if whole_backlog
        else BATCH_BYTES_PER_TASK * get_shuffle_partitions(warehouse.spark)
    )
    return TableFeed(warehouse, table_name, path / "feeds" / table_name).stream(
        max_batch_bytes
    )


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each pending ledger export once into a working copy and return the appended rows."""
    working_copy = WorkingCopy(spark, data_dir, work_dir)
    export_folder = working_copy.export_folder(LEDGER_EXPORTS)
    watch_ledger_exports(
        working_copy.books, export_folder, working_copy.path / "ledger_checkpoint"
    ).awaitTermination()
    return working_copy.loaded_postings()


def stream_stock_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the latest valid stock export into a working copy and return the stock table with its source file name."""
    working_copy = WorkingCopy(spark, data_dir, work_dir)
    export_folder = working_copy.export_folder(STOCK_EXPORTS)
    watch_stock_exports(
        working_copy.books, export_folder, working_copy.path / "stock_checkpoint"
    ).awaitTermination()
    return working_copy.books.scan("stock", ["file_name", *STOCK_SCHEMA.names])


def stream_stock_forecast(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stock forecast from the issues and adjustments streams."""
    warehouse = Warehouse(spark, data_dir)
    path = resolve_work_folder(spark, work_dir, "streams") / "stock_forecast"
    input_streams = _read_table_stream(warehouse, "issues", path), _read_table_stream(
        warehouse, "adjustments", path
    )
    return start_stock_forecast_stream(*input_streams, warehouse, path, cfg).finish()


def stream_issue_sizes(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the issue-size profile from the issues stream."""
    warehouse = Warehouse(spark, data_dir)
    path = resolve_work_folder(spark, work_dir, "streams") / "issue_sizes"
    return start_issue_sizes_stream(
        _read_table_stream(warehouse, "issues", path), warehouse, path, cfg
    ).finish()


def stream_customer_usage(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update monthly usage per customer from the issues and invoices streams."""
    warehouse = Warehouse(spark, data_dir)
    path = resolve_work_folder(spark, work_dir, "streams") / "customer_usage"
    return start_customer_usage_stream(
        _read_table_stream(warehouse, "issues", path),
        _read_table_stream(warehouse, "invoices", path),
        warehouse,
        path,
        cfg,
    ).finish()


def stream_rolling_demand(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate demand over four-week windows that slide weekly, to detect changes between yearly forecasts."""
    path = resolve_work_folder(spark, work_dir, "streams") / "rolling_demand"
    # Use a single micro-batch: a larger batch only adds tasks, whereas each extra batch would re-read the output table.
    issues_df = _read_table_stream(
        Warehouse(spark, data_dir), "issues", path, whole_backlog=True
    )
    return start_rolling_demand_stream(issues_df, path).finish()


def stream_overrun_alerts(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per item when its cumulative issues in the forecast year first exceed the upper forecast."""
    warehouse = Warehouse(spark, data_dir)
    path = resolve_work_folder(spark, work_dir, "streams") / "overrun_alerts"
    thresholds_df = fit_trend_forecast(get_forecast_items(warehouse, cfg), cfg)
    # Files from the same write are not necessarily in seq order, so they must be read in the same micro-batch.
    issues_df = _read_table_stream(warehouse, "issues", path, whole_backlog=True)
    return start_overrun_alerts_stream(
        issues_df, thresholds_df, cfg.forecast_year, path
    ).finish()
