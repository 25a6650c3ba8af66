"""Periodic refresh pipeline: load the latest exports, then publish the purchasing report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.ingest.ledgers import sync_ledgers
from stockcast.ingest.results import LOADED, LoadResult
from stockcast.ingest.stock import sync_stock
from stockcast.plans.reports import report_publish
from stockcast.session import run_concurrently
from stockcast.sources.exports import ExportFolder
from stockcast.sources.warehouse import WarehouseLike, open_warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Per-table load results and the published report read back from storage (``None`` if it was not published)."""

    loads: list[LoadResult]
    report: DataFrame | None


def refresh(
    spark: SparkSession,
    ledger_folder: str,
    stock_folder: str,
    warehouse: WarehouseLike,
    out_dir: str,
    run_date: date,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    file_format: str = "parquet",
    encoding: str = "utf-8",
) -> RefreshResult:
    """Sync the three ledgers, replace the stock snapshot and publish the report under ``run_date``.

    Each export is read with ``encoding``, validated before loading and archived afterwards. If one is missing
    or rejected, the others still load but the report is not published, since it would mix data from different dates.

    Each table commits the run date atomically with its rows, so retries are idempotent: rerunning the same date
    after a failure completes the remaining steps and produces the same tables and report as an uninterrupted run.
    """
    target_warehouse = open_warehouse(spark, warehouse)
    run_id = f"refresh {run_date.isoformat()}"
    ledger_results, stock_result = run_concurrently(
        spark,
        lambda: sync_ledgers(
            target_warehouse,
            ExportFolder(spark, ledger_folder, encoding),
            run_id=run_id,
        ),
        lambda: sync_stock(
            target_warehouse, ExportFolder(spark, stock_folder, encoding), run_id
        ),
    )
    load_results = [*ledger_results, stock_result]
    if any(result.status != LOADED for result in load_results):
        return RefreshResult(load_results, None)
    return RefreshResult(
        load_results,
        report_publish(spark, target_warehouse, cfg, out_dir, run_date, file_format),
    )
