"""Incremental updates of the stored stock forecast from the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import ForecastConfig
from stockcast.operators.forecast import forecast_columns, forecast_with_cover
from stockcast.operators.joins import skew_join
from stockcast.operators.series import (
    any_nonzero,
    union_demand_postings,
    exclude_prefixes,
    filter_item_movements,
    filter_by_years,
    pivot_yearly_demand,
)
from stockcast.schemas import INTEGER, NUMBER, TEXT, build_schema
from stockcast.sources.paths import StorePath, materialize
from stockcast.sources.tables import KeyedTable, CommitMetadata
from stockcast.sources.warehouse import Warehouse, union_ledgers

DEMAND_LEDGERS = ("issues", "adjustments")


def get_forecast_table(path: StorePath, cfg: ForecastConfig) -> KeyedTable:
    """Return the forecast table at ``path``, keyed by ``item_id``."""
    int_columns = ["quantity", "days_at_upper", "days_at_lower", *cfg.columns("demand")]
    types = {
        "item_id": TEXT,
        "description": TEXT,
        **dict.fromkeys(int_columns, INTEGER),
    }
    return KeyedTable(
        path,
        build_schema(
            **{name: types.get(name, NUMBER) for name in forecast_columns(cfg)}
        ),
        ["item_id"],
    )


def upsert_forecasts(
    forecast_table: KeyedTable,
    demand_df: DataFrame,
    warehouse: Warehouse,
    cfg: ForecastConfig,
    metadata: CommitMetadata | None = None,
) -> None:
    """Forecast the items in ``demand_df`` and upsert the results. Items with zero demand in every year are deleted."""
    items_df = exclude_prefixes(
        warehouse.scan("item_master", ["item_id", "description"]), cfg.excluded_prefixes
    )
    forecast_df = forecast_with_cover(
        demand_df.join(items_df, "item_id"), warehouse.stock, cfg
    ).select(*forecast_columns(cfg))
    forecast_table.merge(
        forecast_df,
        delete_where=f"NOT {any_nonzero(cfg.columns('demand'))}",
        notes=metadata,
    )


def update_forecast(
    warehouse: Warehouse, forecast_table: KeyedTable, cfg: ForecastConfig
) -> None:
    """Incrementally update the forecast table with the postings appended since its last update.

    The commit metadata stores each ledger's highest ``seq`` as a watermark. Only items with later postings in
    the history window are recomputed, and a call with no new postings is a no-op. Rebuilding a ledger
    reassigns ``seq`` and therefore requires a new forecast table.
    """
    ledgers = {name: warehouse.scan(name) for name in DEMAND_LEDGERS}
    max_seqs = dict(
        union_ledgers(ledgers).groupBy("ledger").agg(F.max("seq")).collect()
    )
    watermarks = forecast_table.notes.get("newest_seq")
    if watermarks is not None and all(
        name in watermarks and watermarks[name] >= seq for name, seq in max_seqs.items()
    ):
        return
    postings = {
        name: filter_item_movements(filter_by_years(ledger, cfg.years))
        for name, ledger in ledgers.items()
    }
    if watermarks is not None:
        new_postings = {
            name: df.filter(f"seq > {watermarks[name]}") if name in watermarks else df
            for name, df in postings.items()
        }
        changed_items_df = materialize(
            union_ledgers(new_postings).select("item_id").distinct(), "touched-items"
        )
        postings = {
            name: skew_join(df, changed_items_df, ["item_id"], "left_semi")
            for name, df in postings.items()
        }
    upsert_forecasts(
        forecast_table,
        pivot_yearly_demand(union_demand_postings(**postings), cfg.years),
        warehouse,
        cfg,
        {"newest_seq": max_seqs},
    )


def update_stock_cover(
    warehouse: Warehouse, forecast_table: KeyedTable, cfg: ForecastConfig
) -> None:
    """Update the forecast's quantities and days of cover from a new stock snapshot, without reading the ledgers."""
    upsert_forecasts(
        forecast_table,
        forecast_table.read().select("item_id", *cfg.columns("demand")),
        warehouse,
        cfg,
    )
