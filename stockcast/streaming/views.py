"""Materialized views that are updated incrementally from streams of postings.

Back-dated postings must be counted however late they arrive, so none of these streams uses a watermark. Each stores
its checkpoint in the directory of its target table and resumes from it on restart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, date_add, date_sub, explode
from pyspark.sql.streaming import StreamingQuery

from stockcast.config import ForecastConfig
from stockcast.functions.formulas import (
    with_columns,
    filter_not_null,
    to_aliased_columns,
)
from stockcast.ingest.forecasts import get_forecast_table, upsert_forecasts
from stockcast.operators.grouping import repartition_for_grouping
from stockcast.operators.invoices import (
    filter_customer_listings,
    select_invoiced_issues,
    weight_by_listings,
)
from stockcast.operators.joins import find_hot_keys
from stockcast.operators.profiles import (
    compute_issue_size_stats,
    select_issue_size_inputs,
)
from stockcast.operators.series import (
    filter_item_movements,
    filter_by_years,
    pivot_by_year,
    posting_digest,
)
from stockcast.schemas import DAY, INTEGER, TEXT, build_schema
from stockcast.sources.paths import StorePath, materialize
from stockcast.sources.tables import KeyedTable, Table
from stockcast.sources.warehouse import Warehouse
from stockcast.streaming.runner import (
    preaggregate_partitions,
    is_batch_committed,
    start_stream,
)


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming query that maintains it."""

    table: Table
    query: StreamingQuery

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def _start_upsert_stream(
    updates_df: DataFrame, keys: list[str], path: StorePath, every: str | None
) -> LiveTable:
    """Upsert the output of a streaming aggregation. Rows hold totals, so replaying a batch is idempotent."""
    table = KeyedTable(path, updates_df.schema, keys)
    query = start_stream(
        updates_df,
        lambda batch_df, _: table.merge(batch_df),
        path / "checkpoint",
        "update",
        every,
    )
    return LiveTable(table, query)


def start_stock_forecast_stream(
    issues: DataFrame,
    adjustments: DataFrame,
    warehouse: Warehouse,
    path: StorePath,
    cfg: ForecastConfig,
    every: str | None = None,
) -> LiveTable:
    """Maintain the stock forecast, refitting each item whose demand changes in a batch.

    Postings are deduplicated across both streams, and an item is deleted when all its yearly totals
    return to 0. The item master and stock are read from ``warehouse``.
    """
    postings_df = filter_by_years(
        filter_item_movements(issues.unionByName(adjustments)), cfg.years
    )
    preaggregated_df = preaggregate_partitions(
        with_columns(postings_df, digest=posting_digest()),
        ["digest", "item_id", "txn_year", "qty"],
    )
    yearly_demand_df = pivot_by_year(
        preaggregated_df.dropDuplicates(["digest"]), cfg.years, {"demand": "qty"}
    )
    table = get_forecast_table(path, cfg)

    def refit_forecasts(changed_df: DataFrame, _: int) -> None:
        upsert_forecasts(table, changed_df, warehouse, cfg)

    return LiveTable(
        table,
        start_stream(
            yearly_demand_df, refit_forecasts, path / "checkpoint", "update", every
        ),
    )


def start_issue_sizes_stream(
    issues: DataFrame,
    warehouse: Warehouse,
    path: StorePath,
    cfg: ForecastConfig,
    every: str | None = None,
) -> LiveTable:
    """Maintain per-item issue size statistics, weighted by the stored invoices. State is a few sums per item."""
    weighted_df = weight_by_listings(
        select_issue_size_inputs(issues, cfg),
        warehouse.invoices,
        profile=select_issue_size_inputs(warehouse.issues, cfg),
    )
    return _start_upsert_stream(
        compute_issue_size_stats(weighted_df), ["item_id"], path, every
    )


def start_rolling_demand_stream(
    issues: DataFrame, path: StorePath, weeks: int = 4, every: str | None = None
) -> LiveTable:
    """Maintain per-item demand in sliding windows of ``weeks`` weeks, starting each Monday. Late rows update old windows.

    Windows can outnumber issues, and a streaming aggregation's partition count is fixed at its first start.
    The table is therefore the only state: each batch is aggregated with as many tasks as it needs, then merged into
    the table in the same commit that records the batch ID.
    """
    if weeks < 1:
        raise ValueError("a window lasts at least one week")
    keys = ["item_id", "window_start"]
    agg_exprs = {
        "issue_rows": "sum(issue_rows)",
        "issued_qty": "sum(issued_qty)",
        "largest_issue": "max(largest_issue)",
    }
    input_columns = to_aliased_columns(
        monday="trunc(txn_date, 'week')",
        issue_rows="1L",
        issued_qty="qty",
        largest_issue="qty",
    )
    valid_df = filter_not_null(issues, "item_id", "txn_date", "qty").select(
        "item_id", *input_columns
    )
    window_starts = explode(
        array(*(date_sub("monday", 7 * week) for week in range(weeks)))
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*keys).agg(*to_aliased_columns(**agg_exprs))
        return aggregated_df.select(
            *keys,
            *to_aliased_columns(window_end=date_add("window_start", 7 * weeks)),
            *agg_exprs,
        )

    table = KeyedTable(
        path,
        aggregate_by_window(valid_df.withColumn("window_start", window_starts)).schema,
        keys,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        windows_df = aggregate_by_window(
            repartition_for_grouping(batch_df, "item_id", agg_exprs, weeks).withColumn(
                "window_start", window_starts
            )
        )
        if table.commit.folders:
            increments_df = materialize(windows_df, "gains")
            existing_df = materialize(
                table.read().join(increments_df, keys, "left_semi"), "touched"
            )
            windows_df = aggregate_by_window(
                repartition_for_grouping(
                    existing_df.unionByName(increments_df), "item_id", agg_exprs
                )
            )
        table.merge(windows_df, notes={"batch_id": batch_id})

    return LiveTable(
        table, start_stream(valid_df, merge_batch, path / "checkpoint", every=every)
    )


def start_customer_usage_stream(
    issues: DataFrame,
    invoices: DataFrame,
    warehouse: Warehouse,
    path: StorePath,
    cfg: ForecastConfig,
    every: str | None = None,
) -> LiveTable:
    """Maintain monthly usage per customer with a stream-stream join. Either side of a match may arrive first.

    An issue counts once for each distinct customer on its invoice. The join emits every match once, and each batch's
    matches are merged into the table in the same commit that records the batch ID. Skewed invoice numbers are detected
    from ``warehouse`` on the first start. Each is salted across a grid of state keys, by month and by customer.
    """
    keys = ["customer_id", "txn_month"]
    measures = ["issue_rows", "issued_qty"]
    valid_df = filter_not_null(issues, "txn_date", "qty")
    invoiced_df = select_invoiced_issues(
        valid_df,
        cfg,
        "trunc(txn_date, 'month') AS txn_month",
        "1L AS issue_rows",
        "qty AS issued_qty",
    )
    usage_df = preaggregate_partitions(
        invoiced_df, ["invoice_no", "txn_month"], measures
    )
    customers_df = preaggregate_partitions(
        filter_customer_listings(invoices), ["invoice_no", "customer_id"]
    ).dropDuplicates()
    table = KeyedTable(
        path,
        build_schema(
            customer_id=TEXT, txn_month=DAY, issue_rows=INTEGER, issued_qty=INTEGER
        ),
        keys,
    )
    sum_exprs = to_aliased_columns(**{name: f"sum({name})" for name in measures})

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be fully evaluated, otherwise the join state does not advance.
        increments_df = materialize(batch_df.groupBy(*keys).agg(*sum_exprs), "usage")
        if not is_batch_committed(table, batch_id):
            existing_df = table.read().join(increments_df, keys, "left_semi")
            table.merge(
                existing_df.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs),
                notes={"batch_id": batch_id},
            )

    hot_keys_df = _find_skewed_invoices(warehouse, path / "hot_invoices", cfg)
    usage_df = _salt_join_keys(
        usage_df, hot_keys_df, "txn_month", along="grid_row", across="grid_column"
    )
    customers_df = _salt_join_keys(
        customers_df, hot_keys_df, "customer_id", along="grid_column", across="grid_row"
    )
    joined_df = usage_df.join(customers_df, ["invoice_no", "grid_row", "grid_column"])
    return LiveTable(
        table, start_stream(joined_df, merge_batch, path / "checkpoint", every=every)
    )


def _find_skewed_invoices(
    warehouse: Warehouse, path: StorePath, cfg: ForecastConfig
) -> DataFrame:
    """Return the skewed invoice numbers (fewer than two per task) and the ``side`` length of their salt grids.

    The result is persisted because the salted state keys must stay stable across restarts.
    """
    table = Table(path, build_schema(invoice_no=INTEGER, side=INTEGER))
    if not table.commit.number:
        join_inputs = select_invoiced_issues(
            warehouse.issues, cfg
        ), filter_customer_listings(warehouse.invoices)
        hot_key_dfs = [find_hot_keys(df, ["invoice_no"]) for df in join_inputs]
        grid_size_dfs = [
            df.selectExpr("_key.invoice_no", "ceil(sqrt(_salts)) AS side")
            for df in hot_key_dfs
            if df is not None
        ]
        table.replace(
            reduce(DataFrame.union, grid_size_dfs, table.read())
            .groupBy("invoice_no")
            .agg(*to_aliased_columns(side="max(side)"))
        )
    return table.read()


def _salt_join_keys(
    df: DataFrame, hot_keys_df: DataFrame, hash_column: str, along: str, across: str
) -> DataFrame:
    """Hash ``hash_column`` into the salt column ``along``, and replicate each row for every salt value in ``across``."""
    with_grid_size_df = with_columns(
        df.join(broadcast(hot_keys_df), "invoice_no", "left"), side="coalesce(side, 1)"
    )
    return with_grid_size_df.selectExpr(
        *df.columns,
        f"pmod(xxhash64({hash_column}), side) AS {along}",
        f"explode(sequence(0, side - 1)) AS {across}",
    )
