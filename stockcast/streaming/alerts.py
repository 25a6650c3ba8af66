"""Streaming alerts for items whose year-to-date demand exceeds the full-year forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.operators.joins import skew_join
from stockcast.operators.running import add_running_totals
from stockcast.operators.series import filter_item_movements, filter_by_years
from stockcast.schemas import DAY, INTEGER, NUMBER, TEXT, build_schema
from stockcast.sources.paths import StorePath, materialize
from stockcast.sources.tables import KeyedTable, Table
from stockcast.streaming.runner import is_batch_committed, start_stream
from stockcast.streaming.views import LiveTable

ALERT_SCHEMA = build_schema(
    item_id=TEXT, seq=INTEGER, txn_date=DAY, running_qty=INTEGER, forecast_upper=NUMBER
)
_ALERT_STATE_SCHEMA = build_schema(item_id=TEXT, forecast_upper=NUMBER, issued=INTEGER)


def start_overrun_alerts_stream(
    issues: DataFrame,
    limits: DataFrame,
    year: int,
    path: StorePath,
    every: str | None = None,
) -> LiveTable:
    """Append one alert per item, at the first issue where the year's running total exceeds both its limit and 0.

    ``issues`` must arrive in ``seq`` order across batches. ``limits`` holds each item's ``forecast_upper``
    and is snapshotted on the first start into a state table that also stores the running totals.
    The totals are kept in that table rather than in per-item streaming state, because a stateful function
    would have to sort all issues of a hot item in a single task.
    """
    alerts_table = Table(path / "alerts", ALERT_SCHEMA)
    state_table = KeyedTable(path / "watched", _ALERT_STATE_SCHEMA, ["item_id"])
    if not state_table.commit.number:
        state_table.replace(
            limits.selectExpr("item_id", "forecast_upper", "0L AS issued")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(state_table, batch_id):
            return
        updates_df = materialize(
            _find_first_overruns(materialize(batch_df, "issues"), state_table.read()),
            "overruns",
        )
        # Commit the alerts first: until the state table commits too, a replayed batch produces the same alerts.
        if not is_batch_committed(alerts_table, batch_id):
            alerts_df = updates_df.filter("overrun IS NOT NULL").select(
                "item_id", "overrun.*", "forecast_upper"
            )
            alerts_table.append(alerts_df, {"batch_id": batch_id})
        state_table.merge(
            updates_df, delete_where="overrun IS NOT NULL", notes={"batch_id": batch_id}
        )

    year_issues_df = filter_by_years(filter_item_movements(issues), [year]).select(
        "item_id", "seq", "txn_date", "qty"
    )
    return LiveTable(
        alerts_table,
        start_stream(year_issues_df, process_batch, path / "checkpoint", every=every),
    )


def _find_first_overruns(issues: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the updated total and the first issue over the limit, if any, for each tracked item in a batch."""
    batch_totals_df = add_running_totals(
        issues, ["item_id"], ["seq"], sums={"so_far": "qty"}
    )
    totals_df = with_columns(
        skew_join(batch_totals_df, state_df, ["item_id"], left_profile=issues),
        running_qty="issued + so_far",
    )
    return totals_df.groupBy("item_id").agg(
        *to_aliased_columns(
            forecast_upper="max(forecast_upper)",
            issued="max_by(running_qty, seq)",
            overrun="min(IF(running_qty > greatest(forecast_upper, 0), struct(seq, txn_date, running_qty), NULL))",
        )
    )
