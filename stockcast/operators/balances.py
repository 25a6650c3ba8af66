"""Historical stock levels, reconstructed backwards from the current snapshot.

Postings are aggregated per item and day before any window function runs, so a window partition has at most one
row per calendar day, regardless of how many postings the item has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lead, lit, row_number

from stockcast.config import ForecastConfig
from stockcast.functions.formulas import with_columns, to_aliased_columns, total
from stockcast.operators.series import union_demand_postings
from stockcast.schemas import POSTING_SCHEMA


def compute_daily_movements(
    issues: DataFrame, receipts: DataFrame, adjustments: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate the net stock change (``net_qty``) and ``demand`` per item and day, up to ``as_of``.

    Postings that differ only in ``seq`` are deduplicated.
    """
    inflow = (
        receipts.select(*POSTING_SCHEMA.names)
        .distinct()
        .selectExpr("item_id", "txn_date", "qty AS net", "0L AS used")
    )
    outflow = union_demand_postings(issues, adjustments).selectExpr(
        "item_id", "txn_date", "-qty AS net", "qty AS used"
    )
    movements = inflow.union(outflow).filter(
        f"item_id IS NOT NULL AND net IS NOT NULL AND txn_date <= DATE '{as_of}'"
    )
    return movements.groupBy("item_id", "txn_date").agg(
        *to_aliased_columns(net_qty="sum(net)", demand="sum(used)")
    )


def compute_closing_balances(
    movements: DataFrame, stock: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``closing_qty``, the on-hand quantity minus all later movements, to the daily movements of stocked items.

    With ``how="left"``, an item with no movements keeps one row with a null date.
    """
    later_days_window = (
        Window.partitionBy("item_id")
        .orderBy(desc("txn_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = stock.select("item_id", "on_hand").join(movements, "item_id", how)
    return with_columns(
        daily,
        closing_qty=col("on_hand")
        - coalesce(F.sum("net_qty").over(later_days_window), lit(0)),
    )


def find_stockout_runs(balances: DataFrame) -> DataFrame:
    """Return one row per run of an item's consecutive balances at or below 0, with its restock date."""
    desc_window = Window.partitionBy("item_id").orderBy(desc("txn_date"))
    restocked_date = expr("min(IF(closing_qty > 0, txn_date, NULL))").over(desc_window)
    stockouts = with_columns(balances, restocked_date=restocked_date).filter(
        "closing_qty <= 0"
    )
    agg_exprs = to_aliased_columns(
        start_date="min(txn_date)", lowest_qty="min(closing_qty)"
    )
    return stockouts.groupBy("item_id", "restocked_date").agg(*agg_exprs)


def build_stock_level_spans(
    movements: DataFrame,
    stock: DataFrame,
    years: Sequence[int],
    from_launch: bool = False,
) -> DataFrame:
    """Build date spans of constant closing ``level`` that cover consecutive ``years`` for every stock item.

    A span runs from ``since`` (inclusive) to ``until`` (exclusive). ``until`` is the date of the item's next movement
    and ``demand`` is the demand on that date. Spans can extend outside ``years``; ``days_in_year_expr`` clips them.

    With ``from_launch``, an item's spans start at its first ever movement, and that day counts as in stock.
    """
    prior_year_end = f"DATE '{years[0] - 1}-12-31'"
    balances = compute_closing_balances(
        movements if from_launch else movements.filter(f"txn_date > {prior_year_end}"),
        stock,
        "left",
    )
    desc_window = Window.partitionBy("item_id").orderBy(desc("txn_date"))
    ranked = with_columns(
        balances,
        previous=lead("txn_date").over(desc_window),
        place=row_number().over(desc_window),
    )
    is_launch = f"{from_launch} AND previous IS NULL"
    since = f"IF({is_launch}, txn_date - 1, coalesce(previous, {prior_year_end}))"
    level = f"IF({is_launch}, 1, closing_qty - net_qty)"
    preceding_span = f"named_struct('since', {since}, 'until', txn_date, 'level', {level}, 'demand', demand)"
    final_span = f"""named_struct('since', coalesce(txn_date, {prior_year_end}), 'until', IF(place = 1, DATE '9999-01-01', NULL),
                                  'level', closing_qty, 'demand', 0L)"""
    return ranked.selectExpr(
        "item_id", f"inline(array({preceding_span}, {final_span}))"
    ).filter("until IS NOT NULL")


def days_in_year_expr(since: str, until: str, year: int) -> str:
    """Return a SQL expression for the number of days in ``[since, until)`` that fall in a calendar year."""
    return f"greatest(datediff(least({until}, DATE '{year + 1}-01-01'), greatest({since}, DATE '{year}-01-01')), 0)"


def compute_stock_exposure(spans: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Compute ``days_in`` and ``days_out`` of stock, ``demand`` and in-stock demand (``served_in``) per item and year.

    Days are classified by their opening balance. Using the closing balance would count the days with the
    highest demand as stockouts.
    """
    agg_exprs = {}
    for year in cfg.years:
        days = days_in_year_expr("since + 1", "until + 1", year)
        demand = f"IF(year(until) = {year}, demand, 0)"
        agg_exprs |= {
            f"days_in_{year}": f"sum(IF(level > 0, {days}, 0))",
            f"days_out_{year}": f"sum(IF(level > 0, 0, {days}))",
            f"served_in_{year}": f"sum(IF(level > 0, {demand}, 0))",
            f"demand_{year}": f"sum({demand})",
        }
    return spans.groupBy("item_id").agg(*to_aliased_columns(**agg_exprs))


def lost_demand(exposure: DataFrame, cfg: ForecastConfig, prior_days: int) -> DataFrame:
    """Add ``lost_<year>``: expected demand on stockout days minus the demand served on them, in whole units.

    Each year's daily rate is estimated from its in-stock days and shrunk towards the item's long-run rate with a
    weight of ``prior_days``. The long-run rate is in turn shrunk towards the average over all days, so that an
    item that was rarely in stock is not adjusted based on too little data.
    """
    measures = ("days_in", "days_out", "served_in", "demand")
    days_in, days_out, served, demand = (
        total(cfg.columns(measure)) for measure in measures
    )

    def smoothed_rate_expr(units: str, days: str, prior_rate: str) -> str:
        return f"greatest(({units} + {prior_days} * {prior_rate}) / ({days} + {prior_days}), 0)"

    def lost_qty_expr(year: int) -> str:
        expected = f"{smoothed_rate_expr(f'served_in_{year}', f'days_in_{year}', 'long_run_rate')} * days_out_{year}"
        return f"bigint(rint(greatest({expected} - greatest(demand_{year} - served_in_{year}, 0), 0)))"

    with_rate = with_columns(
        exposure,
        long_run_rate=smoothed_rate_expr(
            served, days_in, f"{demand} / ({days_in} + {days_out})"
        ),
    )
    return with_columns(
        with_rate, **{f"lost_{year}": lost_qty_expr(year) for year in cfg.years}
    )
