"""Valuation of stock and issues from receipt costs.

These costing methods depend on the order of an item's postings, but none processes them all in a single task.
Where only the order of days matters, postings are first aggregated per day. Where individual postings matter, as in
FIFO and aging, the logic is expressed as running totals, which :mod:`stockcast.operators.running` distributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, last, lit, product

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.operators.joins import skew_join
from stockcast.operators.running import add_running_totals
from stockcast.sources.paths import materialize

_RECEIPT, _ISSUE = 0, 1


def filter_goods_movements(ledger: DataFrame) -> DataFrame:
    """Keep postings with an item, a date and a positive quantity, which excludes returns."""
    return ledger.filter("item_id IS NOT NULL AND txn_date IS NOT NULL AND qty > 0")


def filter_priced_lots(receipts: DataFrame) -> DataFrame:
    """Keep goods receipts that have a known cost."""
    return filter_goods_movements(receipts).filter("actual_cost IS NOT NULL")


def get_latest_costs(receipts: DataFrame) -> DataFrame:
    """Return each item's ``last_cost`` from its latest lot, ordered by date and then ``seq``."""
    return (
        filter_priced_lots(receipts)
        .groupBy("item_id")
        .agg(
            *to_aliased_columns(last_cost="max_by(actual_cost, struct(txn_date, seq))")
        )
    )


def attach_cost_as_of(daily: DataFrame, receipts: DataFrame) -> DataFrame:
    """As-of join each item-day row to the ``unit_cost`` of the latest lot dated on or before that day.

    Both sides have at most one row per item and day, which bounds the size of the forward-fill window.
    """
    costs = (
        filter_priced_lots(receipts)
        .groupBy("item_id", "txn_date")
        .agg(*to_aliased_columns(unit_cost="max_by(actual_cost, seq)"))
    )
    timeline = with_columns(daily, side=f"{_ISSUE}").unionByName(
        with_columns(costs, side=f"{_RECEIPT}"), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy("item_id")
        .orderBy("txn_date", "side")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = with_columns(
        timeline, unit_cost=last("unit_cost", ignorenulls=True).over(fill_window)
    )
    return filled.filter(f"side = {_ISSUE}").drop("side")


def _compute_unit_offsets(issues: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each posting's cumulative ``start`` offset in units, separately for an item's lots and its issues."""
    common_cols = ["item_id", "txn_date", "seq", "qty"]
    lots = filter_priced_lots(receipts).selectExpr(
        *common_cols, f"{_RECEIPT} AS side", "actual_cost AS cost"
    )
    goods_issues = filter_goods_movements(issues).selectExpr(
        *common_cols, f"{_ISSUE} AS side", "double(NULL) AS cost"
    )
    cumulative = add_running_totals(
        lots.union(goods_issues),
        ["item_id", "side"],
        ["txn_date", "seq"],
        sums={"stop": "qty"},
    )
    return cumulative.selectExpr(
        "item_id", "side", "seq", "qty", "cost", "stop - qty AS start"
    )


def compute_fifo_costs(issues: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the FIFO cost of each issue by matching an item's k-th unit issued to its k-th unit received.

    The units between two consecutive start offsets belong to one issue and one lot. Summing these segments
    takes linear work, whereas a range join would compare every issue with every lot.
    """
    offsets = materialize(_compute_unit_offsets(issues, receipts), "fifo")
    running_max_exprs = {
        "lot": f"IF(side = {_RECEIPT}, struct(start + qty AS stop, cost), NULL)",
        "issue": f"IF(side = {_ISSUE}, struct(start + qty AS stop, seq, qty), NULL)",
    }
    segments = add_running_totals(
        offsets, ["item_id"], ["start", "side"], maxima=running_max_exprs
    ).filter("issue IS NOT NULL")
    allocations = with_columns(
        segments, units="greatest(least(issue.stop, coalesce(lot.stop, 0)) - start, 0)"
    )
    agg_exprs = to_aliased_columns(
        covered_qty="sum(units)",
        lot_count="count_if(units > 0)",
        fifo_cost="sum(IF(units > 0, units * lot.cost, 0))",
    )
    return allocations.groupBy("issue.seq", "item_id", "issue.qty").agg(*agg_exprs)


def _aggregate_daily_flows(issues: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate units ``received``, the amount ``paid``, the unit cost range and the ``net`` flow per item and day."""
    lots = filter_priced_lots(receipts).selectExpr(
        "item_id", "txn_date", "qty", "actual_cost AS cost"
    )
    goods_issues = filter_goods_movements(issues).selectExpr(
        "item_id", "txn_date", "-qty", "double(NULL)"
    )
    agg_exprs = to_aliased_columns(
        received="sum(greatest(qty, 0))",
        paid="sum(qty * cost)",
        least_cost="min(cost)",
        greatest_cost="max(cost)",
        net="sum(qty)",
    )
    return lots.union(goods_issues).groupBy("item_id", "txn_date").agg(*agg_exprs)


def compute_moving_average_costs(issues: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each item's ``final_units`` and ``avg_cost`` after all receipts and issues, with units floored at 0.

    Receipts are applied before issues within a day, so each day acts as one lot and one issue. The floored balance
    is the cumulative net flow minus its running minimum. The final cost is a weighted average of lot costs: each
    lot's weight starts as its share of the units then on hand and is diluted by every later lot.
    """
    asc_window = Window.partitionBy("item_id").orderBy("txn_date")
    later_days_window = (
        Window.partitionBy("item_id")
        .orderBy(desc("txn_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = with_columns(
        _aggregate_daily_flows(issues, receipts),
        net_before=F.sum("net").over(asc_window) - col("net"),
    )
    balances = with_columns(
        daily, opening=col("net_before") - F.min("net_before").over(asc_window)
    )
    dilution_factor = expr("IF(received > 0, opening / (opening + received), 1)")
    weighted = with_columns(
        balances,
        remaining=coalesce(product(dilution_factor).over(later_days_window), lit(1.0)),
    )
    weighted_avg_expr = "sum(try_divide(paid, opening + received) * remaining)"
    agg_exprs = to_aliased_columns(
        final_units="max_by(greatest(opening + net, 0), txn_date)",
        # A weighted average always lies within the cost range; the clamp only removes floating-point error.
        avg_cost=f"least(greatest({weighted_avg_expr}, min(least_cost)), max(greatest_cost))",
    )
    return weighted.groupBy("item_id").agg(*agg_exprs).filter("avg_cost IS NOT NULL")


def allocate_stock_to_lots(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocate each item's on-hand stock to its lots, newest first, and return the lots with their ``units``."""
    lots = filter_priced_lots(receipts).selectExpr(
        "item_id",
        "txn_date",
        "qty",
        "actual_cost",
        "-unix_date(txn_date) AS days_back",
        "~seq AS seq_back",
    )
    cumulative = add_running_totals(
        lots, ["item_id"], ["days_back", "seq_back"], sums={"depth": "qty"}
    )
    in_stock = stock.filter("on_hand > 0").select("item_id", "on_hand")
    lots_with_stock = skew_join(
        cumulative.drop("days_back", "seq_back"),
        in_stock,
        ["item_id"],
        left_profile=lots,
    )
    return with_columns(
        lots_with_stock, units="least(qty, on_hand - (depth - qty))"
    ).filter("units > 0")
