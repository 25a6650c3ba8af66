"""Per-item profiles: receipt quantity and frequency, and issue size statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.config import ForecastConfig
from stockcast.functions.formulas import (
    with_columns,
    to_aliased_columns,
    round_even,
    rounded_ratio,
    to_wide_decimal,
)
from stockcast.operators.invoices import extract_invoice_no, weight_by_listings
from stockcast.operators.series import (
    filter_active_items,
    add_period_average,
    filter_by_years,
    pivot_by_year,
    yearly_sum_exprs,
)

ISSUE_SIZE_COLUMNS = ["issue_avg", "issue_var", "issue_max", "issue_min"]


def aggregate_yearly_receipts(receipts: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Compute each item's quantity ``received_<year>``, count ``receipts_<year>`` and the yearly mean of both.

    Items whose receipts net to zero in every year are dropped.
    """
    totals = pivot_by_year(
        filter_by_years(receipts, cfg.years),
        cfg.years,
        {"received": "qty", "receipts": "1"},
    )
    active_items = filter_active_items(totals, cfg.columns("received"))
    return add_period_average(
        add_period_average(active_items, "received", cfg), "receipts", cfg
    )


def receipt_columns(cfg: ForecastConfig) -> list[str]:
    """Return the receipt profile columns in report order."""
    return [
        "avg_received",
        *cfg.columns("received"),
        "avg_receipts",
        *cfg.columns("receipts"),
    ]


def compute_issue_size_stats(
    weighted_issues: DataFrame, rounded: bool = True, **extra_aggs: str
) -> DataFrame:
    """Compute the count, mean, population variance, max and min of ``qty`` per item, weighted by ``weight``.

    Null quantities are included in the count only. The moments are exact integers, so the result is independent
    of partitioning and batching. If ``rounded``, the mean is rounded to 4 decimal places and the variance to 2,
    as in the reports. Any ``extra_aggs`` are computed in the same pass.
    """
    aggregates = to_aliased_columns(
        issue_count="sum(weight)",
        sized="sum(IF(qty IS NULL, 0, weight))",
        sum_q="sum(weight * qty)",
        sum_qq=f"sum({to_wide_decimal('weight * qty')} * qty)",
        issue_max="max(qty)",
        issue_min="min(qty)",
        **extra_aggs,
    )
    variance = f"try_divide(double(sized * sum_qq - {to_wide_decimal('sum_q')} * sum_q), double(sized) * sized)"
    return with_columns(
        weighted_issues.groupBy("item_id").agg(*aggregates),
        issue_avg=(
            rounded_ratio("sum_q", "sized", 4)
            if rounded
            else "try_divide(sum_q, sized)"
        ),
        issue_var=round_even(variance, 2) if rounded else variance,
    ).select("item_id", "issue_count", *ISSUE_SIZE_COLUMNS, *extra_aggs)


def select_issue_size_inputs(
    issues: DataFrame, cfg: ForecastConfig, *extra_cols: str
) -> DataFrame:
    """Select the inputs to the size statistics, plus ``extra_cols``, from issues with a non-null ``item_id``."""
    with_invoice_no = extract_invoice_no(issues.filter("item_id IS NOT NULL"), cfg)
    return with_invoice_no.selectExpr("item_id", "qty", "invoice_no", *extra_cols)


def issue_sizes(
    issues: DataFrame, invoices: DataFrame, cfg: ForecastConfig
) -> DataFrame:
    """Compute size statistics over all dates, counting each issue once per invoice listing and at least once."""
    return compute_issue_size_stats(
        weight_by_listings(select_issue_size_inputs(issues, cfg), invoices)
    )


def aggregate_issue_sizes_and_demand(
    issues: DataFrame, invoices: DataFrame, cfg: ForecastConfig
) -> DataFrame:
    """Compute ``issue_sizes`` and the unweighted ``demand_<year>`` in a single scan and shuffle."""
    weighted_issues = weight_by_listings(
        select_issue_size_inputs(issues, cfg, "year(txn_date) AS txn_year"), invoices
    )
    return compute_issue_size_stats(
        weighted_issues, **yearly_sum_exprs(cfg.years, {"demand": "qty"})
    )
