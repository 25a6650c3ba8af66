"""Item demand by customer, joined on the invoice number extracted from each issue's comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import (
    count_nonzero,
    with_columns,
    to_aliased_columns,
    round_even,
)
from stockcast.functions.text import equals_ignoring_case
from stockcast.operators.forecast import fit_trend_forecast
from stockcast.operators.invoices import (
    attach_billed_customer,
    attach_customer,
    extract_invoice_no,
    select_invoiced_issues,
    count_invoice_listings,
)
from stockcast.operators.joins import skew_join
from stockcast.operators.profiles import (
    compute_issue_size_stats,
    select_issue_size_inputs,
)
from stockcast.operators.series import (
    filter_active_items,
    filter_item_movements,
    filter_by_years,
    pivot_by_year,
)
from stockcast.sources.warehouse import WarehouseLike, Warehouse, open_warehouse


def _get_billed_issues(warehouse: Warehouse, cfg: ForecastConfig) -> DataFrame:
    issues = filter_by_years(
        filter_item_movements(warehouse.scan("issues", years=cfg.years)), cfg.years
    )
    return attach_billed_customer(
        select_invoiced_issues(issues, cfg, "item_id", "txn_year", "qty"),
        warehouse.invoices,
    )


def issue_customers(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left join issues to invoices: one row per matching invoice row, or one with a null customer if unmatched."""
    warehouse = open_warehouse(spark, data_dir)
    issues = extract_invoice_no(warehouse.issues, cfg).select(
        "seq", "item_id", "txn_date", "qty", "invoice_no"
    )
    return attach_customer(issues, warehouse.invoices).select(
        *issues.columns, "customer_id", "customer_name"
    )


def external_issue_sizes(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    internal_account: str = "HOUSE",
) -> DataFrame:
    """Compute unrounded issue-size statistics, weighting each issue by its invoice's external-customer row count."""
    warehouse = open_warehouse(spark, data_dir)
    external_invoice_counts = count_invoice_listings(
        warehouse.invoices.filter(
            ~equals_ignoring_case("customer_id", internal_account)
        )
    )
    weighted_issues = skew_join(
        select_issue_size_inputs(warehouse.issues, cfg),
        external_invoice_counts,
        ["invoice_no"],
    )
    return compute_issue_size_stats(
        weighted_issues.withColumnRenamed("listings", "weight"), rounded=False
    )


def customer_demand_trend(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a yearly demand trend per customer and item to show which customers drive an item's forecast."""
    demand_cols = cfg.columns("demand")
    billed_issues = _get_billed_issues(open_warehouse(spark, data_dir), cfg)
    series = filter_active_items(
        pivot_by_year(
            billed_issues, cfg.years, {"demand": "qty"}, ["customer_id", "item_id"]
        ),
        demand_cols,
    )
    return fit_trend_forecast(series, cfg).selectExpr(
        "customer_id",
        "item_id",
        f"{count_nonzero(demand_cols)} AS active_years",
        "sum_y AS total_demand",
        f"{round_even('slope', 2)} AS slope",
        "predicted",
    )


def top_customers_per_item(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    top_n: int = 3,
) -> DataFrame:
    """Return each item's ``top_n`` customers by issued quantity, with their share of its billed demand.

    Ranks and totals are computed separately: Spark pushes the rank limit below the shuffle, and a sum
    over the same window would prevent that optimization.
    """
    billed_issues = _get_billed_issues(open_warehouse(spark, data_dir), cfg)
    usage = (
        billed_issues.groupBy("item_id", "customer_id")
        .agg(*to_aliased_columns(issued_qty="sum(qty)"))
        .filter("issued_qty > 0")
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("issued_qty"), "customer_id"
    )
    top_customers = with_columns(
        usage, customer_rank=row_number().over(rank_window)
    ).filter(f"customer_rank <= {top_n}")
    totals = usage.groupBy("item_id").agg(
        *to_aliased_columns(billed_qty="sum(issued_qty)", customer_count="count(*)")
    )
    return top_customers.join(totals, "item_id").selectExpr(
        "item_id",
        "customer_rank",
        "customer_id",
        "issued_qty",
        "issued_qty / billed_qty AS demand_share",
        "customer_count",
    )


def invoice_match_audit(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report missing, unused and duplicate invoice numbers. Duplicates add weight in the issue-size statistics."""
    warehouse = open_warehouse(spark, data_dir)
    issue_counts = (
        extract_invoice_no(warehouse.issues, cfg)
        .groupBy("invoice_no")
        .agg(*to_aliased_columns(issue_rows="count(*)"))
    )
    invoice_counts = warehouse.invoices.groupBy("invoice_no").agg(
        *to_aliased_columns(
            invoice_rows="count(*)", customer_count="count(DISTINCT customer_id)"
        )
    )
    joined_counts = (
        issue_counts.join(invoice_counts, "invoice_no", "full")
        .filter("invoice_no IS NOT NULL")
        .fillna(0)
    )
    finding_expr = """CASE WHEN invoice_rows = 0 THEN 'no_invoice' WHEN issue_rows = 0 THEN 'no_issues'
                      WHEN invoice_rows > 1 THEN 'repeated' END"""
    return with_columns(joined_counts, finding=finding_expr).filter(
        "finding IS NOT NULL"
    )
