"""Join issues to invoices on the invoice number parsed from their comment.

Invoice numbers are not unique and can map to several customers, so there are three joins with different fan-out:
one row per listing, one row per distinct customer, and one row with a single billed customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.config import ForecastConfig
from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.functions.text import parse_leading_int
from stockcast.operators.joins import skew_join, sparse_left_join


def extract_invoice_no(issues: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Add ``invoice_no``: 0 if the comment has no number at the expected position, null if the comment is null."""
    return with_columns(
        issues,
        invoice_no=parse_leading_int(
            "txn_comment", cfg.invoice_start, cfg.invoice_length
        ),
    )


def select_invoiced_issues(
    issues: DataFrame, cfg: ForecastConfig, *columns: str
) -> DataFrame:
    """Select ``invoice_no`` and the given columns from issues with a positive invoice number."""
    return (
        extract_invoice_no(issues, cfg)
        .filter("invoice_no > 0")
        .selectExpr("invoice_no", *columns)
    )


def attach_customer(issues: DataFrame, invoices: DataFrame) -> DataFrame:
    """Left join issues to invoices on ``invoice_no``: one row per matching listing, or one with a null customer."""
    return skew_join(issues, invoices, ["invoice_no"], "left", right_repeats=True)


def count_invoice_listings(invoices: DataFrame) -> DataFrame:
    """Count the rows for each non-null invoice number, as ``listings``."""
    return (
        invoices.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(*to_aliased_columns(listings="count(*)"))
    )


def weight_by_listings(
    issues: DataFrame, invoices: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add ``weight``, the number of rows that ``attach_customer`` would produce for each issue.

    The weights allow statistics over that join without computing it. Only duplicate invoice numbers affect a weight,
    so only those are looked up. If ``issues`` is a stream, ``profile`` is a representative batch for detecting hot keys.
    """
    duplicate_invoices = count_invoice_listings(invoices).filter("listings > 1")
    return with_columns(
        sparse_left_join(issues, duplicate_invoices, "invoice_no", profile),
        weight="coalesce(listings, 1)",
    )


def filter_customer_listings(invoices: DataFrame) -> DataFrame:
    """Return the listings with a positive invoice number and a non-null customer, including duplicates."""
    return invoices.filter("invoice_no > 0 AND customer_id IS NOT NULL").select(
        "invoice_no", "customer_id"
    )


def attach_billed_customer(issues: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join each issue to the minimum ``customer_id`` listed for its invoice, dropping unmatched issues."""
    billed_customers = (
        filter_customer_listings(invoices)
        .groupBy("invoice_no")
        .agg(*to_aliased_columns(customer_id="min(customer_id)"))
    )
    return skew_join(issues, billed_customers, ["invoice_no"])
