"""Validate postings, flag duplicates and correct item IDs before forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.functions.text import normalize_id
from stockcast.operators.joins import sparse_left_join
from stockcast.operators.series import posting_digest
from stockcast.sources.paths import materialize


def find_unambiguous_ids(item_master: DataFrame) -> DataFrame:
    """Return each normalized ID (``folded``) that matches exactly one item, with that item as ``suggested_id``."""
    by_normalized_id = item_master.groupBy(normalize_id("item_id").alias("folded"))
    return (
        by_normalized_id.agg(
            *to_aliased_columns(suggested_id="min(item_id)", items="count(*)")
        )
        .filter("items = 1")
        .drop("items")
    )


def classify_postings(postings: DataFrame, item_master: DataFrame) -> DataFrame:
    """Add ``clean_item_id`` and ``outcome`` to each posting in the union of the ledgers.

    The outcome is the first match among ``incomplete``, ``unknown_item``, ``repeated``, ``corrected`` and ``kept``.
    A posting is ``repeated`` if it duplicates an earlier one in its ledger after ID correction; for an adjustment,
    every issue also counts as earlier. Unknown IDs and duplicates are rare, so only those are looked up.
    """
    unknown_ids = (
        postings.select("item_id").distinct().join(item_master, "item_id", "left_anti")
    )
    corrections = with_columns(unknown_ids, folded=normalize_id("item_id")).join(
        find_unambiguous_ids(item_master), "folded", "left"
    )
    joined = sparse_left_join(
        postings,
        corrections.selectExpr("item_id", "suggested_id", "true AS is_unknown"),
        "item_id",
    )
    cleaned = with_columns(
        joined, written_id="item_id", item_id="IF(is_unknown, suggested_id, item_id)"
    )
    keyed = with_columns(
        with_columns(cleaned, digest=posting_digest()),
        copy_key="struct(ledger = 'receipts' AS inflow, digest)",
    )
    keyed = materialize(
        keyed.select(*postings.columns, "written_id", "copy_key"), "postings"
    )

    sort_key = "struct(ledger = 'adjustments' AS later, seq)"
    duplicates = (
        keyed.groupBy("copy_key")
        .agg(*to_aliased_columns(copies="count(*)", original=f"min({sort_key})"))
        .filter("copies > 1")
    )
    outcome = f"""CASE WHEN written_id IS NULL OR txn_date IS NULL OR qty IS NULL THEN 'incomplete'
                       WHEN item_id IS NULL THEN 'unknown_item'
                       WHEN original < {sort_key} THEN 'repeated'
                       WHEN item_id != written_id THEN 'corrected' ELSE 'kept' END"""
    classified = sparse_left_join(keyed, duplicates, "copy_key")
    classified = with_columns(
        classified, outcome=outcome, clean_item_id="item_id", item_id="written_id"
    )
    return classified.select(*postings.columns, "clean_item_id", "outcome")
