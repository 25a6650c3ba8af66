"""Upsert receipts to refresh their status and remaining quantity, which an append-only load leaves stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from stockcast.functions.formulas import with_columns
from stockcast.ingest.results import REFUSED, LoadResult, log_load_results
from stockcast.operators.joins import skew_join
from stockcast.operators.parsing import LEDGER_LAYOUT, ExportLayout
from stockcast.operators.series import filter_by_years
from stockcast.schemas import (
    INTEGER,
    POSTING_SCHEMA,
    POSTING_DEDUP_KEYS,
    TEXT,
    build_schema,
)
from stockcast.sources.exports import FILE_NAME_KEYWORDS, ExportSource
from stockcast.sources.paths import materialize
from stockcast.sources.tables import KeyedTable, YearPartitionedTable
from stockcast.sources.warehouse import Warehouse

_UPDATE_COLUMNS = ["status", "remaining_qty"]


def get_receipt_quarantine(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table of malformed receipt records, including any fields that could be parsed."""
    schema = build_schema(
        file_name=TEXT,
        record_no=INTEGER,
        fault=TEXT,
        **{f.name: f.dataType for f in POSTING_SCHEMA},
    )
    return KeyedTable(
        warehouse.changes / "receipts.quarantine", schema, ["file_name", "record_no"]
    )


def merge_receipts(
    warehouse: Warehouse, source: ExportSource, layout: ExportLayout = LEDGER_LAYOUT
) -> None:
    """Upsert the latest receipts export in a single commit, keyed by item, date, quantity and comment.

    The export is deduplicated by keeping the first record per key. Matching rows get that record's status and
    remaining quantity; unmatched records are inserted after the existing rows. The merge is idempotent.
    The date is part of the key, so only the year partitions present in the export are read and rewritten.
    """
    receipts_table = warehouse.table("receipts")
    file_name = source.newest(FILE_NAME_KEYWORDS["receipts"])
    if not isinstance(receipts_table, YearPartitionedTable):
        raise ValueError(
            "receipts can be merged only where the warehouse stores them itself"
        )
    if file_name is None:
        return
    export = source.read([file_name], layout)
    if file_name in export.unreadable:
        log_load_results(
            warehouse,
            [LoadResult("receipts", file_name, REFUSED, export.unreadable[file_name])],
        )
        return
    quarantine = get_receipt_quarantine(warehouse)
    quarantine.merge(
        export.records.filter("fault IS NOT NULL").select(*quarantine.schema.names)
    )

    deduped_df = materialize(
        _deduplicate_receipts(export.records.filter("fault IS NULL")), "receipt-updates"
    )
    years = sorted(deduped_df.selectExpr("collect_set(year(txn_date))").first()[0])
    if not years:
        return
    existing_df = (
        filter_by_years(receipts_table.read(), years)
        .filter(col("txn_year").isin(years))
        .drop("txn_year")
    )
    unmatched_df = deduped_df.join(
        existing_df.select(*POSTING_DEDUP_KEYS).distinct(),
        POSTING_DEDUP_KEYS,
        "left_anti",
    )
    next_seq = coalesce(receipts_table.read().agg(F.max("seq")).scalar(), lit(0)) + 1
    inserts_df = unmatched_df.withColumn(
        "seq", next_seq + export.sizes[file_name] - col("record_no")
    )
    receipts_table.replace_years(
        _update_matched_rows(existing_df, deduped_df).unionByName(
            inserts_df.select(*existing_df.columns)
        ),
        years,
    )


def _deduplicate_receipts(df: DataFrame) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in POSTING_DEDUP_KEYS]
    first_record = min_by(struct(*non_key_columns), "record_no").alias("top")
    return (
        df.groupBy(*POSTING_DEDUP_KEYS)
        .agg(first_record)
        .select(*POSTING_DEDUP_KEYS, "top.*")
    )


def _update_matched_rows(existing_df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    updates_df = deduped_df.select(
        *POSTING_DEDUP_KEYS, struct(*_UPDATE_COLUMNS).alias("fresh")
    )
    joined_df = skew_join(existing_df, updates_df, POSTING_DEDUP_KEYS, "left")
    return with_columns(
        joined_df,
        **{name: f"coalesce(fresh.{name}, {name})" for name in _UPDATE_COLUMNS},
    ).select(*existing_df.columns)
