"""Schemas of the stored tables. Exports have the same columns in the same order."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
DAY = DateType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


POSTING_SCHEMA = build_schema(
    item_id=TEXT,
    txn_type=INTEGER,
    status=INTEGER,
    closes=INTEGER,
    txn_date=DAY,
    qty=INTEGER,
    remaining_qty=INTEGER,
    actual_cost=NUMBER,
    inventory_cost=NUMBER,
    unit_price=NUMBER,
    cumulative_cost=NUMBER,
    txn_comment=TEXT,
)

# Stored postings also have ``seq``, a unique sequence number in insertion order.
LEDGER_SCHEMA = StructType([*build_schema(seq=INTEGER), *POSTING_SCHEMA])

STOCK_SCHEMA = build_schema(
    item_id=TEXT,
    on_hand=INTEGER,
    on_order=INTEGER,
    committed_qty=INTEGER,
    mtd_receipts=INTEGER,
    mtd_issues=INTEGER,
    mtd_adjust=INTEGER,
    mtd_sales=NUMBER,
    mtd_cogs=NUMBER,
    ytd_receipts=INTEGER,
    ytd_issues=INTEGER,
    ytd_adjust=INTEGER,
    ytd_sales=NUMBER,
    ytd_cogs=NUMBER,
    prior_receipts=INTEGER,
    prior_issues=INTEGER,
    prior_adjust=INTEGER,
    prior_sales=NUMBER,
    prior_cogs=NUMBER,
)

ITEM_MASTER_SCHEMA = build_schema(
    item_id=TEXT, description=TEXT, vendor_id=TEXT, vendor_name=TEXT
)

INVOICES_SCHEMA = build_schema(invoice_no=INTEGER, customer_id=TEXT, customer_name=TEXT)

# A folder of CSV files packed into a table, one row per record; ``line_pos`` 0 is a file's header.
PACKED_EXPORTS_SCHEMA = build_schema(file_name=TEXT, line_pos=INTEGER, csv_line=TEXT)

LEDGERS = ("issues", "receipts", "adjustments")

TABLE_SCHEMAS = {
    **dict.fromkeys(LEDGERS, LEDGER_SCHEMA),
    "stock": STOCK_SCHEMA,
    "item_master": ITEM_MASTER_SCHEMA,
    "invoices": INVOICES_SCHEMA,
}

# Key columns used to match a posting in a later export; the other columns can change between exports.
POSTING_DEDUP_KEYS = ["item_id", "txn_date", "qty", "txn_comment"]
