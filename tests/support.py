"""Test helpers for building small warehouses and exports and comparing result sets."""

import contextlib
import csv
import io
import itertools
import math
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockcast.schemas import (
    LEDGERS,
    PACKED_EXPORTS_SCHEMA,
    POSTING_SCHEMA,
    STOCK_SCHEMA,
    TABLE_SCHEMAS,
)
from stockcast.sources.paths import StorePath

SCHEMAS = {
    **TABLE_SCHEMAS,
    "ledger_exports": PACKED_EXPORTS_SCHEMA,
    "stock_exports": PACKED_EXPORTS_SCHEMA,
}


def make_posting(item_id="A", day="2021-06-01", qty=1, comment="", **overrides) -> dict:
    defaults = dict(txn_type=2, status=1, closes=0, remaining_qty=0)
    defaults |= dict(
        actual_cost=1.0, inventory_cost=1.0, unit_price=2.0, cumulative_cost=1.0
    )
    txn_date = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        **defaults,
        "item_id": item_id,
        "txn_date": txn_date,
        "qty": qty,
        "txn_comment": comment,
        **overrides,
    }


def make_yearly_postings(item_id, totals, first_year=2017) -> list[dict]:
    """Build one posting for each non-zero yearly total."""
    return [
        make_posting(item_id, f"{year}-06-01", qty)
        for year, qty in enumerate(totals, first_year)
        if qty
    ]


def item(item_id, vendor_id="V1", description="part") -> dict:
    return {
        "item_id": item_id,
        "description": description,
        "vendor_id": vendor_id,
        "vendor_name": "vendor",
    }


def make_stock_row(item_id, on_hand=0, **overrides) -> dict:
    return {
        **dict.fromkeys(STOCK_SCHEMA.names, 0),
        "item_id": item_id,
        "on_hand": on_hand,
        **overrides,
    }


def make_invoice(invoice_no, customer_id) -> dict:
    return {
        "invoice_no": invoice_no,
        "customer_id": customer_id,
        "customer_name": customer_id,
    }


def csv_record(row: dict | str) -> str:
    """Serialize a posting or stock row in the accounting system's CSV format. Strings are returned unchanged."""
    if isinstance(row, str):
        return row
    values = [
        row[name]
        for name in (POSTING_SCHEMA if "txn_date" in row else STOCK_SCHEMA).names
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        [f"{v.month}/{v.day}/{v.year}" if isinstance(v, date) else v for v in values]
    )
    return buffer.getvalue().removesuffix("\r\n")


def packed(files: dict[str, list]) -> list[dict]:
    """Build packed table rows from a mapping of export file names to their records in file order."""
    return [
        {"file_name": name, "line_pos": 10 * i, "csv_line": csv_record(record)}
        for name, records in files.items()
        for i, record in enumerate(["header", *records])
    ]


def write_export(
    export_dir: Path, name: str, records: list, line_end="\n", encoding="utf-8"
) -> None:
    (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
    text = "".join(csv_record(record) + line_end for record in ["header", *records])
    (export_dir / name).write_bytes(text.encode(encoding))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file. Ledger rows without a ``seq`` are assigned one in input order."""
    if table in LEDGERS:
        rows = [{"seq": 10 * i, **row} for i, row in enumerate(rows, start=1)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_warehouse(data_dir: Path, **tables: list[dict]) -> str:
    """Write a warehouse and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def fail_after_file_moves(max_moves: int):
    """Return a patch that raises ``Stopped`` on any file move after the first ``max_moves``.

    Commits, log entries, archiving and publishing each count as one move.
    """
    move_counter = itertools.count()
    original_move = StorePath.move_to

    def move_or_fail(path, target):
        if next(move_counter) >= max_moves:
            raise Stopped
        original_move(path, target)

    return mock.patch.object(StorePath, "move_to", move_or_fail)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run DuckDB SQL with a warehouse's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def index_by_key(df, *keys) -> dict:
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows.

    Row order is ignored, and floats are compared with a tolerance.
    """
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
