"""Tests for in-place ingestion of plain CSV files into a warehouse. All corrupt records are synthetic."""

import re
from datetime import date

import pytest

from stockcast import Warehouse
from stockcast.ingest.receipts import merge_receipts, get_receipt_quarantine
from stockcast.plans.forecasts import stock_forecast
from stockcast.refresh import refresh
from stockcast.sources.exports import ExportFolder
from tests.support import (
    Stopped,
    assert_same_rows,
    item,
    make_posting,
    make_stock_row,
    fail_after_file_moves,
    write_export,
)

A, B, C, D = (make_posting(name) for name in "ABCD")


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "exports"


def read_ledger_item_ids(warehouse: Warehouse, ledger: str = "issues") -> str:
    return "".join(
        row.item_id for row in warehouse.scan(ledger).orderBy("seq").collect()
    )


def test_merge_receipts_is_idempotent(spark, make_books, inbox):
    warehouse = Warehouse(spark, make_books(receipts=[A, A, B]))
    newer = {**A, "status": 7, "actual_cost": 9.0}
    older = {**A, "status": 8}
    write_export(inbox, "receipts.csv", [D, C, "cut,short", newer, older, C])
    merge_receipts(warehouse, ExportFolder(spark, inbox))
    merged_df = warehouse.receipts
    merge_receipts(warehouse, ExportFolder(spark, inbox))
    assert_same_rows(warehouse.receipts, merged_df)
    rows = merged_df.orderBy("seq").select("item_id", "status", "actual_cost").collect()
    assert list(map(tuple, rows)) == [
        ("A", 7, 1),
        ("A", 7, 1),
        ("B", 1, 1),
        ("C", 1, 1),
        ("D", 1, 1),
    ]
    assert [row[:3] for row in get_receipt_quarantine(warehouse).read().collect()] == [
        ("receipts.csv", 3, "too_few_fields")
    ]


def test_merge_rewrites_only_affected_year_partitions(spark, make_books, inbox):
    old_posting = make_posting("C", "2019-01-01")
    undated_posting = make_posting("D", None)
    warehouse = Warehouse(spark, make_books(receipts=[A, old_posting, undated_posting]))
    partitions_per_merge = []
    for i, record in enumerate(
        [{**old_posting, "status": 7}, {**A, "status": 8}, {**A, "status": 9}]
    ):
        write_export(inbox, f"receipts_{i}.csv", [record])
        merge_receipts(warehouse, ExportFolder(spark, inbox))
        partitions_per_merge.append(
            {
                partition_dir.name: str(partition_dir)
                for partition_dir in warehouse.table("receipts").folders
            }
        )
    assert [sorted(partitions) for partitions in partitions_per_merge[:2]] == [
        ["txn_year=2019"],
        ["txn_year=2019", "txn_year=2021"],
    ]
    assert (
        len({partitions["txn_year=2019"] for partitions in partitions_per_merge}) == 1
    )
    assert sorted(
        map(tuple, warehouse.scan("receipts", ["item_id", "status"]).collect())
    ) == [("A", 9), ("C", 7), ("D", 1)]


@pytest.fixture
def run_refresh(spark, make_books, inbox, tmp_path):
    """Return a warehouse with pending exports for all four tables, and a function that refreshes it."""
    data_dir = make_books(
        issues=[A],
        receipts=[A],
        adjustments=[A],
        item_master=[item("A"), item("B", "RFD")],
    )
    for ledger in ("issues", "receipts", "adjustments"):
        write_export(inbox, f"{ledger}_1.csv", [D, B, A])
        write_export(inbox, f"{ledger}_2.csv", [B, A])
    write_export(inbox, "on_hand_1.csv", [make_stock_row("B", 1)])
    write_export(inbox, "on_hand_2.csv", [make_stock_row("B", 2)])
    refresh_args = (
        spark,
        str(inbox),
        str(inbox),
        data_dir,
        str(tmp_path / "reports"),
        date(2022, 3, 31),
    )
    return Warehouse(spark, data_dir), lambda: refresh(*refresh_args)


def test_rejected_export_blocks_report_until_corrected(run_refresh, inbox, tmp_path):
    warehouse, run = run_refresh
    write_export(inbox, "receipts_2.csv", [C])
    first_result = run()
    assert first_result.report is None and not (tmp_path / "reports").exists()
    assert [
        (load.table, load.reason[:9]) for load in first_result.loads if load.reason
    ] == [("receipts", "no anchor")]
    write_export(inbox, "receipts_2.csv", [C, A])
    assert run().report.count() == 3
    assert (
        read_ledger_item_ids(warehouse),
        read_ledger_item_ids(warehouse, "receipts"),
    ) == ("AB", "AC")


# A run makes 11 file moves: three ledger commits, their log entries and archiving, the same steps
# for stock, and publishing the report.
@pytest.mark.parametrize("moves_before_stop", [0, 1, 3, 5, 7, 8, 10])
def test_refresh_rerun_after_crash_matches_uninterrupted_run(
    run_refresh, inbox, moves_before_stop
):
    warehouse, run = run_refresh
    with fail_after_file_moves(moves_before_stop), pytest.raises(Stopped):
        run()
    report_rows = (
        run().report.select("section", "item_id", "quantity", "demand_2021").collect()
    )
    assert sorted(map(tuple, report_rows)) == [
        ("Inv_All", "A", None, 1),
        ("Inv_All", "B", 2, 1),
        ("Inv_RFD", "B", 2, 1),
    ]
    assert [
        read_ledger_item_ids(warehouse, ledger)
        for ledger in ("issues", "receipts", "adjustments")
    ] == ["AB"] * 3
    assert sorted(path.stem[-1] for path in inbox.glob("*.csv")) == ["1"] * 4
