"""End-to-end CLI tests, from ingesting exports to publishing a report."""

import csv
from pathlib import Path

import pytest

from stockcast.cli import main
from tests.support import item, make_posting, make_stock_row, write_export


def test_list_describes_each_job(capsys):
    assert main(["list"]) == 0
    assert "Fit a trend to each item's yearly demand" in capsys.readouterr().out


def test_error_message_names_unknown_argument():
    with pytest.raises(SystemExit, match="doesn't take .'vender'."):
        main(["run", "vendor_report", "--warehouse", "books", "--arg", "vender=RFD"])


def test_refresh_watch_and_query(spark, make_books, tmp_path, capsys):
    export_dir = tmp_path / "exports"
    report_dir = tmp_path / "reports"
    warehouse_args = ["--warehouse", make_books(item_master=[item("A", "RFD1")])]
    ingest_args = [
        *warehouse_args,
        "--ledger-exports",
        str(export_dir),
        "--stock-exports",
        str(export_dir),
    ]
    refresh_args = [
        "refresh",
        *ingest_args,
        "--out",
        str(report_dir),
        "--run-date",
        "2022-03-31",
        "--format",
        "csv",
    ]
    for ledger in ("issues", "receipts", "adjustments"):
        write_export(export_dir, f"{ledger}_1.csv", [make_posting(qty=5)])
    assert main(refresh_args) == 1

    write_export(export_dir, "on_hand_1.csv", [make_stock_row("A", 9)])
    assert main(refresh_args) == 0
    [part_file] = Path(capsys.readouterr().out.split()[-1]).glob(
        "section=Inv_RFD/*.csv"
    )
    assert [
        (row["quantity"], row["demand_2021"])
        for row in csv.DictReader(part_file.open())
    ] == [("9", "5")]

    write_export(
        export_dir,
        "issues_2.csv",
        [make_posting("A", "2022-04-01", 4321, "geprüft"), make_posting(qty=5)],
        "\n",
        "cp1252",
    )
    assert main(["watch", *ingest_args, "--encoding", "windows-1252"]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT qty FROM issues WHERE txn_date > :day",
                "--arg",
                "day=2022-01-01",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "4321" in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    options = [
        "--arg",
        "vendor=rfd",
        "--config",
        "first_year=2018",
        "--out",
        output_path,
    ]
    assert main(["run", "vendor_report", *options, *warehouse_args]) == 0
    assert spark.read.parquet(output_path).first().demand_2022 == 4321
