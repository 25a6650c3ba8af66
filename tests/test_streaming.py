"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockcast import Warehouse
from stockcast.config import DEFAULT_CONFIG
from stockcast.ingest.results import load_log
from stockcast.operators import grouping
from stockcast.plans import streams, streams_sql
from stockcast.plans.forecasts import stock_forecast
from stockcast.schemas import LEDGER_SCHEMA
from stockcast.sources.exports import ExportFolder
from stockcast.sources.paths import StorePath
from stockcast.streaming.alerts import start_overrun_alerts_stream
from stockcast.streaming.exports import watch_ledger_exports, watch_stock_exports
from stockcast.streaming.runner import read_parquet_stream
from stockcast.streaming.views import start_stock_forecast_stream
from tests.awkward_books import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    make_invoice,
    item,
    make_posting,
    read_rows,
    run_sql,
    make_stock_row,
    fail_after_file_moves,
    write_warehouse,
    write_export,
    write_rows,
)

A, B, C, D = (make_posting(item_id) for item_id in "ABCD")


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("whole"), **make_edge_case_tables(seed=2)
    )


def delete_last_checkpoint_commit(root_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written to the sink but before its checkpoint commit."""
    last_commit = max(root_dir.rglob("checkpoint/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, streamed",
    [
        (streams.stream_stock_forecast, ["issues", "adjustments"]),
        (streams.stream_issue_sizes, ["issues"]),
        (streams.stream_customer_usage, ["issues", "invoices"]),
        (streams.stream_rolling_demand, ["issues"]),
    ],
)
def test_stream_matches_batch_with_out_of_order_data_and_replayed_batches(
    spark, whole, tmp_path, job, streamed
):
    tables = {
        name: read_rows(whole, name)
        for name in ("issues", "adjustments", "invoices", "item_master", "stock")
    }
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        if name not in streamed:
            write_rows(tmp_path / f"books/{name}.parquet", name, rows)
    for batch_index in range(3):
        for name in streamed:
            write_rows(
                tmp_path / f"books/{name}.parquet/{batch_index}.parquet",
                name,
                tables[name][batch_index::3],
            )
        result_df = job(spark, str(tmp_path / "books"), work_dir=str(tmp_path / "work"))
        delete_last_checkpoint_commit(tmp_path / "work")
    assert_same_rows(
        result_df, run_sql(getattr(streams_sql, job.__name__.upper()), whole)
    )


def test_deduplication_treats_signed_zeros_as_equal(spark, make_books):
    issues = [make_posting(qty=5, unit_price=price) for price in (0.0, -0.0, None)]
    issues += [make_posting(qty=100, comment=comment) for comment in (None, "null")]
    data_dir = make_books(issues=issues, item_master=[item("A")])
    assert streams.stream_stock_forecast(spark, data_dir).first().demand_2021 == 210


def test_hot_invoice_number_is_distributed_across_state_keys(
    spark, make_books, tmp_path
):
    issues = [
        make_posting(
            day=f"2021-{n % 12 + 1:02}-01", comment=f"Invoice # {n if n % 2 else 8}"
        )
        for n in range(900)
    ]
    data_dir = make_books(
        issues=issues,
        invoices=[make_invoice(n if n % 3 else 8, f"C{n % 50}") for n in range(900)],
    )
    usage_df = streams.stream_customer_usage(
        spark, data_dir, work_dir=str(tmp_path / "work")
    )
    assert_same_rows(usage_df, run_sql(streams_sql.STREAM_CUSTOMER_USAGE, data_dir))
    state_df = spark.read.load(
        f"{tmp_path}/work/customer_usage/checkpoint", "statestore", joinSide="left"
    )
    assert state_df.filter("value.invoice_no = 8").select("key").distinct().count() > 8


def test_rolling_windows_are_independent_of_session_time_zone(spark, whole):
    sao_paulo_session = spark.newSession()
    sao_paulo_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    assert_same_rows(
        streams.stream_rolling_demand(sao_paulo_session, whole),
        run_sql(streams_sql.STREAM_ROLLING_DEMAND, whole),
    )


def test_window_backlog_is_aggregated_in_tasks_of_bounded_size(
    spark, make_books, monkeypatch
):
    monkeypatch.setattr(grouping, "GROUPS_PER_TASK", 500)
    data_dir = make_books(
        issues=[make_posting(f"I{n}" if n % 3 else "hot", qty=n) for n in range(6000)]
    )
    windows_df = streams.stream_rolling_demand(spark, data_dir)
    assert_same_rows(windows_df, run_sql(streams_sql.STREAM_ROLLING_DEMAND, data_dir))
    task_counts_df = (
        windows_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) <= 500


def test_streaming_forecast_removes_item_when_demand_nets_to_zero(
    spark, make_books, tmp_path
):
    warehouse = Warehouse(spark, make_books(item_master=[item("A"), item("B")]))
    work_dir = StorePath(spark, tmp_path)
    write_rows(tmp_path / "issues/0.parquet", "issues", [A, B])
    write_rows(tmp_path / "adjustments/0.parquet", "adjustments", [])
    source_dfs = read_parquet_stream(
        work_dir / "issues", LEDGER_SCHEMA
    ), read_parquet_stream(work_dir / "adjustments", LEDGER_SCHEMA)
    forecast_stream = start_stock_forecast_stream(
        *source_dfs,
        warehouse,
        work_dir / "forecast",
        DEFAULT_CONFIG,
        every="200 milliseconds",
    )
    try:
        forecast_stream.query.processAllAvailable()
        assert forecast_stream.table.read().count() == 2
        write_rows(
            tmp_path / "next.parquet", "adjustments", [make_posting("A", qty=-1), B]
        )
        (tmp_path / "next.parquet").rename(tmp_path / "adjustments/1.parquet")
        forecast_stream.query.processAllAvailable()
        forecast_stream.query.processAllAvailable()
        assert dict(
            forecast_stream.table.read().select("item_id", "demand_2021").collect()
        ) == {"B": 1}
    finally:
        forecast_stream.query.stop()


@pytest.mark.parametrize("commits_before_stop", [1, 2, 4])
def test_alerts_match_batch_result_across_micro_batches_and_restart(
    spark, whole, tmp_path, commits_before_stop
):
    issues = read_rows(whole, "issues")
    for batch_index, start in enumerate(range(0, len(issues), 1500)):
        write_rows(
            tmp_path / f"feed/{batch_index}.parquet",
            "issues",
            issues[start : start + 1500],
        )
        os.utime(tmp_path / f"feed/{batch_index}.parquet", (1e9 + batch_index,) * 2)
    work_dir = StorePath(spark, tmp_path)

    def run_alerts_stream():
        source_df = read_parquet_stream(
            work_dir / "feed", LEDGER_SCHEMA, max_batch_bytes=1
        )
        return start_overrun_alerts_stream(
            source_df, stock_forecast(spark, whole), 2022, work_dir / "alerts"
        ).finish()

    with fail_after_file_moves(commits_before_stop), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_alerts_stream()
    expected = run_sql(streams_sql.STREAM_OVERRUN_ALERTS, whole)
    assert expected.num_rows > 3
    assert_same_rows(run_alerts_stream(), expected)


def test_alert_uses_totals_from_previous_batches_and_fires_once(spark, tmp_path):
    limits_df = spark.sql("SELECT 'A' AS item_id, 10D AS forecast_upper")
    work_dir = StorePath(spark, tmp_path)
    for seq, qty in enumerate([10, 1, -9, 20]):
        write_rows(
            tmp_path / f"feed/{seq}.parquet",
            "issues",
            [make_posting("A", "2022-01-05", qty, seq=seq)],
        )
        alerts_df = start_overrun_alerts_stream(
            read_parquet_stream(work_dir / "feed", LEDGER_SCHEMA),
            limits_df,
            2022,
            work_dir / "alerts",
        ).finish()
    assert [(row.seq, row.running_qty) for row in alerts_df.collect()] == [(1, 11)]


@pytest.mark.parametrize("moves_before_stop", [0, 1, 4, 5])
def test_ledger_exports_load_exactly_once_across_restart(
    spark, make_books, tmp_path, moves_before_stop
):
    warehouse = Warehouse(spark, make_books(issues=[A], receipts=[A]))
    export_dir = tmp_path / "exports"
    # The first file has no anchor record in the ledger when it is processed, but would have one if retried later.
    for name, records in {
        "issues_1": [D, C],
        "issues_2": [B, A],
        "issues_3": [C, B],
        "receipts_1": [D, A],
    }.items():
        write_export(export_dir, f"{name}.csv", records)
    write_export(export_dir, "issues_archive/issues_0.csv", [D, A])

    def run_ingestion() -> list[str]:
        watch_ledger_exports(
            warehouse, ExportFolder(spark, export_dir), warehouse.changes / "checkpoint"
        ).awaitTermination()
        return [
            row.item_id for row in warehouse.postings.orderBy("ledger", "seq").collect()
        ]

    with fail_after_file_moves(moves_before_stop), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_ingestion()
    assert run_ingestion() == run_ingestion() == list("ABCAD")
    assert [path.name for path in export_dir.glob("*.csv")] == ["issues_1.csv"]
    write_export(export_dir, "issues_4.csv", [A, C])
    assert run_ingestion() == list("ABCAAD")


def test_rejected_export_is_retried_only_when_modified(spark, make_books, tmp_path):
    warehouse = Warehouse(spark, make_books(issues=[A]))
    export_dir = tmp_path / "exports"
    write_export(export_dir, "issues_1.csv", [C])
    for correction in (None, None, [C, B, A], None):
        if correction:
            write_export(export_dir, "issues_1.csv", correction)
        watch_ledger_exports(
            warehouse, ExportFolder(spark, export_dir), warehouse.changes / "checkpoint"
        ).awaitTermination()
    assert [
        row.status for row in load_log(warehouse).orderBy("logged_at").collect()
    ] == ["refused", "loaded"]
    assert warehouse.issues.count() == 3


def test_active_query_loads_new_and_corrected_exports_together(
    spark, make_books, tmp_path
):
    warehouse = Warehouse(spark, make_books(issues=[A]))
    export_dir = tmp_path / "exports"
    write_export(export_dir, "issues_1.csv", [B])
    query = watch_ledger_exports(
        warehouse,
        ExportFolder(spark, export_dir),
        warehouse.changes / "checkpoint",
        "200 milliseconds",
    )
    try:
        write_export(export_dir, "issues_1.csv", [B, A])
        write_export(tmp_path, "next.csv", [C, B])
        (tmp_path / "next.csv").rename(export_dir / "issues_2.csv")
        query.processAllAvailable()
        query.processAllAvailable()
        assert warehouse.issues.count() == 3
    finally:
        query.stop()


def test_stock_table_keeps_latest_valid_snapshot(spark, make_books, tmp_path):
    warehouse = Warehouse(spark, make_books(stock=[make_stock_row("A", 0)]))
    export_dir = tmp_path / "exports"
    for snapshot_number, on_hand, expected in [
        (9, "bad", 0),
        (2, 2, 2),
        (1, 1, 2),
        (3, 3, 3),
    ]:
        write_export(
            export_dir, f"on_hand_{snapshot_number}.csv", [make_stock_row("A", on_hand)]
        )
        watch_stock_exports(
            warehouse, ExportFolder(spark, export_dir), warehouse.changes / "checkpoint"
        ).awaitTermination()
        assert [row.on_hand for row in warehouse.stock.collect()] == [expected]
        delete_last_checkpoint_commit(tmp_path)
    assert [path.name for path in export_dir.glob("*.csv")] == ["on_hand_9.csv"]


def test_glob_characters_in_path_do_not_duplicate_records(spark, make_books, tmp_path):
    warehouse = Warehouse(spark, make_books())
    export_dir = tmp_path / "exports"
    write_export(export_dir, "on_hand_1 [old].csv", [make_stock_row("A", 1)])
    write_export(export_dir, "on_hand_2.csv", [make_stock_row("A", 2)])
    watch_stock_exports(
        warehouse, ExportFolder(spark, export_dir), warehouse.changes / "checkpoint"
    ).awaitTermination()
    assert [row.on_hand for row in warehouse.stock.collect()] == [2]
    with pytest.raises(ValueError, match="glob"):
        read_parquet_stream(StorePath(spark, tmp_path / "feed [1]"), LEDGER_SCHEMA)
