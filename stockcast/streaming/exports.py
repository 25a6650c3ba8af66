"""Incremental ingestion of export files as they arrive.

The stream only discovers files, and its checkpoint ensures that each is submitted once. Files are then read like any
other export, with a task count that scales with their size. A rejected export that has been corrected under the same
name is retried at the next start or file arrival. Both public functions return once the backlog has been processed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockcast.ingest.ledgers import append_exports
from stockcast.ingest.results import (
    REFUSED,
    LoadResult,
    get_committed_results,
    finalize_loads,
)
from stockcast.ingest.stock import snapshot_replace
from stockcast.operators.parsing import LEDGER_LAYOUT, STOCK_LAYOUT, ExportLayout
from stockcast.schemas import LEDGERS
from stockcast.sources.exports import FILE_NAME_KEYWORDS, ExportFolder
from stockcast.sources.paths import StorePath
from stockcast.sources.warehouse import Warehouse
from stockcast.streaming.runner import start_stream


def watch_ledger_exports(
    warehouse: Warehouse,
    folder: ExportFolder,
    checkpoint: StorePath,
    every: str | None = None,
    layout: ExportLayout = LEDGER_LAYOUT,
) -> StreamingQuery:
    """Ingest incoming ledger exports, in file name order within a batch, and archive those that load successfully.

    Each ledger commits its rows atomically with the batch's load results. If the batch is replayed, ledgers
    that have already committed are not reloaded, and only their logging and archiving are completed.
    """

    def load_files(file_names: Sequence[str], run_id: str) -> list[LoadResult]:
        tables = {ledger: warehouse.table(ledger) for ledger in LEDGERS}
        results = [
            result
            for table in tables.values()
            for result in get_committed_results(table, run_id)
        ]
        committed_files = {(result.table, result.file_name) for result in results}
        pending_by_ledger: dict[str, list[str]] = {}
        for name in file_names:
            for ledger in LEDGERS:
                if (
                    FILE_NAME_KEYWORDS[ledger] in name
                    and (ledger, name) not in committed_files
                ):
                    pending_by_ledger.setdefault(ledger, []).append(name)
        if pending_by_ledger:
            results += append_exports(
                tables, folder.read(file_names, layout), pending_by_ledger, run_id
            )
        return results

    return _start_export_stream(
        warehouse, folder, LEDGERS, load_files, checkpoint, every
    )


def watch_stock_exports(
    warehouse: Warehouse,
    folder: ExportFolder,
    checkpoint: StorePath,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the stock table at the latest valid snapshot, regardless of the order in which exports arrive.

    The table metadata records the current export, so neither a late file nor a restart reverts it to an older one.
    """

    def load_files(file_names: Sequence[str], run_id: str) -> list[LoadResult]:
        return (
            snapshot_replace(
                warehouse.table("stock"), folder.read(file_names, STOCK_LAYOUT), run_id
            )
            if file_names
            else []
        )

    return _start_export_stream(
        warehouse, folder, ["stock"], load_files, checkpoint, every
    )


def _start_export_stream(
    warehouse: Warehouse,
    folder: ExportFolder,
    table_names: Sequence[str],
    load_files: Callable[[Sequence[str], str], list[LoadResult]],
    checkpoint: StorePath,
    every: str | None,
) -> StreamingQuery:
    """Process the backlog of exports, then keep polling if a trigger interval is given."""
    # One directory per rejected export, with an empty marker file for each rejected version.
    rejected_dir = checkpoint / "refused"

    def process_files(new_files: set[str], run_id: str) -> None:
        candidates = new_files | set(rejected_dir.entries())
        markers = {
            name: rejected_dir / name / (folder.path / name).stamp()
            for name in folder.names()
            if name in candidates
        }
        results = load_files(
            [name for name, marker in markers.items() if not marker.exists()], run_id
        )
        finalize_loads(warehouse, folder, results)
        for name in {
            result.file_name for result in results if result.status == REFUSED
        } & set(markers):
            if not markers[name].exists():
                markers[name].create("")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_files(
            {row.name for row in batch_df.distinct().collect()},
            f"{checkpoint} batch {batch_id}",
        )

    file_stream = folder.watch(
        [FILE_NAME_KEYWORDS[table_name] for table_name in table_names]
    )
    query = start_stream(file_stream, process_batch, checkpoint)
    # An interrupted batch must complete before a corrected export is allowed to modify the tables.
    query.awaitTermination()
    process_files(set(), f"{checkpoint} correction {uuid.uuid4().hex}")
    return (
        start_stream(file_stream, process_batch, checkpoint, every=every)
        if every
        else query
    )
