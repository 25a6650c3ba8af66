"""Load tracking: select the next export to load, log the result and archive processed files."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from stockcast.sources.exports import FILE_NAME_KEYWORDS, ExportSource
from stockcast.sources.tables import CommitMetadata, Table
from stockcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED = "loaded"
SUPERSEDED = "superseded"
REFUSED = "refused"
MISSING = "missing"

_LOG_SCHEMA = (
    "logged_at timestamp, table string, file_name string, status string, reason string, "
    "rows bigint, anchor_matches bigint"
)


@dataclass(frozen=True)
class LoadResult:
    """The result of an attempt to load one export into one table.

    If ``anchor_matches`` is greater than 1, the ledger's tail appears more than once in the export, so records
    between the matches may have been skipped.
    """

    table: str
    file_name: str | None
    status: str
    reason: str | None = None
    rows: int = 0
    anchor_matches: int = 0


def format_malformed_reason(record_no: int, error: str) -> str:
    """Format the rejection reason for an export that contains a malformed record."""
    return f"record {record_no} is malformed ({error})"


def build_commit_metadata(
    results: Sequence[LoadResult], run_id: str | None
) -> CommitMetadata:
    """Build the metadata committed with a load's rows, which a restarted run uses to detect completed work."""
    last_export = next(
        (result.file_name for result in reversed(results) if result.status == LOADED),
        None,
    )
    return {
        "run_id": run_id,
        "last_export": last_export,
        "results": [asdict(result) for result in results],
    }


def get_committed_results(table: Table, run_id: str | None) -> list[LoadResult]:
    """Return the results that an earlier attempt of this run already committed to the table, if any."""
    if run_id is None or table.notes.get("run_id") != run_id:
        return []
    return [LoadResult(**result) for result in table.notes["results"]]


def select_next_export(
    source: ExportSource, table_name: str, table: Table, run_id: str | None
) -> str | LoadResult:
    """Return the name of the next export to load, or a ``LoadResult`` explaining why there is none.

    Archiving the latest export can leave older ones pending. These are never loaded, so a restarted run
    cannot revert a table to stale data.
    """
    latest_export = source.newest(FILE_NAME_KEYWORDS[table_name])
    last_loaded = table.notes.get("last_export")
    if latest_export is not None and (
        last_loaded is None or latest_export >= last_loaded.rpartition("/")[2]
    ):
        return latest_export
    if committed_results := get_committed_results(table, run_id):
        return committed_results[-1]
    if latest_export is None:
        return LoadResult(
            table_name,
            None,
            MISSING,
            f"no waiting export has '{FILE_NAME_KEYWORDS[table_name]}' in its name",
        )
    return LoadResult(
        table_name, None, MISSING, f"no waiting export is newer than {last_loaded}"
    )


def log_load_results(warehouse: Warehouse, results: Sequence[LoadResult]) -> None:
    """Write results to the application log and to the warehouse's load log."""
    now = datetime.now(timezone.utc)
    for result in results:
        level = logging.WARNING if result.status in (REFUSED, MISSING) else logging.INFO
        detail = result.reason or f"{result.rows} rows"
        logger.log(
            level,
            "%s: %s %s: %s",
            result.table,
            result.file_name or "export",
            result.status,
            detail,
        )
    if results:
        lines = [
            json.dumps({"logged_at": now.isoformat(), **asdict(result)})
            for result in results
        ]
        (
            warehouse.changes
            / "load_log"
            / f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
        ).create("\n".join(lines))


def finalize_loads(
    warehouse: Warehouse, source: ExportSource, results: Sequence[LoadResult]
) -> None:
    """Log the results and archive loaded or superseded exports. Rejected files stay in place for correction."""
    log_load_results(warehouse, results)
    rejected_files = {
        result.file_name for result in results if result.status == REFUSED
    }
    for file_name in {
        result.file_name for result in results if result.status in (LOADED, SUPERSEDED)
    } - rejected_files:
        source.archive(file_name)


def load_log(warehouse: Warehouse) -> DataFrame:
    """Read all logged load results with their timestamps."""
    log_dir = warehouse.changes / "load_log"
    return warehouse.spark.read.schema(_LOG_SCHEMA).json(
        [log_dir.pattern] if log_dir.exists() else []
    )
