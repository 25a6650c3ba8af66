"""DuckDB SQL reference queries for :mod:`stockcast.plans.loads`."""

from stockcast.plans.exports_sql import (
    LEDGER_FILES,
    LEDGER_NAMES,
    LEDGER_RECORDS,
    LEDGER_TAILS,
    STOCK_FIELDS,
    STOCK_RECORDS,
)
from stockcast.plans.forecasts_sql import STOCK_FORECAST
from stockcast.plans.reports_sql import REPORT_SECTIONS
from stockcast.plans.shared_sql import (
    DEMAND_POSTINGS,
    DEMAND_YEARS,
    POSTING_FIELDS,
    covered,
    reported_items_sql,
)
from stockcast.schemas import LEDGERS

_DEDUP_KEY = "struct_pack(item_id, txn_date, qty, txn_comment)"


def build_load_ctes(files_sql: str, tails_sql: str = LEDGER_TAILS) -> str:
    """Build CTEs that load files sequentially, exposing per-file state as ``steps`` and new rows as ``appended``."""
    return f"""
    WITH RECURSIVE records AS MATERIALIZED (SELECT *, {_DEDUP_KEY} AS posting FROM ({LEDGER_RECORDS})),
    queue AS MATERIALIZED (
        SELECT ledger, file_name, count(record_no) AS size, any_value(posting) FILTER (record_no = 1) AS top,
            min(record_no) FILTER (fault IS NOT NULL) AS first_fault,
            list(IF(fault IS NULL, posting, NULL) ORDER BY record_no) AS postings,
            row_number() OVER (PARTITION BY ledger ORDER BY split_part(file_name, '/', -1), file_name) AS turn
        FROM ({files_sql}) LEFT JOIN records USING (file_name) GROUP BY ledger, file_name
    ), steps AS (
        SELECT ledger, 0::BIGINT AS turn, NULL::VARCHAR AS file_name, NULL::BIGINT AS added, 0::BIGINT AS total,
            IF(seq IS NULL, NULL, {_DEDUP_KEY}) AS tail
        FROM {LEDGER_NAMES} LEFT JOIN ({tails_sql}) USING (ledger)
        UNION ALL
        SELECT ledger, turn, file_name, taken, total + coalesce(taken, 0), IF(taken > 0, top, tail)
        FROM (
            SELECT queue.*, total, tail, IF(tail IS NULL, size, list_position(postings, tail) - 1) AS above,
                IF(first_fault <= above, NULL, above) AS taken
            FROM steps JOIN queue ON queue.ledger = steps.ledger AND queue.turn = steps.turn + 1
        )
    ), appended AS (
        SELECT ledger, total - record_no + 1 AS append_no, file_name, {POSTING_FIELDS}
        FROM steps JOIN records USING (file_name) WHERE record_no <= added
    )
    """


_LATEST_FILES = f"SELECT ledger, max(file_name) AS file_name FROM ({LEDGER_FILES}) WHERE NOT archived GROUP BY ledger"
_SYNC_CTES = build_load_ctes(_LATEST_FILES)

LEDGER_SYNC = f"{_SYNC_CTES} SELECT * EXCLUDE (file_name) FROM appended"

LEDGER_REBUILD = f"{build_load_ctes(LEDGER_FILES, f'SELECT * FROM ({LEDGER_TAILS}) WHERE false')} SELECT * FROM appended"

SNAPSHOTS = f"""
SELECT file_name, count(fault) = 0 AND count(DISTINCT item_id) = count(record_no) AS valid
FROM (SELECT DISTINCT file_name FROM stock_exports) LEFT JOIN ({STOCK_RECORDS}) USING (file_name)
WHERE contains(file_name, 'on_hand') AND NOT contains(file_name, '/') GROUP BY file_name
"""

_LATEST_VALID_SNAPSHOT = f"SELECT file_name FROM (SELECT * FROM ({SNAPSHOTS}) ORDER BY file_name DESC LIMIT 1) WHERE valid"


def stock_after_load_sql(snapshot_sql: str) -> str:
    """Build a query for the stock table after loading the file selected by ``snapshot_sql``.

    Falls back to the stored table if no file is selected.
    """
    return f"""
    WITH chosen AS ({snapshot_sql})
    SELECT file_name, {STOCK_FIELDS} FROM ({STOCK_RECORDS}) JOIN chosen USING (file_name)
    UNION ALL SELECT NULL, {STOCK_FIELDS} FROM stock WHERE NOT EXISTS (FROM chosen)
    """


STOCK_SNAPSHOT_REPLACE = (
    f"SELECT {STOCK_FIELDS} FROM ({stock_after_load_sql(_LATEST_VALID_SNAPSHOT)})"
)

_UPDATED_LEDGER_CTES = ", ".join(
    f"new_{name} AS (SELECT {POSTING_FIELDS} FROM {name} UNION ALL SELECT {POSTING_FIELDS} FROM appended WHERE ledger = '{name}')"
    for name in LEDGERS
)

REFRESH_AND_PUBLISH = f"""
{_SYNC_CTES}, {_UPDATED_LEDGER_CTES}, new_stock AS ({STOCK_SNAPSHOT_REPLACE})
SELECT DATE '2022-03-31' AS run_date, * FROM (
    WITH issues AS (FROM new_issues), receipts AS (FROM new_receipts), stock AS (FROM new_stock)
    SELECT * FROM ({REPORT_SECTIONS})
)
WHERE (SELECT count(added) FROM steps) = 3 AND EXISTS ({_LATEST_VALID_SNAPSHOT})
"""

STOCK_HISTORY = f"""
WITH snapshots AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) AS turn FROM ({SNAPSHOTS}) WHERE valid
), listed AS (
    SELECT *, turn - row_number() OVER (PARTITION BY item_id, on_hand, on_order, committed_qty ORDER BY turn) AS run
    FROM ({STOCK_RECORDS}) JOIN snapshots USING (file_name)
), runs AS (
    SELECT item_id, on_hand, on_order, committed_qty, min(file_name) AS from_file, max(turn) + 1 AS turn
    FROM listed GROUP BY item_id, on_hand, on_order, committed_qty, run
)
SELECT item_id, from_file, file_name AS until_file, on_hand, on_order, committed_qty
FROM runs LEFT JOIN snapshots USING (turn)
"""

RECEIPT_STATUS_MERGE = f"""
WITH winners AS (
    SELECT * FROM ({LEDGER_RECORDS})
    WHERE fault IS NULL
        AND file_name = (SELECT max(file_name) FROM ({LEDGER_FILES}) WHERE ledger = 'receipts' AND NOT archived)
    QUALIFY row_number() OVER (PARTITION BY item_id, txn_date, qty, txn_comment ORDER BY record_no) = 1
)
SELECT seq AS stored_seq, item_id, txn_date, qty, txn_comment,
    coalesce(winners.status, receipts.status) AS status,
    coalesce(winners.remaining_qty, receipts.remaining_qty) AS remaining_qty,
    CASE WHEN seq IS NULL THEN 'inserted'
         WHEN record_no IS NULL THEN 'kept'
         WHEN winners.status = receipts.status AND winners.remaining_qty = receipts.remaining_qty THEN 'kept'
         ELSE 'updated' END AS merge_action
FROM receipts FULL JOIN winners USING (item_id, txn_date, qty, txn_comment)
"""

_UPDATED_DEMAND = f"{DEMAND_POSTINGS} UNION SELECT {POSTING_FIELDS} FROM appended WHERE ledger <> 'receipts'"

FORECAST_INCREMENTAL_MERGE = f"""
{_SYNC_CTES}, earlier AS (
    SELECT item_id, forecast_upper AS old_forecast_upper, [{DEMAND_YEARS}] AS old_demand FROM ({STOCK_FORECAST})
), later AS (
    SELECT *, [{DEMAND_YEARS}] AS new_demand FROM ({covered(reported_items_sql(_UPDATED_DEMAND))})
)
SELECT item_id,
    CASE WHEN old_demand IS NULL THEN 'inserted' WHEN new_demand IS NULL THEN 'deleted'
         WHEN old_demand = new_demand THEN 'kept' ELSE 'updated' END AS merge_action,
    old_forecast_upper, demand_2021, forecast_upper, forecast_lower, days_at_upper
FROM earlier FULL JOIN later USING (item_id)
"""

DEMAND_LEDGER = f"""
SELECT {POSTING_FIELDS}, year(txn_date)::INT AS txn_year, count(*) AS copies
FROM (FROM issues UNION ALL FROM adjustments) GROUP BY {POSTING_FIELDS}
"""

DATABASE_LEDGER_COPY = "SELECT * FROM receipts"
