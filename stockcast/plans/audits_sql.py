"""DuckDB SQL reference queries for :mod:`stockcast.plans.audits`."""

from stockcast.plans.exports_sql import LEDGER_TAILS
from stockcast.plans.shared_sql import AS_OF, POSTING_FIELDS, IN_HISTORY
from stockcast.schemas import LEDGERS

ALL_POSTINGS = " UNION ALL ".join(
    f"SELECT '{name}' AS ledger, * FROM {name}" for name in LEDGERS
)

LEDGER_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS ledger, count(*) AS row_count FROM {name}" for name in LEDGERS
)

LEDGER_STATUS = f"""
SELECT ledger, row_count, seq AS tail_seq, item_id, txn_date, qty, txn_comment
FROM ({LEDGER_SIZES}) LEFT JOIN ({LEDGER_TAILS}) USING (ledger)
"""

YEARLY_ITEM_ACTIVITY = f"""
SELECT item_id, year(txn_date)::INT AS txn_year,
    coalesce(sum(qty) FILTER (ledger = 'issues'), 0)::BIGINT AS issued_qty,
    count(*) FILTER (ledger = 'issues') AS issue_rows,
    coalesce(sum(qty) FILTER (ledger = 'receipts'), 0)::BIGINT AS received_qty,
    count(*) FILTER (ledger = 'receipts') AS receipt_rows,
    coalesce(sum(qty) FILTER (ledger = 'adjustments'), 0)::BIGINT AS adjusted_qty,
    count(*) FILTER (ledger = 'adjustments') AS adjustment_rows
FROM ({ALL_POSTINGS}) WHERE item_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
"""

STOCK_RECONCILIATION = f"""
WITH counters AS (
    UNPIVOT (SELECT item_id, COLUMNS('_(receipts|issues|adjust)$') FROM stock)
    ON COLUMNS(* EXCLUDE (item_id)) INTO NAME counter_name VALUE stock_qty
), periods(period, first_day, last_day) AS (
    VALUES ('mtd', DATE '2022-02-01', {AS_OF}), ('ytd', DATE '2022-01-01', {AS_OF}),
        ('prior', DATE '2021-01-01', DATE '2021-12-31')
), posted AS (
    SELECT item_id, period || '_' || replace(ledger, 'adjustments', 'adjust') AS counter_name, sum(qty)::BIGINT AS qty
    FROM ({ALL_POSTINGS}) JOIN periods ON txn_date BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT item_id, counter_name, stock_qty, coalesce(qty, 0) AS ledger_qty, stock_qty - ledger_qty AS difference
FROM counters LEFT JOIN posted USING (item_id, counter_name) WHERE difference <> 0
"""

_NORMALIZED_ID = "translate(trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

LEDGER_QUALITY_AUDIT = f"""
SELECT ledger, year(txn_date)::INT AS txn_year, count(*) AS row_count, count(*) FILTER (copy > 1) AS repeated_rows,
    count(*) FILTER (item_id IS NULL) AS null_item_rows,
    count(item_id) FILTER (NOT known) AS unknown_item_rows,
    count(item_id) FILTER (NOT known AND alike) AS mistyped_item_rows,
    count(*) FILTER (qty IS NULL) AS null_qty_rows, count(*) FILTER (qty < 0) AS negative_qty_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY ledger, {POSTING_FIELDS}) AS copy,
        item_id IN (SELECT item_id FROM item_master) AS known,
        {_NORMALIZED_ID} IN (SELECT {_NORMALIZED_ID} FROM item_master) AS alike
    FROM ({ALL_POSTINGS})
)
GROUP BY ALL
"""

BACKDATED_POSTINGS = f"""
SELECT *, (reached_date - txn_date)::INT AS days_late, year(txn_date) < year(reached_date) AS crosses_year
FROM (
    SELECT ledger, seq, item_id, txn_date, qty,
        max(txn_date) OVER (PARTITION BY ledger ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS reached_date
    FROM ({ALL_POSTINGS})
)
WHERE txn_date < reached_date
"""

DEMAND_DEFINITION_GAP = f"""
WITH parts AS (
    SELECT 'all' AS part, {POSTING_FIELDS} FROM issues
    UNION ALL SELECT DISTINCT 'distinct', {POSTING_FIELDS} FROM issues
    UNION ALL SELECT 'extra', * FROM (SELECT {POSTING_FIELDS} FROM adjustments EXCEPT SELECT {POSTING_FIELDS} FROM issues)
)
SELECT item_id, year(txn_date)::INT AS txn_year, coalesce(sum(qty) FILTER (part = 'all'), 0)::BIGINT AS report_demand,
    report_demand - coalesce(sum(qty) FILTER (part = 'distinct'), 0)::BIGINT AS repeated_qty,
    coalesce(sum(qty) FILTER (part = 'extra'), 0)::BIGINT AS adjustment_qty,
    report_demand - repeated_qty + adjustment_qty AS forecast_demand
FROM parts WHERE item_id IS NOT NULL AND {IN_HISTORY}
GROUP BY item_id, txn_year HAVING repeated_qty <> 0 OR adjustment_qty <> 0
"""

UNUSUAL_ISSUES = """
SELECT seq, item_id, txn_date, qty, median(qty::DOUBLE) OVER item AS median_qty, qty / median_qty AS times_median,
    qty / (sum(qty) OVER item)::DOUBLE AS demand_share
FROM issues WHERE item_id IS NOT NULL AND qty > 0
WINDOW item AS (PARTITION BY item_id) QUALIFY qty > 10 * median_qty
"""

REPEATED_POSTINGS = f"""
SELECT ledger, min(seq) AS first_seq, max(seq) AS last_seq, item_id, txn_date, qty, txn_comment,
    count(*) AS copies, (sum(qty) - qty)::BIGINT AS surplus_qty
FROM ({ALL_POSTINGS}) GROUP BY ledger, {POSTING_FIELDS} HAVING count(*) > 1
"""

ITEM_ID_CORRECTIONS = f"""
WITH unknown AS (
    SELECT item_id, {_NORMALIZED_ID} AS folded, count(*) AS postings,
        coalesce(sum(qty) FILTER (ledger = 'issues'), 0)::BIGINT AS issued_qty
    FROM ({ALL_POSTINGS}) ANTI JOIN item_master USING (item_id) GROUP BY item_id
)
SELECT item_id, min(meant) AS suggested_id, postings, issued_qty
FROM unknown JOIN (SELECT item_id AS meant, {_NORMALIZED_ID} AS folded FROM item_master) USING (folded)
GROUP BY ALL HAVING count(*) = 1
"""
