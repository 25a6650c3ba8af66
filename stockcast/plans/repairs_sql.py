"""DuckDB SQL reference queries for :mod:`stockcast.plans.repairs`."""

from stockcast.plans.audits_sql import ALL_POSTINGS
from stockcast.schemas import POSTING_SCHEMA

_NORMALIZED_ID = "translate(trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

LEDGER_REPAIR = f"""
WITH spellings AS (SELECT {_NORMALIZED_ID} AS folded, list(item_id) AS ids FROM item_master GROUP BY ALL),
cleaned AS (
    SELECT *, CASE WHEN list_contains(ids, item_id) THEN item_id WHEN len(ids) = 1 THEN ids[1] END AS clean_item_id
    FROM ({ALL_POSTINGS}) LEFT JOIN spellings ON folded = {_NORMALIZED_ID}
)
SELECT ledger, seq, item_id, clean_item_id, txn_date, qty, CASE
    WHEN item_id IS NULL OR txn_date IS NULL OR qty IS NULL THEN 'incomplete'
    WHEN clean_item_id IS NULL THEN 'unknown_item'
    WHEN row_number() OVER (
        PARTITION BY ledger = 'receipts', clean_item_id, {", ".join(POSTING_SCHEMA.names[1:])}
        ORDER BY ledger = 'adjustments', seq
    ) > 1 THEN 'repeated'
    WHEN item_id <> clean_item_id THEN 'corrected' ELSE 'kept' END AS outcome
FROM cleaned
"""
