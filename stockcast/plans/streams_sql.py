"""DuckDB reference queries for the output of :mod:`stockcast.plans.streams` after all input is processed."""

from stockcast.plans.exports_sql import LEDGER_FILES
from stockcast.plans.forecasts_sql import STOCK_FORECAST
from stockcast.plans.loads_sql import SNAPSHOTS, build_load_ctes, stock_after_load_sql
from stockcast.plans.reports_sql import ISSUE_SIZE_PROFILE
from stockcast.plans.shared_sql import FORECAST_FITS, ISSUES_WITH_INVOICE_NO

STREAM_LEDGER_INGEST = f"{build_load_ctes(f'SELECT * FROM ({LEDGER_FILES}) WHERE NOT archived')} SELECT * FROM appended"

STREAM_STOCK_INGEST = stock_after_load_sql(
    f"SELECT file_name FROM ({SNAPSHOTS}) WHERE valid ORDER BY file_name DESC LIMIT 1"
)

STREAM_STOCK_FORECAST = STOCK_FORECAST

STREAM_ISSUE_SIZES = ISSUE_SIZE_PROFILE

STREAM_CUSTOMER_USAGE = f"""
SELECT customer_id, date_trunc('month', txn_date)::DATE AS txn_month,
    count(*) AS issue_rows, sum(qty)::BIGINT AS issued_qty
FROM ({ISSUES_WITH_INVOICE_NO}) JOIN (SELECT DISTINCT invoice_no, customer_id FROM invoices) USING (invoice_no)
WHERE invoice_no > 0 AND customer_id IS NOT NULL AND txn_date IS NOT NULL AND qty IS NOT NULL GROUP BY ALL
"""

STREAM_ROLLING_DEMAND = """
SELECT item_id, window_start, window_start + 28 AS window_end,
    count(*) AS issue_rows, sum(qty)::BIGINT AS issued_qty, max(qty) AS largest_issue
FROM (
    SELECT item_id, qty, date_trunc('week', txn_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM issues WHERE item_id IS NOT NULL AND txn_date IS NOT NULL AND qty IS NOT NULL
)
GROUP BY item_id, window_start
"""

STREAM_OVERRUN_ALERTS = f"""
WITH totals AS (
    SELECT item_id, seq, txn_date, (sum(qty) OVER (PARTITION BY item_id ORDER BY seq))::BIGINT AS running_qty
    FROM issues WHERE year(txn_date) = 2022 AND qty IS NOT NULL
)
SELECT totals.*, forecast_upper FROM totals JOIN ({FORECAST_FITS}) USING (item_id)
WHERE running_qty > forecast_upper AND running_qty > 0
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq) = 1
"""
