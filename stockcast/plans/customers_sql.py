"""DuckDB SQL reference queries for :mod:`stockcast.plans.customers`."""

from stockcast.plans.shared_sql import (
    ACTIVE_YEARS,
    DEMAND_SUMS,
    IN_HISTORY,
    ISSUES_WITH_INVOICE_NO,
    fit_trend_sql,
)

_BILLED_ISSUES = f"""
SELECT * FROM ({ISSUES_WITH_INVOICE_NO})
JOIN (SELECT invoice_no, min(customer_id) AS customer_id FROM invoices GROUP BY invoice_no) USING (invoice_no)
WHERE invoice_no > 0 AND customer_id IS NOT NULL AND item_id IS NOT NULL AND {IN_HISTORY}
"""

ISSUE_CUSTOMERS = f"""
SELECT seq, item_id, txn_date, qty, invoice_no, customer_id, customer_name
FROM ({ISSUES_WITH_INVOICE_NO}) LEFT JOIN invoices USING (invoice_no)
"""

EXTERNAL_ISSUE_SIZES = f"""
SELECT item_id, count(*) AS issue_count, sum(qty)::DOUBLE / count(qty) AS issue_avg,
    (count(qty) * sum(qty::HUGEINT * qty) - sum(qty) * sum(qty))::DOUBLE / (count(qty) * count(qty)) AS issue_var,
    max(qty) AS issue_max, min(qty) AS issue_min
FROM ({ISSUE_CUSTOMERS}) WHERE item_id IS NOT NULL AND lower(customer_id) <> 'house' GROUP BY item_id
"""

CUSTOMER_DEMAND_TREND = f"""
SELECT customer_id, item_id, {ACTIVE_YEARS} AS active_years, sum_y AS total_demand, slope, predicted
FROM ({fit_trend_sql(f"SELECT customer_id, item_id, {DEMAND_SUMS} FROM ({_BILLED_ISSUES}) GROUP BY customer_id, item_id")})
WHERE active_years > 0
"""

TOP_CUSTOMERS_PER_ITEM = f"""
SELECT item_id, row_number() OVER (item ORDER BY issued_qty DESC, customer_id)::INT AS customer_rank, customer_id,
    issued_qty, issued_qty / (sum(issued_qty) OVER item)::DOUBLE AS demand_share, count(*) OVER item AS customer_count
FROM (SELECT item_id, customer_id, sum(qty)::BIGINT AS issued_qty FROM ({_BILLED_ISSUES}) GROUP BY ALL HAVING sum(qty) > 0)
WINDOW item AS (PARTITION BY item_id) QUALIFY customer_rank <= 3
"""

INVOICE_MATCH_AUDIT = f"""
SELECT *,
    CASE WHEN invoice_rows = 0 THEN 'no_invoice' WHEN issue_rows = 0 THEN 'no_issues' ELSE 'repeated' END AS finding
FROM (
    SELECT invoice_no, count(seq) AS issue_rows, count(*) - count(seq) AS invoice_rows,
        count(DISTINCT customer_id) AS customer_count
    FROM (SELECT invoice_no, seq FROM ({ISSUES_WITH_INVOICE_NO}) UNION ALL BY NAME SELECT * FROM invoices)
    WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
WHERE invoice_rows <> 1 OR issue_rows = 0
"""
