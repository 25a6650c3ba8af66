"""DuckDB SQL reference queries for :mod:`stockcast.plans.reports`."""

from stockcast.plans.shared_sql import (
    IS_EXCLUDED,
    ISSUES_WITH_INVOICE_NO,
    covered,
    repeat_per_year,
    reported_items_sql,
    rounded,
)

YEARLY_RECEIPTS = f"""
SELECT item_id,
    ({repeat_per_year("received_{year}", " + ")}) / 5 AS avg_received, {repeat_per_year("received_{year}")},
    ({repeat_per_year("receipts_{year}", " + ")}) / 5 AS avg_receipts, {repeat_per_year("receipts_{year}")}
FROM (
    SELECT item_id,
        {repeat_per_year("coalesce(sum(qty) FILTER (year(txn_date) = {year}), 0)::BIGINT AS received_{year}")},
        {repeat_per_year("count(*) FILTER (year(txn_date) = {year}) AS receipts_{year}")}
    FROM receipts GROUP BY item_id
)
WHERE {repeat_per_year("received_{year} <> 0", " OR ")}
"""

RECEIPT_PROFILE = f"SELECT * FROM ({YEARLY_RECEIPTS}) SEMI JOIN item_master USING (item_id) WHERE NOT {IS_EXCLUDED}"

ISSUE_SIZE_PROFILE = f"""
SELECT item_id, issue_count,
    sign(total) * ((20000 * abs(total) + n) // (2 * n))::DOUBLE / 10000 + 0e0 AS issue_avg,
    {rounded("(n * squares - total * total)::DOUBLE / (n * n)", 2)} AS issue_var, issue_max, issue_min
FROM (
    SELECT item_id, count(*) AS issue_count, count(qty) AS n, sum(qty) AS total, sum(qty::HUGEINT * qty) AS squares,
        max(qty) AS issue_max, min(qty) AS issue_min
    FROM ({ISSUES_WITH_INVOICE_NO}) LEFT JOIN invoices USING (invoice_no)
    WHERE item_id IS NOT NULL GROUP BY item_id
)
"""

INVENTORY_DETAIL = f"""
SELECT forecast.*, issue_avg, issue_var, issue_max, issue_min, vendor_id, vendor_name, received.* EXCLUDE (item_id)
FROM ({covered(reported_items_sql("FROM issues"))}) forecast
JOIN item_master USING (item_id)
LEFT JOIN ({ISSUE_SIZE_PROFILE}) sizes USING (item_id)
LEFT JOIN ({RECEIPT_PROFILE}) received USING (item_id)
"""

VENDOR_REPORT = f"""
SELECT item_id, description, quantity, avg_demand, demand_2021, demand_2020, issue_avg, issue_max, issue_min,
    vendor_id, avg_receipts, receipts_2021, receipts_2020
FROM ({INVENTORY_DETAIL})
"""

REPORT_SECTIONS = f"""
WITH report AS ({VENDOR_REPORT})
SELECT 'Inv_All' AS section, * FROM report
UNION ALL
SELECT 'Inv_' || upper(left(vendor_id, 3)), * FROM report WHERE upper(left(vendor_id, 3)) IN ('RFD', 'LSA', 'ACR')
"""

REPORT_PUBLISH = f"SELECT DATE '2022-02-15' AS run_date, * FROM ({REPORT_SECTIONS})"

REPORT_AS_CSV = REPORT_PUBLISH

ADHOC_SQL = """
SELECT vendor_id, count(*) AS issue_rows, count(DISTINCT item_id) AS item_count, sum(qty)::BIGINT AS issued_qty
FROM issues JOIN item_master USING (item_id)
WHERE year(txn_date) = 2021 GROUP BY vendor_id
"""
