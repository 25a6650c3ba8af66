"""DuckDB reference queries for :mod:`stockcast.plans.stock_levels`."""

from stockcast.plans.shared_sql import (
    AS_OF,
    DEMAND_POSTINGS,
    POSTING_FIELDS,
    PRICED_LOTS,
)

_DAILY_MOVEMENTS = f"""
SELECT item_id, txn_date, sum(net)::BIGINT AS net_qty, sum(used)::BIGINT AS used
FROM (
    SELECT item_id, txn_date, qty AS net, 0 AS used FROM (SELECT DISTINCT {POSTING_FIELDS} FROM receipts)
    UNION ALL SELECT item_id, txn_date, -qty, qty FROM ({DEMAND_POSTINGS})
)
WHERE net IS NOT NULL AND txn_date <= {AS_OF} GROUP BY item_id, txn_date
"""

DAILY_STOCK_BALANCE = f"""
SELECT item_id, txn_date, net_qty,
    (on_hand + net_qty - sum(net_qty) OVER (PARTITION BY item_id ORDER BY txn_date DESC))::BIGINT AS closing_qty
FROM ({_DAILY_MOVEMENTS}) JOIN stock USING (item_id)
"""

STOCKOUT_SPELLS = f"""
WITH days AS (
    SELECT *, lead(txn_date) OVER item AS next_date, count(*) FILTER (closing_qty > 0) OVER item AS spell
    FROM ({DAILY_STOCK_BALANCE}) WINDOW item AS (PARTITION BY item_id ORDER BY txn_date)
)
SELECT item_id, min(txn_date) AS start_date, last(next_date ORDER BY txn_date) AS restocked_date,
    (coalesce(restocked_date, {AS_OF} + 1) - start_date)::INT AS days_out, min(closing_qty) AS lowest_qty
FROM days WHERE closing_qty <= 0 GROUP BY item_id, spell
"""

INVENTORY_TURNOVER = f"""
WITH moves AS (
    SELECT *, sum(net_qty) OVER (PARTITION BY item_id ORDER BY txn_date DESC) AS from_here FROM ({_DAILY_MOVEMENTS})
), days AS (
    SELECT item_id, on_hand, DATE '2021-01-01' + unnest(range(365))::INT AS day FROM stock
), levels AS (
    SELECT days.item_id, sum(greatest(on_hand - coalesce(from_here, 0), 0))::DOUBLE / 365 AS avg_stock
    FROM days ASOF LEFT JOIN moves ON days.item_id = moves.item_id AND day < txn_date GROUP BY days.item_id
), usage AS (SELECT item_id, sum(used)::BIGINT AS used FROM moves WHERE year(txn_date) = 2021 GROUP BY item_id)
SELECT item_id, coalesce(used, 0) AS demand, avg_stock, demand / nullif(avg_stock, 0) AS turnover,
    CASE WHEN demand > 0 THEN 365 * avg_stock / demand END AS days_of_supply
FROM levels LEFT JOIN usage USING (item_id)
"""

DEAD_STOCK = f"""
WITH issued AS (
    SELECT item_id, max(txn_date) AS last_issue_date FROM issues WHERE qty > 0 AND txn_date <= {AS_OF} GROUP BY item_id
), costs AS (
    SELECT item_id, last(actual_cost ORDER BY txn_date, seq) AS last_cost
    FROM ({PRICED_LOTS}) WHERE txn_date <= {AS_OF} GROUP BY item_id
)
SELECT item_id, on_hand, last_issue_date, ({AS_OF} - last_issue_date)::INT AS idle_days,
    last_cost, on_hand * last_cost AS stock_value
FROM stock LEFT JOIN issued USING (item_id) LEFT JOIN costs USING (item_id)
WHERE on_hand > 0 AND (last_issue_date IS NULL OR idle_days >= 365)
"""
