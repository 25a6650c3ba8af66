"""DuckDB SQL reference queries for :mod:`stockcast.plans.costing`."""

from stockcast.plans.shared_sql import AS_OF, PRICED_LOTS

_VALID_ISSUES = "SELECT * FROM issues WHERE item_id IS NOT NULL AND txn_date IS NOT NULL AND qty > 0"

STOCK_AGING = f"""
WITH lots AS (
    SELECT item_id, actual_cost, {AS_OF} - txn_date AS age,
        least(qty, on_hand + qty - sum(qty) OVER (PARTITION BY item_id ORDER BY txn_date DESC, seq DESC))::BIGINT
            AS units
    FROM ({PRICED_LOTS}) JOIN stock USING (item_id) WHERE txn_date <= {AS_OF} QUALIFY units > 0
)
SELECT item_id,
    CASE WHEN age <= 90 THEN '0-90' WHEN age <= 365 THEN '91-365'
         WHEN age <= 730 THEN '366-730' ELSE '731+' END AS age_band,
    sum(units)::BIGINT AS band_qty, sum(units * actual_cost) AS band_value
FROM lots GROUP BY ALL
UNION ALL
SELECT item_id, 'unknown', (on_hand - coalesce(sum(units), 0))::BIGINT AS untraced, NULL
FROM stock LEFT JOIN lots USING (item_id) GROUP BY item_id, on_hand HAVING untraced > 0
"""

FIFO_ISSUE_COSTS = f"""
WITH goods_out AS (
    SELECT *, (sum(qty) OVER (PARTITION BY item_id ORDER BY txn_date, seq))::BIGINT AS stop FROM ({_VALID_ISSUES})
), goods_in AS (
    SELECT *, (sum(qty) OVER (PARTITION BY item_id ORDER BY txn_date, seq))::BIGINT AS stop FROM ({PRICED_LOTS})
), draws AS (
    SELECT o.seq, o.item_id, o.qty, i.actual_cost,
        IF(i.seq IS NULL, NULL, least(o.stop, i.stop) - greatest(o.stop - o.qty, i.stop - i.qty)) AS units
    FROM goods_out o
    LEFT JOIN goods_in i ON i.item_id = o.item_id AND i.stop - i.qty < o.stop AND o.stop - o.qty < i.stop
)
SELECT seq, item_id, qty, coalesce(sum(units), 0)::BIGINT AS covered_qty, count(units) AS lot_count,
    coalesce(sum(units * actual_cost), 0) AS fifo_cost
FROM draws GROUP BY seq, item_id, qty
"""

MOVING_AVERAGE_COST = f"""
WITH events AS (
    SELECT item_id, txn_date, 0 AS side, seq, qty AS units, actual_cost AS cost FROM ({PRICED_LOTS})
    UNION ALL SELECT item_id, txn_date, 1, seq, -qty, NULL FROM ({_VALID_ISSUES})
), replayed AS (
    SELECT item_id, list_reduce(
        list(struct_pack(units, cost) ORDER BY txn_date, side, seq),
        lambda held, event: struct_pack(
            units := greatest(held.units + event.units, 0),
            cost := IF(event.units < 0, held.cost,
                       (held.units * held.cost + event.units * event.cost) / (held.units + event.units))),
        struct_pack(units := 0::BIGINT, cost := 0e0)) AS held
    FROM events GROUP BY item_id HAVING min(side) = 0
)
SELECT item_id, held.units AS final_units, held.cost AS avg_cost, held.units * held.cost AS stock_value FROM replayed
"""

ISSUE_MARGINS = f"""
WITH costs AS (SELECT item_id, txn_date, arg_max(actual_cost, seq) AS unit_cost FROM ({PRICED_LOTS}) GROUP BY ALL),
sold AS (
    FROM issues WHERE item_id IS NOT NULL AND txn_date IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL
)
SELECT item_id, year(txn_date)::INT AS txn_year, count(unit_cost) AS costed_rows,
    count(*) - count(unit_cost) AS uncosted_rows,
    coalesce(sum(qty * unit_price) FILTER (unit_cost IS NOT NULL), 0) AS revenue,
    coalesce(sum(qty * unit_cost), 0) AS replacement_cost, revenue - replacement_cost AS margin
FROM sold ASOF LEFT JOIN costs USING (item_id, txn_date) GROUP BY item_id, txn_year
"""
