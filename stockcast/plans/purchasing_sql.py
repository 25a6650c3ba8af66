"""DuckDB SQL reference queries for :mod:`stockcast.plans.purchasing`."""

from stockcast.plans.forecasts_sql import STOCK_FORECAST
from stockcast.plans.shared_sql import (
    AVAILABLE_STOCK,
    IS_EXCLUDED,
    IN_HISTORY,
    PRICED_LOTS,
)

_LAST_COSTS = f"SELECT item_id, last(actual_cost ORDER BY txn_date, seq) AS last_cost FROM ({PRICED_LOTS}) GROUP BY ALL"

REORDER_LIST = f"""
SELECT item_id, vendor_id, quantity, forecast_upper,
    ceil(greatest(forecast_upper, 0) - coalesce(quantity, 0))::BIGINT AS order_qty,
    last_cost, order_qty * last_cost AS order_value
FROM ({STOCK_FORECAST}) JOIN item_master USING (item_id) LEFT JOIN ({_LAST_COSTS}) USING (item_id)
WHERE order_qty > 0
"""

SAFETY_STOCK_LEVELS = f"""
WITH days AS (
    SELECT item_id, sum(qty) AS y FROM issues
    WHERE item_id IS NOT NULL AND year(txn_date) = 2021 GROUP BY item_id, txn_date HAVING sum(qty) <> 0
), items AS (
    SELECT item_id, sum(y)::DOUBLE / 365 AS daily_mean,
        sqrt((365 * sum(y * y) - sum(y) * sum(y))::DOUBLE / 365 / 365) AS daily_sd
    FROM days GROUP BY item_id
)
SELECT item_id, daily_mean, daily_sd, 1.645e0 * daily_sd * sqrt(30) AS safety_stock,
    30 * daily_mean + safety_stock AS reorder_point, quantity, quantity < reorder_point AS below_reorder_point
FROM items LEFT JOIN ({AVAILABLE_STOCK}) USING (item_id)
"""

VENDOR_SPEND = """
WITH years AS (
    SELECT vendor_id, year(txn_date)::INT AS txn_year, count(*) AS receipt_rows, count(DISTINCT item_id) AS item_count,
        sum(qty * actual_cost) AS spend
    FROM receipts LEFT JOIN item_master USING (item_id)
    WHERE txn_date IS NOT NULL AND qty IS NOT NULL AND actual_cost IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.spend / nullif(sum(this.spend) OVER (PARTITION BY this.txn_year), 0) AS spend_share,
    prior.spend AS prior_spend, this.spend - prior.spend AS spend_change
FROM years this
LEFT JOIN years prior ON prior.vendor_id IS NOT DISTINCT FROM this.vendor_id AND prior.txn_year = this.txn_year - 1
"""

RECEIPT_INTERVALS = """
WITH deliveries AS (
    SELECT item_id, txn_date, sum(qty) AS qty,
        txn_date - lag(txn_date) OVER (PARTITION BY item_id ORDER BY txn_date) AS gap
    FROM receipts WHERE item_id IS NOT NULL AND txn_date IS NOT NULL AND qty > 0 GROUP BY item_id, txn_date
)
SELECT item_id, count(*) AS deliveries, min(txn_date) AS first_date, max(txn_date) AS last_date,
    sum(qty)::DOUBLE / count(*) AS avg_delivery_qty, sum(gap)::DOUBLE / count(gap) AS avg_gap_days,
    median(gap::DOUBLE) AS median_gap_days, max(gap)::INT AS max_gap_days
FROM deliveries GROUP BY item_id
"""

PURCHASE_COST_TREND = f"""
SELECT item_id, count(*) AS receipt_rows, avg(actual_cost) AS avg_cost,
    regr_slope(actual_cost, x) AS cost_change_per_year, regr_intercept(actual_cost, x) AS predicted_cost
FROM (SELECT *, (txn_date - DATE '2022-07-01') / 365 AS x FROM ({PRICED_LOTS}) WHERE {IN_HISTORY})
GROUP BY item_id HAVING count(DISTINCT txn_date) >= 3
"""

ABC_CLASSES = """
WITH items AS (
    SELECT item_id, sum(round(cumulative_cost * 100)::BIGINT)::BIGINT AS usage_cents
    FROM issues WHERE item_id IS NOT NULL AND year(txn_date) = 2021 GROUP BY item_id HAVING usage_cents > 0
), ranked AS (
    SELECT *, row_number() OVER best AS value_rank,
        sum(usage_cents) OVER best AS so_far, sum(usage_cents) OVER () AS whole
    FROM items WINDOW best AS (ORDER BY usage_cents DESC, item_id)
)
SELECT item_id, usage_cents, value_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (so_far - usage_cents) < 80 * whole THEN 'A'
         WHEN 100 * (so_far - usage_cents) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

EXCESS_STOCK = f"""
SELECT item_id, vendor_id, quantity, forecast_upper,
    floor(quantity - 2 * greatest(forecast_upper, 0))::BIGINT AS excess_qty,
    greatest(least(excess_qty, on_order), 0) AS cancellable_qty, excess_qty * last_cost AS excess_value
FROM (
    SELECT item_id, vendor_id, on_order, on_hand + on_order - committed_qty AS quantity,
        coalesce(forecast_upper, 0) AS forecast_upper
    FROM item_master JOIN stock USING (item_id) LEFT JOIN ({STOCK_FORECAST}) USING (item_id)
    WHERE NOT {IS_EXCLUDED}
) LEFT JOIN ({_LAST_COSTS}) USING (item_id)
WHERE excess_qty > 0
"""
