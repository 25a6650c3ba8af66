"""DuckDB reference queries for the exact results of :mod:`stockcast.plans.scenarios`."""

from stockcast.plans.backtests_sql import FORECAST_BACKTEST

# ``due`` holds the quantity scheduled to arrive on each of the next 30 days.
REPLENISHMENT_REPLAY = f"""
WITH RECURSIVE daily AS MATERIALIZED (
    SELECT item_id, dayofyear(txn_date) - 1 AS days_done, sum(qty)::BIGINT AS qty
    FROM issues WHERE year(txn_date) = 2021 AND qty > 0 GROUP BY ALL
), replay AS (
    SELECT item_id, ceil(30 * greatest(forecast_upper, 0) / 365)::BIGINT AS reorder_point,
        ceil(90 * greatest(forecast_upper, 0) / 365)::BIGINT AS target_level, 0 AS days_done,
        0::BIGINT AS wanted, 0::BIGINT AS served, target_level AS closing, list_resize([]::BIGINT[], 30, 0) AS due
    FROM ({FORECAST_BACKTEST}) WHERE forecast_year = 2021
    UNION ALL
    SELECT item_id, reorder_point, target_level, days_done + 1, asked, given, closing + due[1] - given,
        list_append(due[2:], IF(covered <= reorder_point, target_level - covered, 0))
    FROM (
        SELECT replay.*, coalesce(qty, 0) AS asked, least(asked, closing + due[1]) AS given,
            closing + list_sum(due)::BIGINT - given AS covered
        FROM replay LEFT JOIN daily USING (item_id, days_done) WHERE days_done < 365
    )
)
SELECT item_id, reorder_point, target_level, sum(wanted)::BIGINT AS demand_qty,
    sum(wanted - served)::BIGINT AS lost_qty, count_if(due[30] > 0)::INT AS order_count, avg(closing) AS avg_stock,
    sum(served) / nullif(sum(wanted), 0) AS fill_rate
FROM replay WHERE days_done > 0 GROUP BY item_id, reorder_point, target_level
"""
