"""DuckDB SQL reference queries for the :mod:`stockcast.plans.monthly` jobs that have a closed form."""

from stockcast.plans.shared_sql import IN_HISTORY

_MONTHLY_CTES = f"""
WITH RECURSIVE months AS (
    SELECT item_id, (year(txn_date) - 2017) * 12 + month(txn_date) AS x, sum(qty) AS y
    FROM issues WHERE item_id IS NOT NULL AND {IN_HISTORY} GROUP BY ALL HAVING sum(qty) <> 0
), points AS MATERIALIZED (
    SELECT item_id, x, coalesce(y, 0) AS y
    FROM (SELECT item_id, unnest(range(1, 61)) AS x FROM (SELECT DISTINCT item_id FROM months))
    LEFT JOIN months USING (item_id, x)
)
"""

MONTHLY_TREND = f"""
{_MONTHLY_CTES}, sums AS (
    SELECT item_id, count(*) FILTER (y <> 0)::INT AS active_months,
        60 * sum(x * x) - sum(x) * sum(x) AS xx, 60 * sum(x * y) - sum(x) * sum(y) AS xy,
        60 * sum(y * y) - sum(y) * sum(y) AS yy, sum(x * x) * sum(y) - sum(x) * sum(x * y) AS height
    FROM points GROUP BY item_id
)
SELECT item_id, active_months, xy::DOUBLE / xx::DOUBLE AS slope, height::DOUBLE / xx::DOUBLE AS intercept,
    (xy * xy)::DOUBLE / nullif(xx * yy, 0)::DOUBLE AS r2,
    sqrt((xx * yy - xy * xy)::DOUBLE / (60 * xx)::DOUBLE / 58 / (xx::DOUBLE / 60)) AS slope_se,
    798 * slope + 12 * intercept AS next_year_demand
FROM sums
"""

SEASONAL_FORECAST = f"""
{_MONTHLY_CTES}, calendar AS (
    SELECT item_id, (x - 1) % 12 + 1 AS m, sum(x) AS sum_x, sum(y) AS sum_y,
        5 * sum(x * y) - sum(x) * sum(y) AS xy, 5 * sum(x * x) - sum(x) * sum(x) AS xx
    FROM points GROUP BY ALL
), fits AS (
    SELECT *, sum(xy) OVER item AS rise, sum(xx) OVER item AS run, sum_y * run - rise * sum_x AS scaled_constant
    FROM calendar WINDOW item AS (PARTITION BY item_id)
)
SELECT item_id, make_date(2022, m, 1) AS forecast_month, rise::DOUBLE / run::DOUBLE AS slope,
    (12 * scaled_constant - sum(scaled_constant) OVER (PARTITION BY item_id))::DOUBLE / (60 * run)::DOUBLE
        AS seasonal_effect,
    (5 * rise * (60 + m) + scaled_constant)::DOUBLE / (5 * run)::DOUBLE AS predicted
FROM fits
"""

DEMAND_PATTERNS = f"""
{_MONTHLY_CTES}, sums AS (
    SELECT item_id, count(*)::INT AS n, count(*) * sum(y * y) - sum(y) * sum(y) AS spread, sum(y) * sum(y) AS scale
    FROM months WHERE y > 0 GROUP BY item_id
)
SELECT item_id, n AS demand_months, 60 / n AS avg_interval, spread::DOUBLE / scale::DOUBLE AS cv2,
    CASE WHEN avg_interval < 1.32 AND 100 * spread < 49 * scale THEN 'smooth' WHEN avg_interval < 1.32 THEN 'erratic'
         WHEN 100 * spread < 49 * scale THEN 'intermittent' ELSE 'lumpy' END AS pattern_name
FROM sums
"""

SMOOTHED_FORECAST = f"""
{_MONTHLY_CTES}, states AS (
    SELECT item_id, 1::BIGINT AS x, sum(y)::DOUBLE / 12 AS level, 0e0 AS trend, 0e0 AS misses
    FROM points WHERE x <= 12 GROUP BY item_id
    UNION ALL
    SELECT item_id, x + 1, new_level, 0.1e0 * (new_level - level) + 0.9e0 * trend, misses + miss * miss
    FROM (
        SELECT *, 0.2e0 * y::DOUBLE + 0.8e0 * (level + trend) AS new_level, y::DOUBLE - (level + trend) AS miss
        FROM states JOIN points USING (item_id, x)
    )
)
SELECT item_id, level AS final_level, trend AS final_trend, 12 * level + 78 * trend AS next_year_demand,
    sqrt(misses / 60) AS rmse
FROM states WHERE x = 61
"""

INTERMITTENT_FORECAST = f"""
{_MONTHLY_CTES}, demands AS MATERIALIZED (
    SELECT item_id, y::DOUBLE AS y, (x - lag(x, 1, 0) OVER item)::DOUBLE AS wait, row_number() OVER item AS turn
    FROM months WHERE y > 0 WINDOW item AS (PARTITION BY item_id ORDER BY x)
), states AS (
    SELECT item_id, turn + 1 AS turn, y AS size, wait AS gap FROM demands WHERE turn = 1
    UNION ALL
    SELECT item_id, turn + 1, 0.9e0 * size + 0.1e0 * y, 0.9e0 * gap + 0.1e0 * wait
    FROM states JOIN demands USING (item_id, turn)
)
SELECT item_id, (turn - 1)::INT AS demand_months, size AS smoothed_size, gap AS smoothed_interval,
    12 * size / gap AS next_year_demand
FROM states QUALIFY turn = max(turn) OVER (PARTITION BY item_id)
"""
