"""DuckDB SQL reference queries for :mod:`stockcast.plans.forecasts`."""

from stockcast.plans.shared_sql import (
    ACTIVE_YEARS,
    AS_OF,
    DEMAND_POSTINGS,
    DEMAND_SUMS,
    DEMAND_YEARS,
    IS_EXCLUDED,
    FORECAST_FITS,
    FORECAST_ITEMS,
    covered,
    fit_trend_sql,
    repeat_per_year,
)

STOCK_FORECAST = covered(FORECAST_ITEMS)

REGRESSION_DIAGNOSTICS = f"""
SELECT item_id, sum_y, sum_xy, squares::DOUBLE AS sum_yy, spread::DOUBLE / 5 AS ss_yy, tilt::DOUBLE AS ss_xy, sse,
    sqrt(sse / 3) AS residual_se, se AS slope_se, slope / nullif(se, 0) AS t_stat
FROM ({FORECAST_FITS})
"""

FORECAST_COVERAGE = f"""
WITH ids AS (
    SELECT item_id FROM issues UNION SELECT item_id FROM adjustments
    UNION SELECT item_id FROM item_master UNION SELECT item_id FROM stock
), demand AS (
    SELECT item_id, {DEMAND_SUMS} FROM ids LEFT JOIN ({DEMAND_POSTINGS}) USING (item_id)
    WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id,
    CASE WHEN item_id NOT IN (SELECT item_id FROM item_master) THEN 'unknown_item'
         WHEN {IS_EXCLUDED} THEN 'excluded_prefix'
         WHEN {ACTIVE_YEARS} = 0 THEN 'no_demand'
         WHEN item_id NOT IN (SELECT item_id FROM stock) THEN 'no_stock'
         ELSE 'covered' END AS outcome,
    {ACTIVE_YEARS} AS active_years, {repeat_per_year("demand_{year}", " + ")} AS total_demand
FROM demand
"""

STOCK_PROJECTION = f"""
SELECT item_id, days_ahead, quantity,
    greatest(forecast_upper, 0) * days_ahead / 365 AS usage_at_upper,
    greatest(forecast_lower, 0) * days_ahead / 365 AS usage_at_lower,
    quantity - usage_at_upper AS stock_at_upper, quantity - usage_at_lower AS stock_at_lower
FROM (SELECT *, unnest([30, 90, 180, 365]) AS days_ahead FROM ({STOCK_FORECAST}) WHERE quantity IS NOT NULL)
"""

FORECAST_PREDICTION_INTERVALS = f"""
WITH future AS (
    SELECT item_id, x, intercept + slope * x AS centre,
        1.638e0 * sqrt(sse / 3) * sqrt(1.2e0 + (x - 3) ** 2 / 10) AS margin
    FROM (SELECT *, unnest([6, 7, 8]) AS x FROM ({FORECAST_FITS}))
)
SELECT item_id, 2016 + x AS forecast_year, centre AS predicted,
    centre - margin AS interval_lower, centre + margin AS interval_upper
FROM future
"""

_VENDOR_SUMS = "count(*) AS item_count, " + repeat_per_year(
    "sum(demand_{year})::BIGINT AS demand_{year}"
)
_VENDOR_DEMAND = f"""
WITH items AS ({FORECAST_ITEMS})
SELECT false AS is_total, vendor_id, {_VENDOR_SUMS} FROM items GROUP BY vendor_id
UNION ALL SELECT true, NULL, {_VENDOR_SUMS} FROM items HAVING count(*) > 0
"""

VENDOR_FORECAST_ROLLUP = f"""
SELECT is_total, vendor_id, item_count, {DEMAND_YEARS}, slope, predicted, forecast_upper, forecast_lower
FROM ({fit_trend_sql(_VENDOR_DEMAND)})
"""

FORECAST_TRACKING = f"""
WITH this_year AS (
    SELECT item_id, sum(qty)::BIGINT AS used FROM ({DEMAND_POSTINGS})
    WHERE txn_date BETWEEN DATE '2022-01-01' AND {AS_OF} GROUP BY item_id
)
SELECT item_id, coalesce(used, 0) AS demand_to_date,
    greatest(forecast_lower, 0) / 365 * 46 AS expected_lower, greatest(forecast_upper, 0) / 365 * 46 AS expected_upper,
    CASE WHEN demand_to_date > ceil(expected_upper) THEN 'above'
         WHEN demand_to_date < floor(expected_lower) THEN 'below' ELSE 'within' END AS pace
FROM ({FORECAST_FITS}) LEFT JOIN this_year USING (item_id)
"""
