"""DuckDB SQL reference queries for :mod:`stockcast.plans.backtests`."""

from stockcast.plans.shared_sql import ACTIVE_YEARS, fit_trend_sql, repeat_per_year

# Alias the five years before each forecast year to the standard history columns to reuse the trend SQL.
_BACKTEST_FITS = fit_trend_sql(f"""
SELECT * FROM (
    SELECT item_id, forecast_year, coalesce(sum(qty) FILTER (year(txn_date) = forecast_year), 0)::BIGINT AS actual,
        {repeat_per_year("coalesce(sum(qty) FILTER (year(txn_date) = forecast_year - 6 + {x}), 0)::BIGINT AS demand_{year}")}
    FROM (SELECT *, unnest([2020, 2021]) AS forecast_year FROM issues WHERE item_id IS NOT NULL)
    GROUP BY item_id, forecast_year
) WHERE {ACTIVE_YEARS} > 0
""")

FORECAST_BACKTEST = f"""
SELECT item_id, forecast_year, predicted, forecast_upper, forecast_lower, actual,
    actual BETWEEN forecast_lower AND forecast_upper AS within_bounds
FROM ({_BACKTEST_FITS})
"""

FORECAST_METHOD_SCORES = f"""
SELECT forecast_year, active_years, method_name, count(*) AS item_count,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM (
    SELECT forecast_year, {ACTIVE_YEARS} AS active_years, unnest(['trend', 'mean', 'last_year']) AS method_name,
        unnest([6 * slope + intercept, sum_y / 5, demand_2021]) - actual AS miss
    FROM ({_BACKTEST_FITS})
)
GROUP BY forecast_year, active_years, method_name
"""
