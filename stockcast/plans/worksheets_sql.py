"""DuckDB reference queries for :mod:`stockcast.plans.worksheets`."""

from stockcast.plans import audits_sql, exports_sql, shared_sql
from stockcast.plans.forecasts_sql import REGRESSION_DIAGNOSTICS, STOCK_FORECAST
from stockcast.plans.reports_sql import ISSUE_SIZE_PROFILE, YEARLY_RECEIPTS
from stockcast.plans.shared_sql import (
    ACTIVE_YEARS,
    DEMAND_SUMS,
    DEMAND_YEARS,
    IS_EXCLUDED,
    FORECAST_FITS,
    IN_HISTORY,
    ISSUES_WITH_INVOICE_NO,
)

ALL_POSTINGS = audits_sql.ALL_POSTINGS

LEDGER_SIZES = audits_sql.LEDGER_SIZES

LEDGER_TAILS = exports_sql.LEDGER_TAILS

LEDGER_BY_YEAR = "SELECT * FROM issues"

DEMAND_POSTINGS = shared_sql.DEMAND_POSTINGS

ISSUES_IN_HISTORY = (
    f"SELECT *, year(txn_date)::INT AS txn_year FROM issues WHERE {IN_HISTORY}"
)

QUOTED_INVOICES = f"SELECT seq, txn_comment, invoice_no FROM ({ISSUES_WITH_INVOICE_NO})"

DEMAND_PER_YEAR = f"""
SELECT item_id, year(txn_date)::INT AS txn_year, coalesce(sum(qty), 0)::BIGINT AS demand
FROM ({DEMAND_POSTINGS}) WHERE {IN_HISTORY} GROUP BY ALL
"""

RECEIPTS_PER_YEAR = f"""
SELECT item_id, year(txn_date)::INT AS txn_year, coalesce(sum(qty), 0)::BIGINT AS received, count(*) AS receipts
FROM receipts WHERE {IN_HISTORY} GROUP BY ALL
"""

DEMAND_BY_ITEM = f"""
SELECT item_id, {DEMAND_SUMS} FROM ({DEMAND_POSTINGS})
WHERE item_id IS NOT NULL AND qty <> 0 AND {IN_HISTORY} GROUP BY item_id
"""

CATALOGUE_DEMAND = f"""
SELECT item_id, description, vendor_id, vendor_name, {DEMAND_SUMS}
FROM item_master LEFT JOIN ({DEMAND_POSTINGS}) USING (item_id) GROUP BY ALL
"""

ITEMS_WITH_DEMAND = f"SELECT * FROM ({CATALOGUE_DEMAND}) WHERE {ACTIVE_YEARS} > 0"

REPORTABLE_ITEMS = f"SELECT * FROM item_master WHERE NOT {IS_EXCLUDED}"

VENDOR_ITEMS = "SELECT * FROM item_master WHERE vendor_id ILIKE 'RFD%'"

ITEM_PROFILES = f"""
SELECT * EXCLUDE (issue_count) FROM (SELECT item_id FROM item_master)
LEFT JOIN ({YEARLY_RECEIPTS}) USING (item_id) LEFT JOIN ({ISSUE_SIZE_PROFILE}) USING (item_id)
"""

AVAILABLE_STOCK = shared_sql.AVAILABLE_STOCK

STOCK_BESIDE_DEMAND = (
    f"SELECT item_id, {DEMAND_YEARS}, quantity FROM ({STOCK_FORECAST})"
)

MEAN_DEMAND = f"SELECT item_id, {DEMAND_YEARS}, avg_demand FROM ({STOCK_FORECAST})"

TREND_SUMS = f"""
SELECT item_id, 15::BIGINT AS sum_x, 55::BIGINT AS sum_xx, sum_y, sum_xy, sum_yy FROM ({REGRESSION_DIAGNOSTICS})
"""

TREND_SPREADS = (
    f"SELECT item_id, 10e0 AS ss_xx, ss_xy, ss_yy FROM ({REGRESSION_DIAGNOSTICS})"
)

TREND_LINES = f"SELECT item_id, slope, intercept FROM ({FORECAST_FITS})"

TREND_RESIDUALS = f"SELECT item_id, sse, residual_se FROM ({REGRESSION_DIAGNOSTICS})"

SLOPE_ERRORS = f"SELECT item_id, slope, se AS slope_se FROM ({FORECAST_FITS})"

TREND_QUALITY = f"""
SELECT item_id, spread::DOUBLE / 5 AS ss_yy, sse, {shared_sql.rounded("explained", 4)} AS r2 FROM ({FORECAST_FITS})
"""

DEMAND_BOUNDS = (
    f"SELECT item_id, predicted, forecast_upper, forecast_lower FROM ({FORECAST_FITS})"
)

MEAN_DEMAND_BAND = (
    f"SELECT item_id, avg_demand, mean_upper, mean_lower FROM ({STOCK_FORECAST})"
)

STOCK_COVER = f"""
SELECT item_id, forecast_upper / 365 AS daily_upper, forecast_lower / 365 AS daily_lower,
    quantity, days_at_upper, days_at_lower
FROM ({STOCK_FORECAST})
"""

DAILY_RATES = f"SELECT item_id, daily_upper, daily_lower FROM ({STOCK_COVER})"
