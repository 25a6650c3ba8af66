"""DuckDB SQL fragments shared by the reference queries. All of the SQL assumes the default configuration."""

from __future__ import annotations

from stockcast.schemas import POSTING_SCHEMA

YEARS = range(2017, 2022)
AS_OF = "DATE '2022-02-15'"
POSTING_FIELDS = ", ".join(POSTING_SCHEMA.names)
IN_HISTORY = "year(txn_date) BETWEEN 2017 AND 2021"
IS_EXCLUDED = "upper(left(item_id, 3)) IN ('TST', 'LBL', 'LRS', 'BRP', 'CYL', 'ISS')"


def repeat_per_year(template: str, separator: str = ", ") -> str:
    """Format ``template`` with each history ``{year}`` and its 1-based index ``{x}``, and join the results."""
    return separator.join(
        template.format(year=year, x=x) for x, year in enumerate(YEARS, start=1)
    )


def rounded(expr: str, scale: int) -> str:
    """Return SQL that rounds a double to ``scale`` decimal places, half to even."""
    return f"(round_even(({expr}) * 1e{scale}, 0) / 1e{scale} + 0e0)"


DEMAND_YEARS = repeat_per_year("demand_{year}")
DEMAND_SUMS = repeat_per_year(
    "coalesce(sum(qty) FILTER (year(txn_date) = {year}), 0)::BIGINT AS demand_{year}"
)
ACTIVE_YEARS = "(" + repeat_per_year("(demand_{year} <> 0)::INT", " + ") + ")"

DEMAND_POSTINGS = f"SELECT {POSTING_FIELDS} FROM issues UNION SELECT {POSTING_FIELDS} FROM adjustments"

ISSUES_WITH_INVOICE_NO = """
SELECT *, CASE WHEN txn_comment IS NOT NULL THEN
    coalesce(try_cast(regexp_extract(substring(txn_comment, 11, 15), '^ *[+]?([0-9]+)', 1) AS BIGINT), 0)
END AS invoice_no
FROM issues
"""

AVAILABLE_STOCK = (
    "SELECT item_id, on_hand + on_order - committed_qty AS quantity FROM stock"
)

PRICED_LOTS = """
SELECT * FROM receipts WHERE item_id IS NOT NULL AND txn_date IS NOT NULL AND qty > 0 AND actual_cost IS NOT NULL
"""


def reported_items_sql(postings_sql: str) -> str:
    """Build a query for the active, non-excluded items in the item master, with yearly demand from ``postings_sql``."""
    return f"""
    SELECT * FROM item_master JOIN (SELECT item_id, {DEMAND_SUMS} FROM ({postings_sql}) GROUP BY item_id) USING (item_id)
    WHERE {ACTIVE_YEARS} > 0 AND NOT {IS_EXCLUDED}
    """


def fit_trend_sql(demand_sql: str) -> str:
    """Build a query that adds a least-squares fit, error statistics and forecast bounds to yearly demand rows."""
    return f"""
    SELECT *,
        {repeat_per_year("demand_{year}", " + ")} AS sum_y,
        {repeat_per_year("{x} * demand_{year}", " + ")} AS sum_xy,
        {repeat_per_year("demand_{year}::HUGEINT * demand_{year}", " + ")} AS squares,
        sum_xy::HUGEINT - 3 * sum_y AS tilt,
        5 * squares - sum_y::HUGEINT * sum_y AS spread,
        tilt::DOUBLE / 10 AS slope,
        (2 * sum_y - 3 * tilt)::DOUBLE / 10 AS intercept,
        (2 * spread - tilt * tilt)::DOUBLE / 10 AS sse,
        sqrt(sse / 3 / 10) AS se,
        (tilt * tilt)::DOUBLE / nullif(2 * spread, 0)::DOUBLE AS explained,
        {rounded("6 * slope + intercept", 2)} AS predicted,
        {rounded("6 * (slope + 0.978e0 * se) + intercept", 2)} AS forecast_upper,
        {rounded("6 * (slope - 0.978e0 * se) + intercept", 2)} AS forecast_lower
    FROM ({demand_sql})
    """


def covered(demand_sql: str) -> str:
    """Build the stock forecast query, including days of cover, from a query of yearly demand per item."""
    return f"""
    SELECT item_id, description, quantity,
        round_even(quantity / nullif(forecast_upper / 365, 0), 0)::BIGINT AS days_at_upper,
        round_even(quantity / nullif(forecast_lower / 365, 0), 0)::BIGINT AS days_at_lower,
        sum_y / 5 AS avg_demand, forecast_upper, forecast_lower,
        {rounded("sum_y / 5 + 1.638e0 * se", 2)} AS mean_upper,
        {rounded("sum_y / 5 - 1.638e0 * se", 2)} AS mean_lower,
        {DEMAND_YEARS}, slope, intercept, {rounded("explained", 4)} AS r2, {rounded("se", 2)} AS slope_se
    FROM ({fit_trend_sql(demand_sql)}) LEFT JOIN ({AVAILABLE_STOCK}) USING (item_id)
    """


FORECAST_ITEMS = reported_items_sql(DEMAND_POSTINGS)
FORECAST_FITS = fit_trend_sql(FORECAST_ITEMS)
