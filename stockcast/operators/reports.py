"""Build the purchasing report and split it by vendor."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from stockcast.config import ForecastConfig


def attach_profiles(items: DataFrame, *profiles: DataFrame) -> DataFrame:
    """Left join each profile on ``item_id``. Items missing from a profile get nulls in its columns, not zeros."""
    for profile in profiles:
        items = items.join(profile, "item_id", "left")
    return items


def purchasing_columns(cfg: ForecastConfig) -> list[str]:
    """Return the columns of the purchasing report, which shows the last two years, newest first."""
    recent_years = (cfg.last_year, cfg.last_year - 1)
    demand_cols = ["avg_demand", *(f"demand_{year}" for year in recent_years)]
    supply_cols = [
        "vendor_id",
        "avg_receipts",
        *(f"receipts_{year}" for year in recent_years),
    ]
    return [
        "item_id",
        "description",
        "quantity",
        *demand_cols,
        "issue_avg",
        "issue_max",
        "issue_min",
        *supply_cols,
    ]


def _matches_vendor_prefix(prefix: str) -> Column:
    return (
        col("vendor_id").ilike(prefix.replace("\\", "\\\\") + "%")
        if prefix
        else lit(True)
    )


def filter_by_vendor(df: DataFrame, prefix: str = "") -> DataFrame:
    """Keep rows whose ``vendor_id`` starts with the case-insensitive prefix, with ``%`` and ``_`` as wildcards.

    An empty prefix keeps every row, including those with a null vendor.
    """
    return df.filter(_matches_vendor_prefix(prefix))


def explode_vendor_sections(
    report: DataFrame, sections: Iterable[tuple[str, str]]
) -> DataFrame:
    """Explode each row into one row per ``section`` whose vendor prefix it matches, in a single pass over the report."""
    matched_sections = array(
        *[when(_matches_vendor_prefix(prefix), name) for name, prefix in sections]
    )
    return report.select(explode(matched_sections).alias("section"), "*").filter(
        "section IS NOT NULL"
    )
