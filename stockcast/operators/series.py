"""Aggregate ledger postings into per-item demand series: yearly as columns, monthly as rows or arrays.

Every series starts with a partial aggregation, so even a heavily skewed item is reduced to one row per task
and period before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, sha2, to_json, unhex

from stockcast.config import ForecastConfig
from stockcast.functions.formulas import (
    with_columns,
    to_aliased_columns,
    rounded_ratio,
    total,
)
from stockcast.functions.text import starts_with_any
from stockcast.schemas import NUMBER, POSTING_SCHEMA


def union_demand_postings(issues: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Union issues and adjustments, deduplicating on all posting columns except ``seq``."""
    return (
        issues.selectExpr(*POSTING_SCHEMA.names)
        .union(adjustments.selectExpr(*POSTING_SCHEMA.names))
        .distinct()
    )


def posting_digest() -> Column:
    """Return a 32-byte SHA-256 hash of all posting columns except ``seq``. Adding zero normalizes ``-0.0`` to ``0.0``."""
    values = [
        col(field.name) + 0.0 if field.dataType == NUMBER else col(field.name)
        for field in POSTING_SCHEMA
    ]
    return unhex(sha2(to_json(array(*(value.cast("string") for value in values))), 256))


def filter_by_years(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter postings to a contiguous range of calendar years, adding ``txn_year`` if it is missing.

    The predicate uses the raw date so that it is pushed down to the Parquet scan. Tables already partitioned
    by ``txn_year`` also get partition pruning.
    """
    first_year, last_year = years[0], years[-1]
    filtered = ledger.filter(
        f"txn_date >= DATE '{first_year}-01-01' AND txn_date < DATE '{last_year + 1}-01-01'"
    )
    if "txn_year" in ledger.columns:
        return filtered.filter(f"txn_year BETWEEN {first_year} AND {last_year}")
    return with_columns(filtered, txn_year="year(txn_date)")


def aggregate_period_demand(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Sum the signed quantity per item and year, as ``demand``."""
    return (
        filter_by_years(ledger, years)
        .groupBy("item_id", "txn_year")
        .agg(*to_aliased_columns(demand="coalesce(sum(qty), 0)"))
    )


def aggregate_period_receipts(receipts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the quantity ``received`` and the number of ``receipts`` per item and year."""
    measures = to_aliased_columns(received="coalesce(sum(qty), 0)", receipts="count(*)")
    return (
        filter_by_years(receipts, years).groupBy("item_id", "txn_year").agg(*measures)
    )


def yearly_sum_exprs(
    years: Sequence[int], measures: Mapping[str, str]
) -> dict[str, str]:
    """Return aggregate expressions named ``<measure>_<year>`` that sum each measure by ``txn_year``, defaulting to 0."""
    return {
        f"{measure}_{year}": f"coalesce(sum(IF(txn_year = {year}, {expr}, NULL)), 0)"
        for measure, expr in measures.items()
        for year in years
    }


def pivot_by_year(
    df: DataFrame,
    years: Sequence[int],
    measures: Mapping[str, str],
    keys: Sequence[str] = ("item_id",),
) -> DataFrame:
    """Pivot to one row per key and one column per measure and year, using one shuffle where ``pivot`` needs two."""
    return df.groupBy(*keys).agg(
        *to_aliased_columns(**yearly_sum_exprs(years, measures))
    )


def filter_item_movements(ledger: DataFrame) -> DataFrame:
    """Keep postings with a non-null item and a non-zero quantity, since only those affect item totals."""
    return ledger.filter("item_id IS NOT NULL AND qty != 0")


def pivot_yearly_demand(
    ledger: DataFrame, years: Sequence[int], keys: Sequence[str] = ("item_id",)
) -> DataFrame:
    """Return one row per key (item by default), with each year's signed quantity as ``demand_<year>``."""
    return pivot_by_year(
        filter_by_years(filter_item_movements(ledger), years),
        years,
        {"demand": "qty"},
        keys,
    )


def zero_fill_series(items: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join items to their totals, filling missing values with 0. Totals for unknown items are dropped."""
    fill_exprs = {
        name: f"coalesce({name}, 0)" for name in totals.columns if name != "item_id"
    }
    return with_columns(items.join(totals, "item_id", "left"), **fill_exprs)


def any_nonzero(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if any of the columns is non-zero."""
    return "(" + " OR ".join(f"{column} != 0" for column in columns) + ")"


def filter_active_items(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with at least one non-zero yearly total, even if the totals net to zero across years."""
    return series.filter(any_nonzero(columns))


def exclude_prefixes(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Drop rows whose ``item_id`` is null or starts with one of the prefixes, ignoring case."""
    return df.filter(~starts_with_any("item_id", prefixes))


def select_reportable_series(
    items: DataFrame, totals: DataFrame, measure: str, cfg: ForecastConfig
) -> DataFrame:
    """Return the known, non-excluded, active items that forecasts and reports cover, joined to their totals."""
    return exclude_prefixes(items, cfg.excluded_prefixes).join(
        filter_active_items(totals, cfg.columns(measure)), "item_id"
    )


def add_period_average(
    series: DataFrame, measure: str, cfg: ForecastConfig
) -> DataFrame:
    """Add ``avg_<measure>``, the mean over all years including empty ones, rounded to 2 decimal places."""
    mean = rounded_ratio(total(cfg.columns(measure)), str(cfg.n_periods), 2)
    return with_columns(series, **{f"avg_{measure}": mean})


def aggregate_monthly_totals(ledger: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Compute each item's non-zero monthly totals ``y``, with ``x`` as the 1-based month index within the history."""
    month_index = to_aliased_columns(
        x=f"(txn_year - {cfg.first_year}) * 12 + month(txn_date)"
    )
    postings = filter_by_years(filter_item_movements(ledger), cfg.years)
    return (
        postings.groupBy("item_id", *month_index)
        .agg(*to_aliased_columns(y="sum(qty)"))
        .filter("y != 0")
    )


def build_monthly_series(
    ledger: DataFrame, cfg: ForecastConfig, **extra_aggs: str
) -> DataFrame:
    """Return one row per item with a non-zero month, with all its monthly totals in order as the array ``series``.

    ``extra_aggs`` are additional aggregates over the monthly ``x`` and ``y``. The narrow monthly rows are
    repartitioned by item first so that the wide rows are never shuffled.
    """
    month_exprs = ", ".join(
        f"double(sum(IF(x = {x}, y, 0)))" for x in range(1, cfg.n_months + 1)
    )
    by_item = (
        aggregate_monthly_totals(ledger, cfg).repartition("item_id").groupBy("item_id")
    )
    return by_item.agg(
        *to_aliased_columns(series=f"array({month_exprs})", **extra_aggs)
    )
