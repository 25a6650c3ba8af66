"""Data quality checks on the stored ledgers, for errors that distort a forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.functions.text import normalize_id
from stockcast.operators.anchors import ledger_count, ledger_tail
from stockcast.operators.grouping import aggregate_duplicates
from stockcast.operators.joins import skew_join
from stockcast.operators.repairs import find_unambiguous_ids
from stockcast.operators.running import add_running_totals
from stockcast.operators.series import filter_item_movements
from stockcast.schemas import LEDGERS, POSTING_SCHEMA, POSTING_DEDUP_KEYS
from stockcast.sources.paths import materialize
from stockcast.sources.warehouse import WarehouseLike, open_warehouse, union_ledgers


def ledger_status(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return each ledger's row count and last stored row, from which the next incremental load resumes."""
    warehouse = open_warehouse(spark, data_dir)
    ledgers = {name: warehouse.scan(name) for name in LEDGERS}
    counts = union_ledgers({name: ledger_count(df) for name, df in ledgers.items()})
    tails = union_ledgers({name: ledger_tail(df) for name, df in ledgers.items()})
    broadcast_tails = broadcast(
        tails.selectExpr("ledger", "seq AS tail_seq", *POSTING_DEDUP_KEYS)
    )
    return counts.join(broadcast_tails, "ledger", "left")


def yearly_item_activity(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Compute each ledger's signed quantity and posting count per item and year, over the full history."""
    postings = open_warehouse(spark, data_dir).postings.filter(
        "item_id IS NOT NULL AND txn_date IS NOT NULL"
    )
    totals = to_aliased_columns(
        issued_qty="coalesce(sum(IF(ledger = 'issues', qty, 0)), 0)",
        issue_rows="count_if(ledger = 'issues')",
        received_qty="coalesce(sum(IF(ledger = 'receipts', qty, 0)), 0)",
        receipt_rows="count_if(ledger = 'receipts')",
        adjusted_qty="coalesce(sum(IF(ledger = 'adjustments', qty, 0)), 0)",
        adjustment_rows="count_if(ledger = 'adjustments')",
    )
    return postings.groupBy(
        "item_id", *to_aliased_columns(txn_year="year(txn_date)")
    ).agg(*totals)


def stock_reconciliation(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return stock snapshot counters that do not match the ledgers, which suggests missing or duplicate loads."""
    warehouse = open_warehouse(spark, data_dir)
    as_of = cfg.as_of
    periods = {
        "mtd": (as_of.replace(day=1), as_of),
        "ytd": (date(as_of.year, 1, 1), as_of),
        "prior": (date(as_of.year - 1, 1, 1), date(as_of.year - 1, 12, 31)),
    }
    period_filters = {
        name: f"txn_date BETWEEN DATE '{start}' AND DATE '{end}'"
        for name, (start, end) in periods.items()
    }
    counters = {
        f"{period}_{suffix}": f"sum(IF(ledger = '{ledger}' AND {period_filters[period]}, qty, 0))"
        for period in periods
        for ledger, suffix in (
            ("receipts", "receipts"),
            ("issues", "issues"),
            ("adjustments", "adjust"),
        )
    }
    recent_postings = filter_item_movements(
        warehouse.postings_of([as_of.year - 1, as_of.year])
    )
    ledger_totals = recent_postings.groupBy("item_id").agg(
        *to_aliased_columns(
            **{f"posted_{name}": expr for name, expr in counters.items()}
        )
    )
    stack_args = ", ".join(
        f"'{name}', {name}, coalesce(posted_{name}, 0)" for name in counters
    )
    unpivoted = warehouse.stock.join(ledger_totals, "item_id", "left").selectExpr(
        "item_id",
        f"stack({len(counters)}, {stack_args}) AS (counter_name, stock_qty, ledger_qty)",
    )
    return with_columns(unpivoted, difference="stock_qty - ledger_qty").filter(
        "difference != 0"
    )


def ledger_quality_audit(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Count duplicate postings, nulls, negative quantities and unknown or mistyped items per ledger and year.

    An unknown ID counts as mistyped if it matches the item master when case and surrounding spaces are ignored.
    """
    warehouse = open_warehouse(spark, data_dir)
    deduplicated = aggregate_duplicates(
        warehouse.postings.selectExpr("ledger", *POSTING_SCHEMA.names, "1L AS copies"),
        copies="sum(copies)",
    )
    item_counts = deduplicated.groupBy(
        "ledger", "item_id", *to_aliased_columns(txn_year="year(txn_date)")
    ).agg(
        *to_aliased_columns(
            postings="sum(copies)",
            repeated="sum(copies - 1)",
            null_qty="sum(IF(qty IS NULL, copies, 0))",
            negative_qty="sum(IF(qty < 0, copies, 0))",
        )
    )
    item_master = warehouse.item_master
    known_ids = item_master.selectExpr("item_id", "true AS known")
    normalized_ids = with_columns(
        item_master.select(normalize_id("item_id").alias("folded")).distinct(),
        alike="true",
    )
    flagged = with_columns(
        item_counts.join(known_ids, "item_id", "left"), folded=normalize_id("item_id")
    ).join(normalized_ids, "folded", "left")
    quality_metrics = to_aliased_columns(
        row_count="sum(postings)",
        repeated_rows="sum(repeated)",
        null_item_rows="sum(IF(item_id IS NULL, postings, 0))",
        unknown_item_rows="sum(IF(item_id IS NOT NULL AND known IS NULL, postings, 0))",
        mistyped_item_rows="sum(IF(known IS NULL AND alike, postings, 0))",
        null_qty_rows="sum(null_qty)",
        negative_qty_rows="sum(negative_qty)",
    )
    return flagged.groupBy("ledger", "txn_year").agg(*quality_metrics)


def backdated_postings(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return late-arriving postings, stored after later-dated ones, and flag those backdated into an earlier year."""
    postings = open_warehouse(spark, data_dir).postings
    dated_postings = postings.filter("txn_date IS NOT NULL").select(
        "ledger", "seq", "item_id", "txn_date", "qty"
    )
    # An unfiltered count is cheap because it is read from the file footers.
    with_max_date = add_running_totals(
        dated_postings,
        ["ledger"],
        ["seq"],
        maxima={"reached_date": "txn_date"},
        at_most=postings.count(),
    )
    return with_max_date.filter("txn_date < reached_date").selectExpr(
        *dated_postings.columns,
        "reached_date",
        "datediff(reached_date, txn_date) AS days_late",
        "year(txn_date) < year(reached_date) AS crosses_year",
    )


def demand_definition_gap(
    spark: SparkSession, data_dir: WarehouseLike, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down the difference between purchasing report demand and forecast demand per item and year.

    The report counts all issues. The forecast excludes ``repeated_qty`` and adds ``adjustment_qty``.
    """
    postings = filter_item_movements(
        open_warehouse(spark, data_dir).postings_of(
            cfg.years, ["issues", "adjustments"]
        )
    )
    flagged = postings.selectExpr(
        *POSTING_SCHEMA.names, "bigint(ledger = 'issues') AS as_issue"
    )
    deduplicated = aggregate_duplicates(flagged, as_issue="sum(as_issue)")
    demand_components = to_aliased_columns(
        report_demand="sum(qty * as_issue)",
        repeated_qty="sum(qty * greatest(as_issue - 1, 0))",
        adjustment_qty="sum(IF(as_issue = 0, qty, 0))",
        forecast_demand="sum(qty)",
    )
    yearly_demand = deduplicated.groupBy(
        "item_id", *to_aliased_columns(txn_year="year(txn_date)")
    ).agg(*demand_components)
    return yearly_demand.filter("repeated_qty != 0 OR adjustment_qty != 0")


def unusual_issues(
    spark: SparkSession, data_dir: WarehouseLike, factor: int = 10
) -> DataFrame:
    """Return outlier issues above ``factor`` times their item's exact median quantity, likely data entry errors.

    The median is computed from a per-item quantity histogram, so an item's issues are never collected in one task.
    """
    issues = open_warehouse(spark, data_dir).issues.filter(
        "item_id IS NOT NULL AND qty > 0"
    )
    histogram = materialize(
        issues.groupBy("item_id", "qty").agg(*to_aliased_columns(copies="count(*)")),
        "issue-sizes",
    )
    cumulative_counts = add_running_totals(
        histogram, ["item_id"], ["qty"], sums={"reach": "copies"}
    )
    item_counts = histogram.groupBy("item_id").agg(*to_aliased_columns(n="sum(copies)"))
    distribution = skew_join(
        cumulative_counts, item_counts, ["item_id"], left_profile=histogram
    )
    item_stats = distribution.groupBy("item_id").agg(
        *to_aliased_columns(
            median_qty="min(IF(2 * reach >= n, qty, NULL)) / 2 + min(IF(2 * reach > n, qty, NULL)) / 2",
            item_qty="sum(qty * copies)",
        )
    )
    # The median is at least 1, so issues with qty <= factor can be filtered out at the scan.
    candidates = issues.filter(f"qty > {factor}").select(
        "seq", "item_id", "txn_date", "qty"
    )
    outliers = skew_join(candidates, item_stats, ["item_id"]).filter(
        f"qty > {factor} * median_qty"
    )
    return outliers.selectExpr(
        *candidates.columns,
        "median_qty",
        "qty / median_qty AS times_median",
        "qty / item_qty AS demand_share",
    )


def repeated_postings(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return each posting duplicated within a ledger, with the ``seq`` to keep and the quantity to reverse."""
    postings = with_columns(
        open_warehouse(spark, data_dir).postings,
        first_seq="seq",
        last_seq="seq",
        copies="1L",
    ).drop("seq")
    deduplicated = aggregate_duplicates(
        postings,
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
        copies="sum(copies)",
    )
    return deduplicated.filter("copies > 1").selectExpr(
        "ledger",
        "first_seq",
        "last_seq",
        *POSTING_DEDUP_KEYS,
        "copies",
        "(copies - 1) * qty AS surplus_qty",
    )


def item_id_corrections(spark: SparkSession, data_dir: WarehouseLike) -> DataFrame:
    """Return mistyped item IDs with a suggested correction and the posting count and issued quantity affected.

    An ID qualifies if it is unknown but matches exactly one item when case and surrounding spaces are ignored.
    """
    warehouse = open_warehouse(spark, data_dir)
    aggregates = to_aliased_columns(
        postings="count(*)",
        issued_qty="coalesce(sum(IF(ledger = 'issues', qty, 0)), 0)",
    )
    item_activity = with_columns(
        warehouse.postings.groupBy("item_id").agg(*aggregates),
        folded=normalize_id("item_id"),
    )
    mistyped_ids = item_activity.join(
        find_unambiguous_ids(warehouse.item_master), "folded"
    ).filter("item_id != suggested_id")
    return mistyped_ids.select("item_id", "suggested_id", "postings", "issued_qty")
