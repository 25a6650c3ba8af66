"""Single-pass approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import (
    with_columns,
    double_literal,
    to_aliased_columns,
)
from stockcast.operators.invoices import (
    filter_customer_listings,
    select_invoiced_issues,
)
from stockcast.operators.joins import skew_join
from stockcast.operators.series import filter_by_years
from stockcast.session import get_shuffle_partitions
from stockcast.sources.outputs import publish_folder
from stockcast.sources.paths import resolve_work_folder
from stockcast.sources.warehouse import WarehouseLike, open_warehouse

# 2^13 registers give a standard error of about 1.1% in at most 8 KiB per sketch.
HLL_LOG_REGISTERS = 13


def approx_issue_size_quantiles(
    spark: SparkSession, data_dir: WarehouseLike, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 issue size per item, with a relative rank error of at most ``1 / accuracy``."""
    issues_df = open_warehouse(spark, data_dir).issues.filter(
        "item_id IS NOT NULL AND qty > 0"
    )
    aggs = to_aliased_columns(
        issue_rows="count(*)",
        sizes=f"percentile_approx(qty, array(0.5, 0.9, 0.99), {accuracy})",
    )
    quantile_exprs = [
        "sizes[0] AS qty_p50",
        "sizes[1] AS qty_p90",
        "sizes[2] AS qty_p99",
    ]
    return (
        issues_df.groupBy("item_id")
        .agg(*aggs)
        .selectExpr("item_id", "issue_rows", *quantile_exprs)
    )


def approx_item_customers(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate each item's distinct customer count per year and over the whole history (period ``all``).

    Writes one HyperLogLog sketch per item and year; ``all`` is their union. Customers are pre-aggregated into
    one sketch per invoice, so an invoice number shared by many customers does not cause join fan-out.
    """
    warehouse = open_warehouse(spark, data_dir)
    issues_df = filter_by_years(
        warehouse.scan("issues", years=cfg.years).filter(
            "item_id IS NOT NULL AND qty > 0"
        ),
        cfg.years,
    )
    invoice_sketches_df = (
        filter_customer_listings(warehouse.invoices)
        .groupBy("invoice_no")
        .agg(
            *to_aliased_columns(
                sketch=f"hll_sketch_agg(xxhash64(customer_id), {HLL_LOG_REGISTERS})"
            )
        )
    )
    invoiced_issues_df = skew_join(
        select_invoiced_issues(issues_df, cfg, "item_id", "txn_year"),
        invoice_sketches_df,
        ["invoice_no"],
    )
    item_sketches_df = invoiced_issues_df.groupBy("item_id", "txn_year").agg(
        *to_aliased_columns(sketch="hll_union_agg(sketch)")
    )
    output_path = publish_folder(
        item_sketches_df,
        resolve_work_folder(spark, out_dir, "sketches") / "item_customers",
        ["txn_year"],
    )

    stored_df = spark.read.schema(item_sketches_df.schema).parquet(output_path.pattern)
    yearly_df = stored_df.selectExpr(
        "item_id", "string(txn_year) AS period_name", "sketch"
    )
    overall_df = stored_df.groupBy("item_id").agg(
        *to_aliased_columns(period_name="'all'", sketch="hll_union_agg(sketch)")
    )
    return yearly_df.union(overall_df).selectExpr(
        "item_id", "period_name", "hll_sketch_estimate(sketch) AS customers"
    )


def approx_busiest_items(
    spark: SparkSession, data_dir: WarehouseLike, min_share: float = 0.002
) -> DataFrame:
    """Find each year's heavy hitters: all items with at least ``min_share`` of its issue rows, none below half that.

    A frequent-items sketch that tracks k items has a count error below 3.5 / k of the rows, here at most a fifth
    of ``min_share``. Sketches are merged in two stages so that no single task merges all partial sketches for a year.
    """
    issues_df = open_warehouse(spark, data_dir).issues.filter(
        "item_id IS NOT NULL AND txn_date IS NOT NULL"
    )
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    salted_df = with_columns(
        issues_df,
        txn_year="year(txn_date)",
        lane=f"spark_partition_id() % {get_shuffle_partitions(spark)}",
    )
    partial_aggs = to_aliased_columns(
        postings="count(*)",
        sketch=f"approx_top_k_accumulate(item_id, {max_items_tracked})",
    )
    final_aggs = to_aliased_columns(
        year_rows="sum(postings)",
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    yearly_sketches_df = (
        salted_df.groupBy("txn_year", "lane")
        .agg(*partial_aggs)
        .groupBy("txn_year")
        .agg(*final_aggs)
    )
    top_items_df = yearly_sketches_df.selectExpr(
        "txn_year",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item_id, estimated_rows)",
        "year_rows",
    )
    return top_items_df.filter(
        f"estimated_rows >= {double_literal(0.75 * min_share)} * year_rows"
    )
