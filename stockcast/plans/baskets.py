"""Market basket analysis: pairs and kits of items issued on the same invoices."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import to_aliased_columns
from stockcast.operators.baskets import find_frequent_pairs
from stockcast.operators.components import symmetrize_edges, connected_components
from stockcast.operators.invoices import select_invoiced_issues
from stockcast.operators.joins import skew_join
from stockcast.sources.paths import materialize
from stockcast.sources.warehouse import WarehouseLike, open_warehouse


def _build_invoice_baskets(issues: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Return the distinct items issued under each invoice number."""
    invoice_lines = select_invoiced_issues(
        issues.filter("item_id IS NOT NULL AND qty > 0"), cfg, "item_id"
    )
    return materialize(
        invoice_lines.withColumnRenamed("invoice_no", "basket").distinct(), "baskets"
    )


def items_issued_together(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    min_baskets: int = 3,
) -> DataFrame:
    """Find item pairs that share at least ``min_baskets`` invoices and so should be stocked together.

    ``lift`` is the ratio of observed co-occurrences to the number expected if the items were independent.
    """
    basket_items = _build_invoice_baskets(open_warehouse(spark, data_dir).issues, cfg)
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    lift = (
        expr("double(baskets_both)")
        * basket_count
        / expr("double(baskets_a) * baskets_b")
    )
    return find_frequent_pairs(basket_items, min_baskets).withColumn("lift", lift)


def item_kits(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    min_baskets: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Group items into kits for joint stock planning, each identified by its minimum item ID.

    Two items are linked when they share at least ``min_baskets`` invoices and the Jaccard similarity of their
    invoice sets is at least ``min_share``. Each kit is a connected component of the resulting graph.
    """
    basket_items = _build_invoice_baskets(open_warehouse(spark, data_dir).issues, cfg)
    pairs = find_frequent_pairs(basket_items, min_baskets, Fraction(str(min_share)))
    edges = materialize(pairs.selectExpr("item_a AS a", "item_b AS b"), "links")
    components = connected_components(edges)
    kits = components.groupBy("component").agg(
        *to_aliased_columns(kit_id="min(node)", kit_size="count(*)")
    )
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(*to_aliased_columns(link_count="count(*)"))
    )
    kit_members = skew_join(components, kits, ["component"]).join(degrees, "node")
    return kit_members.selectExpr("node AS item_id", "kit_id", "kit_size", "link_count")
