"""Connected components by randomised contraction.

In each iteration, every node merges into whichever of itself and its neighbours has the lowest hash for that
iteration. The graph shrinks by a constant factor regardless of topology, so a chain takes a logarithmic
number of iterations and a clique takes one. See Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcast.functions.formulas import to_aliased_columns
from stockcast.operators.joins import skew_join
from stockcast.sources.paths import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge ``(a, b)`` into two ``(node, neighbour)`` rows, one per direction."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with its ``component``, identified by a representative node."""
    merge_maps = []
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_maps)), "merges")
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", merge_maps[-1]), "b", merge_maps[-1]
        ).filter("a != b")
        edges = materialize(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "edges",
        )

    labels = merge_maps.pop()
    while merge_maps:
        labels = materialize(
            _relabel_nodes(merge_maps.pop(), "component", labels), "components"
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: whichever of itself and its neighbours has the lowest hash."""
    node_key, neighbour_key = (
        f"struct(xxhash64({seed}, {column}) AS draw, {column} AS id)"
        for column in ("node", "neighbour")
    )
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            *to_aliased_columns(component=f"min(least({node_key}, {neighbour_key})).id")
        )
    )


def _relabel_nodes(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmatched nodes unchanged."""
    lookup = merge_map.selectExpr(f"node AS {column}", "component AS merged")
    select_exprs = [
        f"coalesce(merged, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return skew_join(df, lookup, [column], "left").selectExpr(*select_exprs)
