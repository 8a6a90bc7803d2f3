"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of a chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookups import lookup
from tiffin.session import materialize
from tiffin.storage.scratch import Scratch


def build_shared_value_edges(
    df: DataFrame, node_col: str, shared_cols: Sequence[str]
) -> DataFrame:
    """Build an edge from each node to the smallest node sharing its value, which avoids generating all pairs."""
    hubs = (
        df.groupBy(*shared_cols)
        .agg(F.min(node_col).alias("parent"), F.max(node_col).alias("last"))
        .filter("parent < last")
    )
    edges = lookup(df, hubs, shared_cols, "inner").select(
        F.col(node_col).alias("node"), "parent"
    )
    return edges.filter("node > parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each node to the root (smallest node) of its component.

    Input edges must point from a ``node`` to a smaller ``parent``. Roots have no row of their own.
    Only the result stays in scratch space; the intermediate copies are removed.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.hold(edges)
        while not _is_star_forest(edges):
            edges = scratch.hold(_small_star(_large_star(edges)))
        return materialize(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return lookup(edges, min_parents, ["parent"]).selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = lookup(edges, min_parents, ["node"], "inner")
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
