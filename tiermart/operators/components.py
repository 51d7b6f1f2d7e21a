"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps rewire edges toward smaller node IDs while preserving connectivity, until each component
is a star centred on its minimum node. The number of iterations is logarithmic in the length of the
longest path, and the edge count never grows. Neither step builds an adjacency list.
"""

from pyspark.sql import DataFrame

from tiermart.functions.generators import inline_rows
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.storage.scratch import brief_tables, materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Label each `node` in the edge list `df` with its `component`, the minimum reachable node ID.

    Nodes that only have self-loops are omitted.
    """
    edges = df.filter(f"{src_column} != {dst_column}").selectExpr(
        f"greatest({src_column}, {dst_column}) AS high",
        f"least({src_column}, {dst_column}) AS low",
    )
    with brief_tables(df.sparkSession, "edges") as checkpoint:
        while True:
            edges = checkpoint(_small_star(_large_star(edges)))
            if _is_star_forest(edges):
                break
        roots = edges.selectExpr("low AS node", "low AS component").distinct()
        leaves = edges.selectExpr("high AS node", "low AS component")
        return materialize(leaves.unionByName(roots), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = aggregate_by(edges, ["high"], least="min(low)").withColumnRenamed(
        "high", "low"
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = aggregate_by(edges, ["high"], least="min(low)")
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        inline_rows("node, hangs", ["high, true", "low, false"])
    )
    degrees = aggregate_by(endpoints, ["node"], hangs="some(hangs)", edges="count(*)")
    return degrees.filter("hangs AND edges > 1").isEmpty()
