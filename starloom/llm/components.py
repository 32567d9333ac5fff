"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import materialize_to_scratch
from starloom.operators.lookups import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its component. Roots get no row.

    ``edges`` must have two non-null columns of node ids. The number of iterations is logarithmic
    in component size, and no task holds a node's adjacency list in memory.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one <> other")
    oriented_edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    graph = materialize_to_scratch(oriented_edges.distinct())
    while not _is_star_forest(graph):
        graph = materialize_to_scratch(
            _apply_small_star(materialize_to_scratch(_apply_large_star(graph)))
        )
    return graph


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = "array(struct(node, root AS neighbour), struct(root AS node, node AS neighbour))"
    return edges.selectExpr(f"inline({pairs})")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    is_inner = F.expr("count(*) > 1 AND min(neighbour) < node").alias("is_inner")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner)
        .filter("is_inner")
        .count()
        == 0
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = lookup(edges, min_neighbours, ["root"])
    return joined_df.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    edge_exprs = ["if(root = smallest, node, root) AS node", "smallest AS root"]
    return lookup(edges, min_neighbours, ["node"]).selectExpr(*edge_exprs).distinct()
