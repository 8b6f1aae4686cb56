"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so adjacency lists are never collected. The number of iterations is
logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from tillwise.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root node to the smallest node in its component. Edges (`node`, `root`) need `root` < `node`."""
    edges = workspace.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = workspace.store(
            _small_star(workspace.store(_large_star(edges, workspace)), workspace)
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges, workspace).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges, workspace), "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
