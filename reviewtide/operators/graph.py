"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.operators.scaling import materialize, with_group_totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``other``) edge list with ``root``, the smallest node in its component.

    Self-loops are ignored.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select("other").distinct().select("other", "other")
    return edges.union(roots).toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``other``, dropping duplicates and self-loops."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], "other", smallest=(F.min, "other")
    )
    return neighbours.filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["node"], "other", smallest=(F.min, "other"))
    return _canonicalize_edges(
        neighbours.select(
            F.explode(F.array("node", "other")).alias("node"),
            F.col("smallest").alias("other"),
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("smallest") < F.col("node"))
    ).isEmpty()
