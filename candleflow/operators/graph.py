"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.operators.joins import allow_skew_join
from candleflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so even long chains converge in
    a few iterations. Each iteration is materialized to truncate the lineage.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = links.filter(F.col("node") != F.col("root"))
    while True:
        links = materialize(_small_star(_large_star(links)), "components")
        if _has_converged(links):
            return links


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return allow_skew_join(links.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    targets = _smallest_neighbours(links).withColumnRenamed("node", "root")
    joined = links.join(targets, "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = links.join(_smallest_neighbours(links), "node")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    has_extra_edges = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("member")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
