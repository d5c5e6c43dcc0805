"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
takes about log n iterations, and the number of edges never grows. Each step is an aggregation and a
skew-safe join, so a high-degree node is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from issuerbook.operators.lookup import skew_safe_join
from issuerbook.workspace import staged, workspace


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in the `(left, right)` links to `root`, the smallest node of its component. Roots have no row."""
    edges = links.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    with workspace() as work:
        edges = staged(edges.where(col("node") != col("root")))
        while not _has_converged(edges):
            edges = staged(_small_star(_large_star(edges)))
            work.release(but=edges)
        return work.keep(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges always point from the larger `node` to the smaller `root`."""
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_safe_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = skew_safe_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.where((col("side") == 0) & (col("edges") > 1)).isEmpty()
