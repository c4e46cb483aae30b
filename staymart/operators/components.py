"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The edge count never grows, and a chain of n nodes takes about log n iterations. One node may have
most of the edges, so all join inputs are materialized, which lets Spark split skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` has two columns of the same orderable type. Roots have no output row of their own, and
    edges with a null endpoint are ignored.
    """
    edges = materialize(_orient_edges(edges).distinct())
    while True:
        min_neighbours = _find_min_neighbours(edges)
        # Converged to a star forest once every non-root node has exactly one edge.
        if min_neighbours.filter(F.col("degree") > 1).isEmpty():
            return edges
        large_star_edges = materialize(_large_star(edges, min_neighbours))
        edges = materialize(
            _small_star(
                large_star_edges, _find_min_neighbours(large_star_edges)
            ).distinct()
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger endpoint (`node`) to the smaller (`root`); drop self-loops."""
    endpoint_columns = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    return oriented.filter(F.col("node") != F.col("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (`least`) and `degree` of nodes with a smaller neighbour."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("node"), "root")
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )
    return materialize(nodes.filter(F.col("least") < F.col("node")))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("root") == F.col("least")
    return edges.join(min_neighbours, "node").select(
        F.when(is_min_neighbour, F.col("node")).otherwise(F.col("root")).alias("node"),
        F.col("least").alias("root"),
    )
