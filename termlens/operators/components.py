"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and a chain of n nodes takes about log n iterations where plain label propagation takes n. Neighbourhoods are
reduced with aggregations and joins, so no task has to collect a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from termlens.operators.joins import join_lookup
from termlens.sources.scratch import stored


def find_component_roots(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    edges = edges.select(
        greatest(source, target).alias("high"), least(source, target).alias("low")
    )
    edges = stored(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    ends = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = ends.groupBy("node").agg(
        bool_or(col("end") == "high").alias("is_leaf"), count("*").alias("edges")
    )
    return nodes.filter(col("is_leaf") & (col("edges") > 1)).isEmpty()
