"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
about log(n) iterations even for a single long path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, greatest, least, when

from bellsift.operators.joins import lookup_join
from bellsift.runtime.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node` in a two-column edge list.

    The component ID is the minimum node ID in the component.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    while True:
        edges_df = materialize(edges_df.where(col("high") != col("low")).distinct())
        nodes_df = materialize(_summarize_nodes(edges_df))
        if nodes_df.where(~col("is_settled")).isEmpty():
            return nodes_df.select("node", col("lowest").alias("component"))
        edges_df = _small_star(_large_star(edges_df, nodes_df))


def _summarize_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ID among each node and its neighbors, and whether the node is a star's center or leaf."""
    both_directions = create_map("high", "low", "low", "high")
    neighbors_df = edges_df.select(explode(both_directions).alias("node", "neighbour"))
    min_neighbor = F.min("neighbour")
    return neighbors_df.groupBy("node").agg(
        least("node", min_neighbor).alias("lowest"),
        ((min_neighbor > col("node")) | (count("*") == 1)).alias("is_settled"),
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = lookup_join(
        edges_df, nodes_df.select(col("node").alias("low"), "lowest"), ["low"]
    )
    return joined_df.select("high", col("lowest").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined_df = lookup_join(
        edges_df, edges_df.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    other_endpoint = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    return joined_df.select(other_endpoint.alias("high"), col("lowest").alias("low"))
