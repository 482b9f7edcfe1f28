"""Traversal of pointer chains, such as pages linked by pagination cursors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from bellsift.operators.joins import lookup_join
from bellsift.operators.ranking import top_n_per_group
from bellsift.runtime.workspace import materialize

MAX_SHORT_CHAIN_LENGTH = 256


def traverse_chains(
    edges_df: DataFrame, start_node: str, max_short_length: int = MAX_SHORT_CHAIN_LENGTH
) -> DataFrame:
    """Traverse each `chain` from `start_node`, following the edges from `node` to `target`.

    `edges_df` has one row per chain and node. Traversal stops at a null target, at a node with no
    row, or before revisiting a node. Returns the `chain`, `node` and `step` (0 for the start node)
    of every visited node. `edges_df` is read more than once.

    Chains of up to `max_short_length` edges, nearly all in practice, are traversed within a single
    row. Longer chains use distributed pointer jumping.
    """
    adjacency_df = (
        top_n_per_group(edges_df, ["chain"], ["node"], max_short_length + 1, "place")
        .groupBy("chain")
        .agg(map_from_entries(collect_list(struct("node", "target"))).alias("targets"))
    )
    short_paths_df = _traverse_in_row(
        adjacency_df.where(size("targets") <= max_short_length), start_node
    )
    long_chains_df = (
        edges_df.groupBy("chain")
        .count()
        .where(col("count") > max_short_length)
        .select("chain")
    )
    if long_chains_df.isEmpty():
        return short_paths_df
    start_df = long_chains_df.select(
        "chain", lit(start_node).alias("node"), lit(0).cast("bigint").alias("step")
    )
    return short_paths_df.unionByName(
        _traverse_by_pointer_jumping(
            start_df, lookup_join(edges_df, long_chains_df, ["chain"])
        )
    )


def _traverse_in_row(adjacency_df: DataFrame, start_node: str) -> DataFrame:
    def extend_path(path: Column, _: Column) -> Column:
        target = try_element_at("targets", element_at(path, -1))
        return when(
            ~array_contains(path, target), array_append(path, target)
        ).otherwise(path)

    path = aggregate(map_keys("targets"), array(lit(start_node)), extend_path)
    visited_df = adjacency_df.select("chain", posexplode(path).alias("step", "node"))
    return visited_df.select("chain", "node", col("step").cast("bigint"))


def _traverse_by_pointer_jumping(start_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Traverse chains by pointer jumping. Each iteration doubles both the stride and the visited prefix."""
    visited_df = materialize(start_df)
    jumps_df = edges_df.where(col("target").isNotNull()).select(
        "chain", "node", "target"
    )
    previous_count, stride = 0, 1
    while (visited_count := visited_df.count()) > previous_count:
        jumps_df = materialize(jumps_df)
        next_nodes_df = visited_df.join(jumps_df, ["chain", "node"]).select(
            "chain", col("target").alias("node"), (col("step") + stride).alias("step")
        )
        visited_df = materialize(
            visited_df.unionByName(next_nodes_df)
            .groupBy("chain", "node")
            .agg(F.min("step").alias("step"))
        )
        first_hop_df = jumps_df.withColumnRenamed("target", "middle")
        jumps_df = lookup_join(
            first_hop_df,
            jumps_df.withColumnRenamed("node", "middle"),
            ["chain", "middle"],
        ).drop("middle")
        previous_count, stride = visited_count, stride * 2
    return visited_df
