"""Iterative graph algorithms on edge tables. Intermediate state is checkpointed to shared storage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from shoptrail.operators.joins import size_aware_join, lookup_join
from shoptrail.scratch import (
    limit_partitions,
    materialize,
    materialize_with_metric,
    materialize_balanced,
    release,
)

# Number of iterations between checkpoints, which truncate the lineage.
CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges (``a``, ``b``).

    Returns each ``node`` with its ``component`` (identified by its smallest node) and the component's ``size``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, a long chain converges in a logarithmic
    number of iterations, and neighbours are aggregated without building adjacency lists.
    """
    edges = edges.where(col("a") != col("b"))
    parent_edges = edges.select(
        greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    ).distinct()
    is_star_node = (col("parents") == 0) | (
        (col("parents") == 1) & (col("degree") == 1)
    )
    parent_edges, edge_count = materialize_with_metric(parent_edges, F.count("*"))
    while True:
        nodes = limit_partitions(_aggregate_neighbours(parent_edges), 2 * edge_count)
        nodes, unconverged_count = materialize_with_metric(
            nodes, count_if(~is_star_node)
        )
        if not unconverged_count:
            roots = nodes.where(col("parents") == 0).select(
                "least", (col("degree") + 1).alias("size")
            )
            return lookup_join(nodes, roots, ["least"]).select(
                "node", col("least").alias("component"), "size"
            )
        large_star_edges = lookup_join(
            parent_edges.withColumnRenamed("parent", "node"), nodes, ["node"]
        ).select("child", col("least").alias("parent"))
        min_parents = large_star_edges.groupBy("child").agg(
            F.min("parent").alias("least")
        )
        new_child = when(col("parent") == col("least"), col("child")).otherwise(
            col("parent")
        )
        previous_checkpoints = (parent_edges, nodes)
        parent_edges = (
            lookup_join(large_star_edges, min_parents, ["child"])
            .select(new_child.alias("child"), col("least").alias("parent"))
            .distinct()
        )
        parent_edges = materialize(limit_partitions(parent_edges, edge_count))
        release(*previous_checkpoints)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("child", "parent")).alias("node"), "parent")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("least"),
        F.count("*").alias("degree"),
        count_if(col("parent") != col("node")).alias("parents"),
    )


def run_power_iteration(
    weights: DataFrame, initial_values: DataFrame, iterations: int, node_count: int
) -> DataFrame:
    """Apply ``value[target] = sum(weight * value[source])`` for the given number of ``iterations``.

    ``weights`` has ``source``, ``target`` and ``weight``; ``initial_values`` has ``node`` and ``value``.
    Nodes are structs. Unreached nodes are omitted and have an implicit value of 0. If ``node_count``
    is small enough, the values are broadcast to avoid shuffling the weights.
    """
    node_fields = initial_values.select("node.*").columns
    target_cols = [
        col("target")[field].alias(f"target_{field}") for field in node_fields
    ]
    weights = materialize_balanced(weights.select("source.*", *target_cols, "weight"))
    values = initial_values.select("node.*", "value")
    previous_checkpoints = ()
    for iteration in range(1, iterations + 1):
        values = (
            size_aware_join(weights, values, node_count, node_fields)
            .groupBy(*[col(f"target_{field}").alias(field) for field in node_fields])
            .agg(F.sum(col("weight") * col("value")).alias("value"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            values = materialize(values)
            release(*previous_checkpoints)
            previous_checkpoints = (values,)
    return values.select(struct(*node_fields).alias("node"), "value")


def find_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search over ``edges`` (``source``, ``target``) from ``start_nodes`` (``node``).

    Returns each reachable ``node``, at any depth, with its distance in ``hops`` and ``via``, its smallest
    predecessor on a shortest path.
    """
    edges = materialize(
        edges.select(col("source").alias("via"), col("target").alias("node"))
    )
    null_node = lit(None).cast(start_nodes.schema["node"].dataType)
    visited = frontier = materialize(
        start_nodes.select("node", lit(0).alias("hops"), null_node.alias("via"))
    )
    for depth in count(1):
        neighbours = (
            lookup_join(
                edges, frontier.select(col("node").alias("via")), ["via"], "left_semi"
            )
            .groupBy("node")
            .agg(lit(depth).alias("hops"), F.min("via").alias("via"))
        )
        frontier, frontier_size = materialize_with_metric(
            neighbours.join(visited, "node", "left_anti"), F.count("*")
        )
        if not frontier_size:
            return visited
        visited = visited.unionByName(frontier)
        if depth % CHECKPOINT_INTERVAL == 0:
            visited = materialize(visited)
