"""Connected components of a graph of any diameter.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) shorten paths geometrically. Between rounds, each task runs union-find on the edges in its
own partition, which needs no shuffle and eliminates most of the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from paystrata.operators.joins import lookup_join
from paystrata.operators.sizes import materialize_for_stats
from paystrata.storage.scratch import materialize

# Maximum number of edges a task collapses at a time: 64 MB of node ids.
MAX_EDGES_IN_TASK = 4_000_000


def connected_components(
    input_edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``root``, given edges as two bigint columns.

    Roots and isolated nodes are omitted from the result.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges = materialize(
            _collapse_in_tasks(
                edges.filter("node != root").distinct(), max_edges_in_task
            )
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    roots = edges.selectExpr("root AS node", "root")
    return (
        edges.union(roots)
        .groupBy("node")
        .agg(expr("min(root) != max(root) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_for_stats(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select("root", "least")
        .union(min_neighbours)
        .toDF("node", "root")
    )


def _collapse_in_tasks(edges: DataFrame, max_edges: int) -> DataFrame:
    """Within each partition, replace chunks of up to ``max_edges`` edges with equivalent star forests."""

    def collapse_partition(batches):
        import numpy as np
        import pyarrow as pa

        def build_star_forest(buffered):
            buffered = pa.Table.from_batches(buffered)
            endpoints = np.concatenate(
                [buffered["node"].to_numpy(), buffered["root"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            src, dst = np.split(node_indices, 2)
            parent = np.arange(len(nodes))
            while (roots_differ := parent[src] != parent[dst]).any():
                src = parent[src[roots_differ]]
                dst = parent[dst[roots_differ]]
                np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
            is_leaf = parent != np.arange(len(nodes))
            return pa.record_batch(
                {"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]}
            )

        buffered, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, max_edges):
                batch_slice = batch.slice(start, max_edges)
                if num_edges + batch_slice.num_rows > max_edges:
                    yield build_star_forest(buffered)
                    buffered, num_edges = [], 0
                buffered.append(batch_slice)
                num_edges += batch_slice.num_rows
        if buffered:
            yield build_star_forest(buffered)

    return edges.mapInArrow(collapse_partition, "node bigint, root bigint")
