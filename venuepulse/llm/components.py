"""Connected components for graphs of many small, dense clusters, using partition-local contraction.

In each pass, a task contracts each of its local components into the node with the smallest hash. If a node gets
different roots in different tasks, those roots are linked in the next pass. Edges are partitioned by node and the hash
is reseeded, so the graph shrinks by at least a constant factor, as in randomised contraction, and usually much faster.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from venuepulse.llm.tasks import batches_to_matrices, ship_library
from venuepulse.operators.skew import lookup_join
from venuepulse.runtime.scratch import materialize

_EDGES_PER_BLOCK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``first``, ``second``) with a ``leader`` that identifies its component."""
    ship_library(edges.sparkSession)
    labels_by_pass: list[DataFrame] = []
    while not labels_by_pass or not edges.isEmpty():
        contracted = materialize(_contract_edges(edges, seed=len(labels_by_pass)))
        labels_by_pass.append(contracted.filter("is_main").select("node", "leader"))
        edges = (
            contracted.filter(col("root") != col("leader"))
            .select("root", "leader")
            .toDF("first", "second")
        )

    resolved_labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        joined = lookup_join(
            pass_labels,
            resolved_labels.toDF("leader", "last_leader"),
            ["leader"],
            "left",
        )
        resolved_labels = materialize(
            joined.select("node", coalesce("last_leader", "leader").alias("leader"))
        )
    return resolved_labels


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's root in each block of edges, with the smallest-hash root as the node's ``leader``."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    directions = (("first", "second"), ("second", "first"))
    symmetric_edges = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("neighbour"))
            for src, dst in directions
        )
    )
    # A node has at most one row per block, so window partitions stay small even for high-degree nodes.
    node_window = Window.partitionBy("node").orderBy(hash_node("root"), "root")
    return (
        edges.select(inline(symmetric_edges))
        # Unlike repartition, rebalance splits a skewed node across tasks. Sorting makes blocks deterministic on retry.
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "neighbour")
        .select("node", "neighbour", hash_node("node"), hash_node("neighbour"))
        .mapInArrow(_find_local_roots, "node long, root long")
        .withColumns(
            {
                "leader": first("root").over(node_window),
                "is_main": row_number().over(node_window) == 1,
            }
        )
    )


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find on each block: hook each root onto its smallest neighbour, then compress paths."""
    for block in batches_to_matrices(batches, _EDGES_PER_BLOCK):
        # For a fixed seed the hash is a bijection on 64-bit integers, so hashes identify nodes uniquely.
        _, first_indices, endpoints = np.unique(
            block[:, 2:].ravel(), return_index=True, return_inverse=True
        )
        nodes = block[:, :2].ravel()[first_indices]
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})
