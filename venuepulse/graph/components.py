"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the node with the smallest hash among itself and its neighbours. The graph
shrinks by a constant factor, so even a long chain needs only a logarithmic number of progressively cheaper passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from venuepulse.graph.links import FriendGraph, join_endpoint_values
from venuepulse.operators.skew import SaltedTable, salted_join, with_group_totals
from venuepulse.runtime.scratch import materialize


def friend_components(user_profiles: DataFrame) -> DataFrame:
    """Return each user's component ID (the smallest user ID in the component) and component size."""
    graph = FriendGraph.of(user_profiles)
    leader_mappings = [graph.users.withColumn("leader", col("node"))]
    edges = graph.links
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    resolved = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = _resolve_leaders(mapping, resolved)
    aggregations = [
        F.min("user_id").alias("component_id"),
        count("*").alias("component_size"),
    ]
    return with_group_totals(
        resolved.select("user_id", "leader"), ["leader"], *aggregations
    ).drop("leader")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column) -> Column:
        return xxhash64(lit(seed), node)

    node = col("node")
    neighbour = col("neighbour")
    candidate = when(hash_node(neighbour) < hash_node(node), neighbour).otherwise(node)
    return edges.groupBy("node").agg(
        min_by(candidate, hash_node(candidate)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        join_endpoint_values(SaltedTable.of(edges, ["node"]), leaders, "leader")
        .select(
            col("node_leader").alias("node"), col("neighbour_leader").alias("neighbour")
        )
        .filter(col("node") != col("neighbour"))
        .distinct()
    )


def _resolve_leaders(mapping: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace each leader with its final leader from later passes. Leaders not merged again are unchanged."""
    final_leaders = resolved.select(
        col("node").alias("leader"), col("leader").alias("last_leader")
    )
    joined = salted_join(mapping, final_leaders, ["leader"], "left")
    return joined.withColumn("leader", coalesce("last_leader", "leader")).drop(
        "last_leader"
    )
