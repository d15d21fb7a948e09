"""Triangle counts and local clustering coefficients for the friend graph.

Each edge is oriented towards its higher-degree endpoint (Schank and Wagner, 2005). With m edges, out-degree is
then at most sqrt(2m), and very low for hubs. Every triangle is found exactly once, by intersecting two of
these short adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    when,
)

from venuepulse.graph.links import FriendGraph, join_endpoint_values
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.operators.skew import SaltedTable
from venuepulse.runtime.scratch import materialize


def friend_triangles(user_profiles: DataFrame) -> DataFrame:
    """Return each user's friend count, triangle count and local clustering coefficient."""
    graph = FriendGraph.of(user_profiles)
    links = SaltedTable.of(graph.links, ["node"])
    degrees = graph.links.groupBy("node").agg(count("*").alias("degree"))
    adjacency_lists = materialize(
        join_endpoint_values(links, degrees, "degree")
        .filter(struct("node_degree", "node") < struct("neighbour_degree", "neighbour"))
        .groupBy("node")
        .agg(collect_list("neighbour").alias("above"))
    )
    oriented_links = adjacency_lists.toDF("lowest", "above_lowest").withColumn(
        "node", explode("above_lowest")
    )
    triangle_nodes = (
        links.with_rows(oriented_links)
        .join(adjacency_lists)
        .withColumn("highest", explode(array_intersect("above_lowest", "above")))
        .select(
            explode(array("lowest", "node", "highest")).alias("node"),
            lit(1).alias("triangle_count"),
        )
    )
    grouped_by_node = union_by_name(
        [graph.users.select("node"), degrees, triangle_nodes]
    ).groupBy("node")
    pair_count = col("degree") / 2 * (col("degree") - 1)
    return graph.users.join(
        grouped_by_node.agg(*sum_columns("degree", "triangle_count")), "node"
    ).select(
        "user_id",
        col("degree").alias("friend_count"),
        "triangle_count",
        when(pair_count > 0, col("triangle_count") / pair_count)
        .otherwise(0.0)
        .alias("clustering"),
    )
