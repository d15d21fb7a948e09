"""Shortest-path distance from each user to the nearest elite user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from venuepulse.graph.links import FriendGraph
from venuepulse.operators.skew import SaltedTable, salted_join
from venuepulse.runtime.scratch import materialize, release, new_scratch_folder
from venuepulse.sources.batch_folder import BatchPartitionedTable

_YEAR_ITEM_PATTERN = r"(^|,)\s*\d{4}\s*(,|\z)"
# Most users are reached within the first few hops. Later frontiers are small, so each job runs more hops.
_FIRST_HOPS, _HOPS_PER_STEP = 4, 8


def friend_hops(user_profiles: DataFrame) -> DataFrame:
    """Return each user's ``hops`` to the nearest elite user and that user's id, or nulls if none is reachable.

    Runs a multi-source breadth-first search from all elite users until the frontier is empty; ties go to the smallest
    id. Each job expands several hops, then prunes the edges of settled nodes.
    """
    spark = user_profiles.sparkSession
    graph = FriendGraph.of(user_profiles)
    hops = col("hops")
    elite_users = (
        user_profiles.filter(col("elite").rlike(_YEAR_ITEM_PATTERN))
        .select("user_id")
        .distinct()
    )
    visited = materialize(
        graph.users.join(elite_users, "user_id").selectExpr(
            "node", "0 AS hops", "node AS elite"
        )
    )
    distance_table = BatchPartitionedTable(
        spark, new_scratch_folder(spark, "hops"), visited.schema
    )

    # Self-loops preserve the state of visited nodes across each hop.
    links = graph.links.union(graph.users.select("node", "node"))
    depth = 0
    while not visited.filter(hops == depth).isEmpty():
        if depth:
            # The graph is undirected, so only nodes in the last two levels can be revisited.
            settled = visited.filter(hops < depth - 1)
            distance_table.append(settled, str(depth))
            links, previous_links = (
                materialize(salted_join(links, settled, ["node"], "left_anti")),
                links,
            )
            release(previous_links)
        reached = visited.filter(hops >= depth - 1)
        salted_links = SaltedTable.of(links, ["node"])
        for _ in range(_HOPS_PER_STEP if depth else _FIRST_HOPS):
            reached = _expand_frontier(salted_links, reached, depth)
            depth = depth + 1
        visited = materialize(reached)
    distance_table.append(visited, "last")

    distances = salted_join(
        distance_table.read(), graph.users.toDF("nearest_elite_id", "elite"), ["elite"]
    )
    return graph.users.join(distances, "node", "left").select(
        "user_id", "hops", "nearest_elite_id"
    )


def _expand_frontier(links: SaltedTable, visited: DataFrame, depth: int) -> DataFrame:
    """Add the neighbours of nodes at ``depth``. ``visited`` is referenced once, so the query plan grows linearly."""
    is_self_loop = col("node") == col("neighbour")
    nearest = F.min(
        struct(
            when(is_self_loop, col("hops")).otherwise(depth + 1).alias("hops"), "elite"
        )
    )
    return (
        links.join(visited)
        .filter(is_self_loop | (col("hops") == depth))
        .groupBy(col("neighbour").alias("node"))
        .agg(nearest.alias("nearest"))
        .select("node", "nearest.*")
    )
