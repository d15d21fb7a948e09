"""PageRank over the directed friend graph.

Dangling nodes (users with no outgoing edges) distribute their score to all users. To avoid a global sum in every
iteration, they are lumped into one extra *pool* node (Ipsen and Selee, 2007), which links to every user and receives
a copy of each contribution sent to a dangling node. An iteration is then one join and one aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from venuepulse.graph.links import FriendGraph
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.operators.iteration import iterate
from venuepulse.operators.skew import SaltedTable, salted_join
from venuepulse.runtime.scratch import materialize

_POOL_NODE_ID = -1


def friend_pagerank(
    user_profiles: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank ``score``. Scores start at 1 and always sum to the number of users."""
    graph = FriendGraph.of(user_profiles, directed=True)
    nodes, links = _add_pool_node(graph)

    with SaltedTable.of(links, ["node"]).pinned() as pinned_links:

        def update_scores(scores: DataFrame) -> DataFrame:
            score_per_link = scores.select(
                "node", try_divide("score", "degree").alias("received")
            )
            contribs = pinned_links.join(score_per_link).select(
                col("neighbour").alias("node"), "received"
            )
            totals = (
                union_by_name([nodes, contribs])
                .groupBy("node")
                .agg(*sum_columns("members", "degree", "received"))
            )
            return totals.withColumn(
                "score", (1 - damping) * col("members") + damping * col("received")
            )

        scores = iterate(
            nodes.withColumn("score", col("members").cast("double")),
            update_scores,
            iterations,
        )
    return graph.users.join(scores, "node").select("user_id", "score")


def _add_pool_node(graph: FriendGraph) -> tuple[DataFrame, DataFrame]:
    """Add the pool node, and return all nodes (with out-``degree`` and ``members`` count) and all edges."""
    pool_id = lit(_POOL_NODE_ID).cast("long")
    users = materialize(
        union_by_name([graph.users.select("node"), graph.links])
        .groupBy("node")
        .agg(lit(1).alias("members"), count("neighbour").alias("degree"))
    )
    is_dangling = col("degree") == 0
    pool_node = users.agg(
        pool_id.alias("node"),
        count_if(is_dangling).alias("members"),
        count("*").alias("degree"),
    )

    links = union_by_name(
        [
            graph.links,
            users.select(pool_id.alias("node"), col("node").alias("neighbour")),
        ]
    )
    dangling_nodes = users.filter(is_dangling).select(col("node").alias("neighbour"))
    links_to_pool = salted_join(
        links, dangling_nodes, ["neighbour"], "left_semi"
    ).withColumn("neighbour", pool_id)
    return materialize(union_by_name([users, pool_node])), materialize(
        union_by_name([links, links_to_pool])
    )
