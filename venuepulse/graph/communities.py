"""Community detection by synchronous label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from venuepulse.graph.links import FriendGraph
from venuepulse.operators.combine import union_by_name
from venuepulse.operators.iteration import iterate
from venuepulse.operators.skew import SaltedTable, salted_join


def friend_communities(user_profiles: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each user's community ID and size. The ID is that of the user whose label the community adopted.

    In each iteration, a user adopts the most frequent label among their friends and themselves. Ties are
    broken by the smallest label, so the result is deterministic.
    """
    graph = FriendGraph.of(user_profiles)
    initial_labels = graph.users.select("node", col("node").alias("label"))

    with SaltedTable.of(
        union_by_name([graph.links, initial_labels.toDF("node", "neighbour")]), ["node"]
    ).pinned() as edges:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            label_counts = (
                edges.join(labels)
                .groupBy(col("neighbour").alias("node"), "label")
                .count()
            )
            most_frequent_label = F.min(struct(-col("count"), "label"))["label"]
            return label_counts.groupBy("node").agg(most_frequent_label.alias("label"))

        labels = iterate(initial_labels, propagate_labels, iterations)

    sizes = labels.groupBy("label").agg(count("*").alias("community_size"))
    communities = sizes.join(graph.users.toDF("community_id", "label"), "label")
    members = salted_join(labels, communities, ["label"]).join(graph.users, "node")
    return members.select("user_id", "community_id", "community_size")
