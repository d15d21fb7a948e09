"""Social influence metrics for friends who reviewed the same business."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, when

from venuepulse.operators.skew import salted_join, tiled_join
from venuepulse.plans.events import get_dated_events
from venuepulse.plans.friends import build_friendship_edges
from venuepulse.runtime.scratch import materialize


def friend_influence(user_profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each business's reviewers, and those whose first review of it came after a friend's."""
    first_visits = materialize(
        get_dated_events(reviews, "user_id", "business_id")
        .groupBy("user_id", "business_id")
        .agg(F.min("day").alias("day"))
    )
    follower_id = when(col("day") > col("friend_day"), col("user_id")).when(
        col("friend_day") > col("day"), col("friend_id")
    )
    follower_counts = (
        shared_visits(user_profiles, first_visits, ["business_id"])
        .groupBy("business_id")
        .agg(count_distinct(follower_id).alias("follower_count"))
    )
    return (
        first_visits.groupBy("business_id")
        .agg(count("*").alias("reviewer_count"))
        .join(follower_counts, "business_id", "left")
        .fillna({"follower_count": 0})
        .withColumn("follower_share", col("follower_count") / col("reviewer_count"))
    )


def shared_visits(
    user_profiles: DataFrame, visits: DataFrame, place_keys: Sequence[str]
) -> DataFrame:
    """Return one row per friendship and place that both friends visited.

    ``visits`` must be materialized and unique on ``user_id`` and ``place_keys``. The result has one friend's
    columns unchanged, and the other's as ``friend_id`` and ``friend_<column>``.

    Only the friend with fewer visits is expanded, and the other is looked up. This avoids join fan-out
    between the visitors of a popular place, and between the friends and visits of a high-degree user.
    """
    candidates = tiled_join(
        materialize(_orient_edges_by_visit_count(user_profiles, visits)),
        visits,
        ["user_id"],
    )
    renames = {
        column: f"friend_{column}"
        for column in visits.columns
        if column not in ("user_id", *place_keys)
    }
    # Both sides come directly from a shuffle, so adaptive query execution can split skewed partitions.
    return candidates.join(
        visits.withColumnsRenamed({"user_id": "friend_id", **renames}),
        ["friend_id", *place_keys],
    )


def _orient_edges_by_visit_count(
    user_profiles: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the friendships where both users have visits, with the user who has fewer as ``user_id``."""
    edges = materialize(
        build_friendship_edges(user_profiles)
        .select("user_id", "friend_id")
        .toDF("low", "high")
    )
    endpoints = edges.withColumn("user_id", explode(array("low", "high")))
    visit_counts = {
        side: F.max(when(col("user_id") == col(side), col("count")))
        for side in ("low", "high")
    }
    low_is_source = col("low_leads")
    return (
        salted_join(endpoints, visits.groupBy("user_id").count(), ["user_id"])
        .groupBy("low", "high")
        .agg((visit_counts["low"] <= visit_counts["high"]).alias("low_leads"))
        .filter(low_is_source.isNotNull())
        .select(
            when(low_is_source, col("low")).otherwise(col("high")).alias("user_id"),
            when(low_is_source, col("high")).otherwise(col("low")).alias("friend_id"),
        )
    )
