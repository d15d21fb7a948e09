"""Friendship edges built from users' friend lists.

Two users with a profile are friends if either lists the other. Duplicates and self-references are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, greatest, least

from venuepulse.functions.columns import evaluate_once
from venuepulse.functions.text import untrimmed_list_items, strip
from venuepulse.operators.skew import salted_join

# Placeholder values that appear in friend lists instead of an id.
_FRIEND_ID_PLACEHOLDERS = ("", "None")


def explode_friends(profiles: DataFrame) -> DataFrame:
    """Explode ``friends`` into one row per ``friend_id``, whether or not that id has a profile."""
    friend_id = col("friend_id")
    return (
        profiles.withColumn(
            "friend_id", explode(untrimmed_list_items(profiles, "friends"))
        )
        .withColumn("friend_id", evaluate_once(strip(friend_id)))
        .filter(
            ~friend_id.isin(*_FRIEND_ID_PLACEHOLDERS) & (friend_id != col("user_id"))
        )
        .drop("friends")
    )


def build_friendship_edges(user_profiles: DataFrame) -> DataFrame:
    """Return one edge per friendship, with ``user_id`` < ``friend_id`` and flags for which users list the other."""
    directed_edges = explode_friends(user_profiles.select("user_id", "friends"))
    profile_ids = user_profiles.select(col("user_id").alias("friend_id")).distinct()
    is_forward = col("user_id") < col("friend_id")
    return (
        salted_join(directed_edges, profile_ids, ["friend_id"], "left_semi")
        .groupBy(least("user_id", "friend_id"), greatest("user_id", "friend_id"))
        .agg(bool_or(is_forward), bool_or(~is_forward))
        .toDF("user_id", "friend_id", "user_lists", "friend_lists")
    )
