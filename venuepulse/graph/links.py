"""Build a materialized graph with integer node ids from the friend lists."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from venuepulse.operators.ordered import with_increasing_id
from venuepulse.operators.skew import SaltedTable, salted_join
from venuepulse.plans.friends import explode_friends
from venuepulse.runtime.scratch import materialize


@dataclass(frozen=True)
class FriendGraph:
    """Materialized ``users`` (``user_id``, ``node``) and deduplicated ``links`` (``node``, ``neighbour``).

    Node ids are integers assigned in ``user_id`` order, so the smallest node maps to the smallest user id,
    and iterations shuffle and compare 8-byte values instead of strings.
    """

    users: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, user_profiles: DataFrame, directed: bool = False) -> Self:
        """Build the graph with edges in both directions, or only from user to listed friend if ``directed``."""
        users = with_increasing_id(
            user_profiles.select("user_id").distinct(), ["user_id"], "node"
        )
        friend_pairs = explode_friends(
            salted_join(user_profiles.select("user_id", "friends"), users, ["user_id"])
        )
        links = salted_join(
            friend_pairs.drop("user_id"),
            users.toDF("friend_id", "neighbour"),
            ["friend_id"],
        )
        if not directed:
            symmetric_links = stack(lit(2), "node", "neighbour", "neighbour", "node")
            links = links.select(symmetric_links.alias("node", "neighbour"))
        return cls(users, materialize(links.select("node", "neighbour").distinct()))


def join_endpoint_values(
    links: SaltedTable, node_values: DataFrame, column: str
) -> DataFrame:
    """Join a node attribute to both endpoints of symmetric edges, as ``node_<column>`` and ``neighbour_<column>``."""
    reversed_links = links.join(node_values).select(
        col("neighbour").alias("node"),
        col("node").alias("neighbour"),
        col(column).alias(f"neighbour_{column}"),
    )
    return (
        links.with_rows(reversed_links)
        .join(node_values)
        .withColumnRenamed(column, f"node_{column}")
    )
