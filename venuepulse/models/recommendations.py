"""Recommend popular businesses from the segments in which a user is active.

Segments are clusters of businesses with shared reviewers, mostly reflecting location and taste. A business's score is
the user's share of reviews in its segment times its own share of that segment's reviews. The ranking within a segment
is therefore the same for all users, so the exact top N can be found without scoring every business. Short lists are
padded by global popularity.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from venuepulse.operators.ordered import get_top_n_per_group, with_global_row_number
from venuepulse.operators.skew import SaltedTable, lookup_join, with_group_totals
from venuepulse.plans.events import get_dated_events
from venuepulse.runtime.scratch import materialize

# Number of label propagation passes after the initial assignment. Accuracy on later reviews plateaus after two.
_PASSES = 2
# A user's candidate positions are exploded in blocks of this size so that they can be spread across tasks.
_POSITION_BLOCK_SIZE = 1000


def recommend_businesses(
    reviews: DataFrame, cutoff: date, top_n: int = 10
) -> DataFrame:
    """For each user with reviews before ``cutoff``, return the ``top_n`` businesses they had not yet reviewed.

    Businesses outside the user's segments score their share of all reviews minus one, so they rank below those inside.
    """
    train_df = get_dated_events(reviews, "user_id", "business_id").filter(
        col("day") < cutoff
    )
    interactions = materialize(train_df.select("user_id", "business_id").distinct())
    # Rank each business twice: within its segment and in the global market (null segment).
    markets = array(
        struct("segment"), struct(lit(None).cast("string").alias("segment"))
    )
    market_interactions = materialize(
        lookup_join(
            interactions, assign_business_segments(interactions), ["business_id"]
        )
    ).select("user_id", "business_id", explode(markets).alias("market"))
    ranking = with_global_row_number(
        market_interactions.groupBy("market", "business_id").count(),
        ["market", desc("count"), "business_id"],
    )
    share = col("count") / col("reviews")
    score = when(col("market.segment").isNull(), share - 1).otherwise(
        col("affinity") * share
    )
    candidates = (
        lookup_join(
            _get_candidate_positions(market_interactions, ranking, top_n),
            ranking.drop("market"),
            ["position"],
        )
        .select("user_id", "business_id", score.alias("score"))
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "business_id")
        .agg(
            F.max("score").alias("score"), bool_or(col("score").isNull()).alias("known")
        )
        .filter(~col("known"))
    )
    recommendations = get_top_n_per_group(
        candidates, ["user_id"], [desc("score"), "business_id"], top_n
    )
    return recommendations.select("user_id", "rank", "business_id", "score")


def assign_business_segments(interactions: DataFrame) -> DataFrame:
    """Assign each business a ``segment`` by label propagation for bipartite modularity (Barber and Clark, 2009).

    Each user's initial label is the ID of the most popular business they reviewed. Businesses and users then alternate
    in adopting the segment whose count among their neighbors most exceeds the count expected from its size.
    """
    by_user, by_business = SaltedTable.of(interactions, ["user_id"]), SaltedTable.of(
        interactions, ["business_id"]
    )

    def propagate_labels(edges: DataFrame, node_col: str) -> DataFrame:
        degree = F.max(f"{node_col}_links").alias("links")
        votes = edges.groupBy(node_col, "segment").agg(
            count("*").alias("votes"), degree
        )
        votes_with_size = with_group_totals(
            votes, ["segment"], F.sum("votes").alias("size")
        )
        modularity_gain = col("votes") - col("size") / by_user.row_count * col("links")
        return votes_with_size.groupBy(node_col).agg(
            max_by("segment", struct(modularity_gain, "segment")).alias("segment")
        )

    def compute_degrees(node_col: str) -> DataFrame:
        return interactions.groupBy(node_col).agg(count("*").alias(f"{node_col}_links"))

    edges = materialize(
        by_business.with_rows(by_user.join(compute_degrees("user_id"))).join(
            compute_degrees("business_id")
        )
    )
    by_user, by_business = by_user.with_rows(edges), by_business.with_rows(edges)
    initial_segment = max_by(
        "business_id", struct("business_id_links", "business_id")
    ).alias("segment")
    segments = propagate_labels(
        by_user.join(edges.groupBy("user_id").agg(initial_segment)), "business_id"
    )
    for _ in range(_PASSES):
        segments = propagate_labels(
            by_user.join(propagate_labels(by_business.join(segments), "user_id")),
            "business_id",
        )
    return materialize(segments)


def _get_candidate_positions(
    market_interactions: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Return the candidate ranking positions for each user and market.

    If a user has reviewed k businesses in a market, only its first k + ``top_n`` positions can be recommended.
    """
    market_stats = ranking.groupBy("market").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("count").alias("reviews"),
    )
    reviewed_counts = market_interactions.groupBy("user_id", "market").agg(
        count("*").alias("known")
    )
    # The global market includes every business the user reviewed, so the maximum count is the user's total.
    user_stats = with_group_totals(
        reviewed_counts, ["user_id"], F.max("known").alias("all_known")
    )
    last_position = least("last", col("first") + col("known") + top_n - 1)
    blocks = lookup_join(user_stats, materialize(market_stats), ["market"]).withColumns(
        {
            "affinity": col("known") / col("all_known"),
            "run": explode(sequence("first", last_position, lit(_POSITION_BLOCK_SIZE))),
        }
    )
    position = explode(
        sequence("run", least(col("run") + _POSITION_BLOCK_SIZE - 1, last_position))
    ).alias("position")
    return blocks.hint("rebalance", "user_id", "run").select(
        "user_id", "market", "affinity", "reviews", position
    )
