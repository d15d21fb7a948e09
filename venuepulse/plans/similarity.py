"""Exact Jaccard similarity between businesses, based on their reviewer sets.

Overlaps are counted with a self-join on user, whose cost is quadratic in the number of businesses per user. *Prolific*
users would be too expensive, so they are excluded from that join regardless of how many there are. Instead, each
business stores its prolific users in the ``regulars`` column. Pairs that share only prolific users are found with
prefix and size filtering (Xiao et al., 2009), using each business's current top-N similarity as the threshold.

Pairs far outnumber reviews, so business IDs are replaced with numeric surrogate IDs until ranking is complete. The
surrogate IDs preserve the original sort order, so tie-breaking is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
)

from venuepulse.functions.columns import all_not_null, evaluate_once
from venuepulse.operators.combine import union_by_name
from venuepulse.operators.ordered import (
    get_top_n_per_group,
    with_global_row_number,
    with_increasing_id,
)
from venuepulse.operators.skew import lookup_join, salted_join, tiled_join
from venuepulse.runtime.scratch import materialize

_MIN_SHARED_USERS = 2
_PAIR_KEYS = ["business_id", "other_id"]
_METRIC_COLUMNS = ["shared_users", "similarity"]
# Seed pairs compare businesses with similar reviewer counts, within blocks of this many index entries.
_NEIGHBOURHOOD_SIZE = 256


def find_similar_businesses(
    reviews: DataFrame, top_n: int = 5, prolific_from: int = 500
) -> DataFrame:
    """Return the ``top_n`` most similar businesses for each business, among those sharing at least two users.

    Users who reviewed at least ``prolific_from`` businesses are treated as prolific. This affects only performance.
    """
    visits = materialize(
        reviews.select("user_id", "business_id")
        .filter(all_not_null("user_id", "business_id"))
        .distinct()
    )
    prolific_counts = (
        visits.groupBy("user_id").count().filter(col("count") >= prolific_from)
    )
    prolific_users = with_increasing_id(
        prolific_counts, ["count", "user_id"], "regular"
    ).drop("count")
    tagged_visits = lookup_join(visits, prolific_users, ["user_id"], "left")
    prolific_ids = sort_array(collect_list("regular")).alias("regulars")
    all_sets = tagged_visits.groupBy("business_id").agg(
        count("*").alias("size"), prolific_ids
    )
    user_sets = with_global_row_number(
        all_sets.filter(col("size") >= _MIN_SHARED_USERS), ["business_id"], "number"
    )
    id_mapping = user_sets.select("business_id", "number")
    ordinary_visits = tagged_visits.filter(col("regular").isNull()).drop("regular")
    mapped_visits = materialize(
        salted_join(ordinary_visits, id_mapping, ["business_id"]).select(
            "user_id", "number"
        )
    )

    top_pairs = materialize(
        _lists(_use_surrogate_ids(mapped_visits), _use_surrogate_ids(user_sets), top_n)
    )
    return _restore_business_ids(top_pairs, id_mapping).select(
        "business_id", "rank", "other_id", *_METRIC_COLUMNS
    )


def _use_surrogate_ids(rows: DataFrame) -> DataFrame:
    return rows.drop("business_id").withColumnRenamed("number", "business_id")


def _restore_business_ids(top_pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Map surrogate IDs back to business IDs.

    The ``other_number`` join is salted: a business has few results of its own, but may appear in every other's top N.
    """
    pairs = top_pairs.withColumnsRenamed(
        {"business_id": "number", "other_id": "other_number"}
    )
    return salted_join(
        pairs, id_mapping.toDF("other_id", "other_number"), ["other_number"]
    ).join(id_mapping, "number")


def _lists(ordinary_visits: DataFrame, user_sets: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` ranked pairs for each business, counting both ordinary and prolific shared users."""
    top_pairs = _get_top_pairs(
        _find_pairs_sharing_ordinary_users(ordinary_visits, user_sets), top_n
    )
    eligible = user_sets.filter(size("regulars") >= _MIN_SHARED_USERS)
    if not eligible.isEmpty():
        # Given identical prolific users, smaller reviewer sets score higher, so only the smallest can reach a top N.
        smallest_sets = get_top_n_per_group(
            eligible, ["regulars"], ["size", "business_id"], top_n + 1
        ).drop("rank")
        entries = with_increasing_id(
            _build_prefix_index(smallest_sets),
            ["regular", "size", "regulars", "business_id"],
            "entry",
        )
        top_pairs = materialize(
            _get_top_pairs(
                _merge_pairs(top_pairs, _generate_seed_pairs(entries, top_n)), top_n
            )
        )
        top_pairs = _get_top_pairs(
            _merge_pairs(
                top_pairs,
                _find_pairs_sharing_prolific_users(
                    eligible, entries.drop("entry"), top_pairs, top_n
                ),
            ),
            top_n,
        )
    return top_pairs


def _find_pairs_sharing_ordinary_users(
    visits: DataFrame, user_sets: DataFrame
) -> DataFrame:
    """Score the full overlap of each pair sharing a non-prolific user once, then emit it in both directions."""
    overlap_counts = (
        tiled_join(visits, _rename_as_other(visits), ["user_id"])
        .filter(col("business_id") < col("other_id"))
        .groupBy(_PAIR_KEYS)
        .count()
    )
    pairs = lookup_join(
        lookup_join(overlap_counts, user_sets, ["business_id"]),
        _rename_as_other(user_sets),
        ["other_id"],
    )
    symmetric_keys = stack(lit(2), *_PAIR_KEYS, *_PAIR_KEYS[::-1]).alias(*_PAIR_KEYS)
    return _score_pairs(pairs, ordinary_users=col("count")).select(
        symmetric_keys, *_METRIC_COLUMNS
    )


def _generate_seed_pairs(entries: DataFrame, top_n: int) -> DataFrame:
    """Generate cheap seed pairs from nearby index entries, used only to tighten the thresholds of the full search."""
    window = (
        Window.partitionBy(floor(col("entry") / _NEIGHBOURHOOD_SIZE))
        .orderBy("entry")
        .rowsBetween(-top_n, top_n)
    )
    neighbours = (
        collect_list(struct("business_id", "size", "regulars"))
        .over(window)
        .alias("others")
    )
    neighbour_columns = inline("others").alias(
        "other_id", "other_size", "other_regulars"
    )
    pairs = entries.select("*", neighbours).select("*", neighbour_columns)
    return _score_pairs(pairs).select(*_PAIR_KEYS, *_METRIC_COLUMNS)


def _find_pairs_sharing_prolific_users(
    eligible: DataFrame, entries: DataFrame, top_pairs: DataFrame, top_n: int
) -> DataFrame:
    """Find all pairs that reach a business's top N on shared prolific users alone.

    Businesses with the same prolific users and reviewer count are grouped so they probe the index only once.
    """
    group_keys = ["regulars", "size"]
    thresholds = top_pairs.filter(col("rank") == top_n).select(
        "business_id", "similarity"
    )
    min_threshold = F.min(coalesce("similarity", lit(0.0))).alias("floor")
    probes = _build_prefix_index(
        eligible.join(thresholds, "business_id", "left")
        .groupBy(group_keys)
        .agg(min_threshold)
    )
    matches = _score_pairs(_worth_comparing(probes, entries)).filter(
        col("similarity") >= col("floor")
    )
    # The join emits a pair once per shared prolific user. Deduplicate by keeping the least frequent user's row.
    unique_matches = matches.filter(col("regular") == col("shared")[0]).select(
        *group_keys, "other_id", *_METRIC_COLUMNS
    )
    # Keep one extra candidate because a business also matches itself.
    candidates = materialize(
        get_top_n_per_group(
            unique_matches, group_keys, [desc("similarity"), "other_id"], top_n + 1
        )
    )
    return lookup_join(eligible, candidates, group_keys).select(
        *_PAIR_KEYS, *_METRIC_COLUMNS
    )


def _worth_comparing(seekers: DataFrame, entries: DataFrame) -> DataFrame:
    """Probe the prefix index with ``seekers``, keeping pairs whose similarity could reach the ``floor`` threshold.

    From the matched prolific user onward, the overlap of two sets is bounded by the length of the shorter suffix.
    """
    prefixes = materialize(seekers.filter(col("rest") / col("size") >= col("floor")))
    upper_bound = _jaccard(least("rest", "other_rest"))
    return tiled_join(prefixes, _rename_as_other(entries), ["regular"]).filter(
        upper_bound >= col("floor")
    )


def _build_prefix_index(user_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per prolific user (``regular``) that could be a pair's least frequent shared one.

    ``rest`` is the length of the suffix starting at that user.
    """
    exploded = user_sets.select("*", posexplode("regulars").alias("index", "regular"))
    suffix_length = size("regulars") - col("index")
    return (
        exploded.withColumn("rest", suffix_length)
        .filter(suffix_length >= _MIN_SHARED_USERS)
        .drop("index")
    )


def _score_pairs(pairs: DataFrame, ordinary_users: Column | int = 0) -> DataFrame:
    shared_users = (size("shared") + ordinary_users).cast("long")
    return (
        pairs.withColumn(
            "shared", evaluate_once(array_intersect("regulars", "other_regulars"))
        )
        .filter(shared_users >= _MIN_SHARED_USERS)
        .withColumns(
            {"shared_users": shared_users, "similarity": _jaccard(shared_users)}
        )
    )


def _merge_pairs(existing_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate pairs, dropping self-matches.

    Taking the maximum preserves the full overlap of a pair that was also scored on prolific users alone.
    """
    return (
        union_by_name([existing_pairs, new_pairs])
        .filter(col("business_id") != col("other_id"))
        .groupBy(_PAIR_KEYS)
        .agg(*(F.max(metric).alias(metric) for metric in _METRIC_COLUMNS))
    )


def _get_top_pairs(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most similar pairs for each business. ``pairs`` must already be deduplicated."""
    return get_top_n_per_group(
        pairs, ["business_id"], [desc("similarity"), "other_id"], top_n
    )


def _jaccard(shared_users: Column) -> Column:
    return shared_users / (col("size") + col("other_size") - shared_users)


def _rename_as_other(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {
            "business_id": "other_id",
            "size": "other_size",
            "regulars": "other_regulars",
            "rest": "other_rest",
        }
    )
