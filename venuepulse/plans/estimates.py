"""Metrics from bounded-size sketches and summaries, for when exact sets or sorts would be too large."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    year,
)

from venuepulse.functions.dates import week_start
from venuepulse.operators.ordered import so_far
from venuepulse.operators.skew import salted_join
from venuepulse.plans.events import (
    build_activity_events,
    union_contributions,
    get_dated_events,
    sum_measures_by,
    compute_weekly_totals,
)
from venuepulse.plans.listings import (
    get_business_attribute,
    explode_business_categories,
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_category_audiences(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the review count and approximate distinct reviewer count per category and year."""
    per_business = (
        get_dated_events(reviews, "user_id", "business_id")
        .groupBy("business_id", year("day").alias("year"))
        .agg(count("*").alias("review_count"), _build_user_sketch().alias("users"))
    )
    per_category = per_business.join(
        explode_business_categories(businesses), "business_id"
    )
    return sum_measures_by(
        per_category,
        "category",
        "year",
        reviewer_estimate=_estimate_distinct_users("users"),
    )


def build_weekly_audience_sketches(
    reviews: DataFrame, tips: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count reviews and tips per state and week, and build an HLL sketch of the ``users`` who wrote them."""
    states = get_business_attribute(businesses, "state")
    contributions = salted_join(
        union_contributions(reviews, tips), states, ["business_id"], "left"
    )
    return (
        get_dated_events(contributions, "user_id", "business_id")
        .groupBy("state", week_start("day").alias("week_start"))
        .agg(count("*").alias("event_count"), _build_user_sketch().alias("users"))
    )


def estimate_rolling_audience(sketches: DataFrame, window_weeks: int = 13) -> DataFrame:
    """Estimate each state's distinct contributors over trailing weeks, using only ``build_weekly_audience_sketches``."""
    weeks_ahead = col("weeks_ahead")
    return (
        sketches.withColumn("weeks_ahead", explode(lit(list(range(window_weeks)))))
        .groupBy("state", date_add("week_start", weeks_ahead * 7).alias("week_start"))
        .agg(
            F.sum(when(weeks_ahead == 0, col("event_count"))).alias("event_count"),
            _estimate_distinct_users("users").alias("audience_estimate"),
        )
        .filter(col("event_count").isNotNull())
    )


def compute_checkin_quantiles(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of weekly check-ins per business for each category.

    Weekly counts have low cardinality: under sqrt(2n) distinct values for n check-ins. Their histogram is
    therefore as small as a quantile sketch, cheaper to build, and exact.
    """
    histogram = (
        compute_weekly_totals(checkins)
        .join(explode_business_categories(businesses), "business_id")
        .groupBy("category", "checkin_count")
        .agg(count("*").alias("weeks"))
    )
    window = Window.partitionBy("category")
    cumulative_share = F.sum("weeks").over(
        so_far(window.orderBy("checkin_count"))
    ) / F.sum("weeks").over(window)
    quantiles = [
        F.min(when(col("reached") >= probability, col("checkin_count"))).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    by_category = histogram.withColumn("reached", cumulative_share).groupBy("category")
    return by_category.agg(F.sum("weeks").alias("value_count"), *quantiles)


def find_busiest_names(
    checkins: DataFrame, businesses: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the business names, including chains, with at least ``min_share`` of check-ins at named businesses.

    Check-ins must be aggregated per business before names are joined, and after that a sketch would save
    nothing. ``checkin_estimate`` is therefore exact.
    """
    per_business = sum_measures_by(
        get_dated_events(build_activity_events(checkins)), "business_id"
    )
    per_name = sum_measures_by(
        per_business.join(
            get_business_attribute(businesses, "name").dropna(), "business_id"
        ),
        "name",
    )
    return per_name.select(
        "name",
        col("checkin_count").alias("checkin_estimate"),
        per_name.agg(F.sum("checkin_count")).scalar().alias("checkin_total"),
    ).filter(col("checkin_estimate") / col("checkin_total") >= min_share)


def _build_user_sketch() -> Column:
    # Hash the id first, since HLL sketches ignore empty strings.
    return hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K)


def _estimate_distinct_users(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))
