"""Totals and rankings across businesses, categories, states and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    month,
    percentile,
    try_divide,
    when,
    year,
)

from venuepulse.functions.dates import (
    chart_date,
    iso_week_end,
    iso_week_key,
    week_key,
    week_label,
)
from venuepulse.functions.stars import mean_stars
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.operators.ordered import get_top_n_per_group
from venuepulse.operators.skew import with_group_totals
from venuepulse.plans.events import (
    build_activity_events,
    explode_checkins,
    get_dated_events,
    sum_measures_by,
    compute_weekly_totals,
    with_day,
)
from venuepulse.plans.listings import (
    get_business_attribute,
    explode_business_categories,
)
from venuepulse.runtime.scratch import materialize


def build_week_calendar(checkins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Map each active day to its week key, chart date and label, alongside its ISO week to expose mismatches."""
    daily_counts = (
        get_dated_events(build_activity_events(checkins, reviews))
        .groupBy("day")
        .agg(count("*").alias("event_count"))
    )
    return (
        daily_counts.withColumns(
            {"week": week_key("day"), "iso_week": iso_week_key("day")}
        )
        .withColumn("chart_date", chart_date("week"))
        .withColumns(
            {
                "week_label": week_label("chart_date"),
                "iso_sunday": iso_week_end("iso_week"),
            }
        )
    )


def compute_category_weekly_stats(
    checkins: DataFrame, reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Aggregate check-ins, reviews, mean rating and active businesses by category and week."""
    weekly_totals = compute_weekly_totals(checkins, reviews).join(
        explode_business_categories(businesses), "business_id"
    )
    return sum_measures_by(
        weekly_totals, "category", "week_start", active_businesses=count("*")
    ).select(
        "category",
        "week_start",
        "checkin_count",
        "review_count",
        mean_stars().alias("average_stars"),
        "active_businesses",
    )


def build_state_period_rollup(
    checkins: DataFrame, reviews: DataFrame, tips: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Roll up activity by state and month, with yearly, state and grand totals identified by ``level``."""
    events = get_dated_events(
        build_activity_events(checkins, reviews, tips), "business_id"
    )
    monthly_totals = sum_measures_by(
        events, "business_id", year("day").alias("year"), month("day").alias("month")
    )
    level = (
        when(grouping("state") == 1, "all")
        .when(grouping("year") == 1, "state")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    count_columns = ["checkin_count", "review_count", "tip_count"]
    return (
        monthly_totals.join(
            get_business_attribute(businesses, "state"), "business_id", "left"
        )
        .rollup("state", "year", "month")
        .agg(
            level.alias("level"),
            *sum_columns(*count_columns),
            mean_stars(F.sum("star_total"), F.sum("rating_count")).alias(
                "average_stars"
            ),
            count_distinct("business_id").alias("active_businesses"),
        )
        .select(
            "level",
            "state",
            "year",
            "month",
            *count_columns,
            "average_stars",
            "active_businesses",
        )
    )


def get_top_businesses(
    checkins: DataFrame, reviews: DataFrame, businesses: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` businesses by check-in count for each state and category, with their mean rating."""
    ratings = reviews.groupBy("business_id").agg(avg("stars").alias("average_stars"))
    candidates = (
        sum_measures_by(
            get_dated_events(build_activity_events(checkins)), "business_id"
        )
        .join(get_business_attribute(businesses, "state"), "business_id")
        .join(ratings, "business_id", "left")
        .join(explode_business_categories(businesses), "business_id")
    )
    ranked = get_top_n_per_group(
        candidates, ["state", "category"], [desc("checkin_count"), "business_id"], top_n
    )
    return ranked.select(
        "state", "category", "rank", "business_id", "checkin_count", "average_stars"
    )


def compare_branches(
    checkins: DataFrame, reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compare each branch with the rest of its chain, which the drill-down shows only in aggregate."""
    measures = ["checkin_count", "rating_count", "star_total"]
    branches = (
        get_business_attribute(businesses, "name")
        .join(
            sum_measures_by(
                get_dated_events(build_activity_events(checkins, reviews)),
                "business_id",
            ),
            "business_id",
            "left",
        )
        .fillna(0, measures)
    )
    chain_totals = [F.sum(measure).alias(f"chain_{measure}") for measure in measures]
    other_totals = {
        measure: col(f"chain_{measure}") - col(measure) for measure in measures
    }
    return (
        with_group_totals(
            branches, ["name"], count("*").alias("branch_count"), *chain_totals
        )
        .filter(col("branch_count") > 1)
        .select(
            "name",
            "business_id",
            "branch_count",
            "checkin_count",
            try_divide("checkin_count", "chain_checkin_count").alias("checkin_share"),
            mean_stars().alias("average_stars"),
            mean_stars(other_totals["star_total"], other_totals["rating_count"]).alias(
                "other_branches_stars"
            ),
        )
    )


def build_business_summary(
    checkins: DataFrame, reviews: DataFrame, tips: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Build a lifetime summary for each business ID in any input, including inactive and unlisted businesses."""
    day = col("day")
    # Three aggregations read the reviews, so materialize them to parse the dates only once.
    parsed_reviews = materialize(
        with_day(reviews).select("business_id", "user_id", "stars", day)
    )
    all_records = union_by_name(
        [
            businesses.select("business_id", lit(True).alias("listed")),
            checkins.select("business_id"),
            with_day(explode_checkins(checkins)).select(
                "business_id", day, day.alias("checkin_day")
            ),
            parsed_reviews.select("business_id", day, day.alias("review_day")),
            with_day(tips).select("business_id", day, day.alias("tip_day")),
        ]
    )
    activity_stats = all_records.groupBy("business_id").agg(
        (count("listed") > 0).alias("listed"),
        *(
            count(f"{event_type}_day").alias(f"{event_type}_count")
            for event_type in ("checkin", "review", "tip")
        ),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    return (
        activity_stats.filter(col("business_id").isNotNull())
        .join(
            _compute_review_stats(parsed_reviews.filter(day.isNotNull())),
            "business_id",
            "left",
        )
        .fillna({"reviewer_count": 0})
        .select(
            "business_id",
            "listed",
            "checkin_count",
            "review_count",
            "tip_count",
            "reviewer_count",
            "average_stars",
            "median_stars",
            "first_day",
            "last_day",
        )
    )


def _compute_review_stats(valid_reviews: DataFrame) -> DataFrame:
    """Compute the distinct reviewer count and the mean and median rating for each business.

    The median uses a histogram, which has one row per star value regardless of review volume.
    """
    reviewer_counts = valid_reviews.groupBy("business_id").agg(
        count_distinct("user_id").alias("reviewer_count")
    )
    histogram = valid_reviews.groupBy("business_id", "stars").agg(
        count("stars").alias("ratings")
    )
    rating_stats = histogram.groupBy("business_id").agg(
        mean_stars(F.sum(col("stars") * col("ratings")), F.sum("ratings")).alias(
            "average_stars"
        ),
        percentile("stars", 0.5, col("ratings")).alias("median_stars"),
    )
    return reviewer_counts.join(rating_stats, "business_id")
