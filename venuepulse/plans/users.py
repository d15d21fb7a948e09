"""Activity summaries and cohort retention for users who write reviews and tips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, trunc

from venuepulse.functions.dates import month_number
from venuepulse.functions.stars import mean_stars
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.plans.events import union_contributions, get_dated_events
from venuepulse.plans.friends import build_friendship_edges


def build_user_summary(
    user_profiles: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return friend, review and tip counts and the mean rating given for each user with a profile."""
    count_columns = [
        "friend_count",
        "mutual_count",
        "review_count",
        "tip_count",
        "business_count",
        "useful_votes",
    ]
    profiles = user_profiles.select("user_id", lit(1).alias("profile_count"))
    return (
        union_by_name(
            [
                profiles,
                _compute_friendship_counts(user_profiles),
                _aggregate_user_business_activity(reviews, tips),
            ]
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("profile_count", *count_columns, "rating_count", "star_total")
        )
        .filter(col("profile_count") > 0)
        .select("user_id", *count_columns, mean_stars().alias("average_stars"))
    )


def _compute_friendship_counts(user_profiles: DataFrame) -> DataFrame:
    is_mutual = (col("user_lists") & col("friend_lists")).cast("int")
    endpoint_counts = [
        struct(
            col(f"{endpoint}_id").alias("user_id"),
            col(f"{endpoint}_lists").cast("int").alias("friend_count"),
            is_mutual.alias("mutual_count"),
        )
        for endpoint in ("user", "friend")
    ]
    return build_friendship_edges(user_profiles).select(inline(array(*endpoint_counts)))


def _aggregate_user_business_activity(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    contributions = union_by_name(
        [
            reviews.select(
                "user_id",
                "business_id",
                "stars",
                "useful",
                lit(1).alias("review_count"),
            ),
            tips.select("user_id", "business_id", lit(1).alias("tip_count")),
        ]
    )
    return (
        contributions.groupBy("user_id", "business_id")
        .agg(
            *sum_columns("review_count", "tip_count"),
            F.sum("useful").alias("useful_votes"),
            count("stars").alias("rating_count"),
            F.sum("stars").alias("star_total"),
        )
        .withColumn("business_count", col("business_id").isNotNull().cast("int"))
    )


def compute_contributor_retention(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping users by the month of their first review or tip."""
    active_months = (
        get_dated_events(union_contributions(reviews, tips), "user_id")
        .select("user_id", trunc("day", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = month_number("month") - month_number("cohort_month")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        # The whole cohort is active in its first month, so the maximum active user count equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
