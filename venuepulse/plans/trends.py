"""Weekly activity trends for each business."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lag,
    last,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from venuepulse.functions.columns import ColumnOrName
from venuepulse.functions.dates import week_number
from venuepulse.functions.stars import UNRATED, mean_stars, round_rating
from venuepulse.operators.ordered import so_far
from venuepulse.plans.events import compute_weekly_totals


def build_dense_weekly_series(checkins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return every week from a business's first to last active week, with the forward-filled rating and its age.

    Window functions run over active weeks only; each row is then exploded to fill the gap that follows it.
    """
    week = col("week_number")
    week_offset = col("weeks_ahead")
    weekly_rating = when(
        col("rating_count") > 0, struct(week, round_rating(mean_stars()).alias("stars"))
    )
    return (
        compute_numbered_weekly_totals(checkins, reviews)
        .withColumn(
            "last_rated",
            last(weekly_rating, ignorenulls=True).over(so_far(business_week_window())),
        )
        .withColumn(
            "quiet_weeks",
            coalesce(lead(week).over(business_week_window()) - week - 1, lit(0)),
        )
        .withColumn("weeks_ahead", explode(sequence(lit(0), "quiet_weeks")))
        .select(
            "business_id",
            date_add("week_start", week_offset * 7).alias("week_start"),
            when(week_offset == 0, col("checkin_count"))
            .otherwise(0)
            .alias("checkin_count"),
            coalesce("last_rated.stars", lit(UNRATED)).alias("average_stars"),
            (week + week_offset - col("last_rated.week_number")).alias(
                "rating_age_weeks"
            ),
        )
    )


def compute_rolling_activity(checkins: DataFrame) -> DataFrame:
    """Compute trailing 4- and 13-week check-in totals, and year-over-year growth of the 13-week total."""
    current_total = col("last_13_weeks")
    prior_year_total = col("year_ago_13_weeks")
    return (
        compute_numbered_weekly_totals(checkins)
        .select(
            "business_id",
            "week_start",
            "checkin_count",
            trailing_sum("checkin_count", weeks=4).alias("last_4_weeks"),
            trailing_sum("checkin_count", weeks=13).alias("last_13_weeks"),
            trailing_sum("checkin_count", weeks=13, weeks_ago=52).alias(
                "year_ago_13_weeks"
            ),
        )
        .withColumn(
            "growth", try_divide(current_total - prior_year_total, prior_year_total)
        )
    )


def detect_checkin_spikes(
    checkins: DataFrame,
    baseline_weeks: int = 12,
    z_threshold: int = 3,
    min_checkins: int = 5,
) -> DataFrame:
    """Find weeks whose check-ins exceed the preceding weeks' mean by more than ``z_threshold`` standard deviations.

    The comparison uses integer arithmetic so that rounding cannot misclassify a week exactly at the threshold.
    Squares use decimals because they overflow 64-bit integers for very high-volume businesses.
    """
    checkin_count = col("checkin_count")
    baseline_total = col("baseline_total")
    # These are n * (count - mean) and n^2 * variance, for a baseline of n weeks.
    scaled_deviation = baseline_weeks * checkin_count - baseline_total
    scaled_variance = baseline_weeks * col("baseline_squares") - _exact_square(
        baseline_total
    )
    return (
        compute_numbered_weekly_totals(checkins)
        .withColumns(
            {
                "weeks_known": col("week_number")
                - F.min("week_number").over(so_far(business_week_window())),
                "baseline_total": trailing_sum(
                    checkin_count, baseline_weeks, weeks_ago=1
                ),
                "baseline_squares": trailing_sum(
                    _exact_square(checkin_count), baseline_weeks, weeks_ago=1
                ),
            }
        )
        .filter(
            (col("weeks_known") >= baseline_weeks) & (checkin_count >= min_checkins)
        )
        .filter(
            (scaled_deviation > 0)
            & (_exact_square(scaled_deviation) > z_threshold**2 * scaled_variance)
        )
        .select(
            "business_id",
            "week_start",
            "checkin_count",
            (baseline_total / baseline_weeks).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_weeks).alias("baseline_sd"),
        )
    )


def find_activity_streaks(checkins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find each business's streaks of consecutive active weeks, with the length of the gap before each streak."""
    week = col("week_number")
    return (
        compute_numbered_weekly_totals(checkins, reviews)
        .withColumn("quiet_weeks", week - lag(week).over(business_week_window()) - 1)
        # Gaps and islands: week number minus row number is constant within a streak, so it identifies the streak.
        .withColumn("run", week - row_number().over(business_week_window()))
        .groupBy("business_id", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").cast("int").alias("week_count"),
            F.sum(col("checkin_count") + col("review_count")).alias("event_count"),
            min_by("quiet_weeks", week).alias("quiet_weeks_before"),
        )
        .drop("run")
    )


def compute_numbered_weekly_totals(
    checkins: DataFrame | None = None, reviews: DataFrame | None = None
) -> DataFrame:
    """Compute weekly totals with the ``week_number`` required by ``business_week_window`` and ``trailing_sum``."""
    return compute_weekly_totals(checkins, reviews).withColumn(
        "week_number", week_number("week_start")
    )


def business_week_window() -> WindowSpec:
    """Return a window partitioned by business and ordered by week number."""
    return Window.partitionBy("business_id").orderBy("week_number")


def trailing_sum(column: ColumnOrName, weeks: int, weeks_ago: int = 0) -> Column:
    """Sum ``column`` per business over ``weeks`` calendar weeks, ending ``weeks_ago`` weeks before the current row."""
    window = business_week_window().rangeBetween(1 - weeks - weeks_ago, -weeks_ago)
    return coalesce(F.sum(column).over(window), lit(0))


def _exact_square(value: Column) -> Column:
    decimal_value = value.cast("decimal(15, 0)")
    return decimal_value * decimal_value
