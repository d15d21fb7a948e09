"""Rating trends over time and their relationship to check-ins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    regr_slope,
    sqrt,
    unix_date,
    var_pop,
    when,
)

from venuepulse.functions.dates import month_number
from venuepulse.functions.stars import mean_stars, round_rating
from venuepulse.operators.ordered import (
    earlier,
    so_far,
    get_top_n_per_group,
    with_running_aggregates,
)
from venuepulse.plans.events import (
    build_activity_events,
    get_dated_events,
    get_timestamped_events,
    sum_measures_by,
)
from venuepulse.plans.trends import (
    business_week_window,
    compute_numbered_weekly_totals,
    trailing_sum,
)

DAYS_PER_YEAR = 365.25
# Slopes below this magnitude are treated as floating-point error.
_FLAT_SLOPE_TOLERANCE = 1e-9
# Weights double every half-life. Resetting them after this many half-lives (one era) prevents overflow.
_HALF_LIVES_PER_ERA = 500


def compute_cumulative_rating(
    reviews: DataFrame, half_life_weeks: int = 52
) -> DataFrame:
    """Compute each business's lifetime and recency-weighted mean rating as of each week with ratings."""
    cumulative_window = so_far(business_week_window())
    era_weeks = _HALF_LIVES_PER_ERA * half_life_weeks
    weekly_totals = compute_numbered_weekly_totals(
        reviews=reviews.filter(col("stars").isNotNull())
    ).withColumns(
        {
            "era": floor(col("week_number") / era_weeks),
            "weight": F.pow(2.0, pmod("week_number", era_weeks) / half_life_weeks),
        }
    )
    rating_count = F.sum("rating_count").over(cumulative_window)
    return weekly_totals.select(
        "business_id",
        "week_start",
        rating_count.alias("rating_count"),
        (F.sum("star_total").over(cumulative_window) / rating_count).alias(
            "lifetime_stars"
        ),
        (
            _recency_weighted_sum("star_total") / _recency_weighted_sum("rating_count")
        ).alias("decayed_stars"),
    )


def _recency_weighted_sum(measure: str) -> Column:
    """Return a running sum that upweights recent weeks, equivalent to exponential decay when used in a ratio.

    Weights reset in each era so that an outlier date centuries away cannot cause overflow.
    """
    weighted_sum = F.sum(col(measure) * col("weight"))
    current_era_window = so_far(
        Window.partitionBy("business_id", "era").orderBy("week_number")
    )
    previous_era_window = (
        Window.partitionBy("business_id").orderBy("era").rangeBetween(-1, -1)
    )
    carryover = (
        coalesce(weighted_sum.over(previous_era_window), lit(0.0))
        * 0.5**_HALF_LIVES_PER_ERA
    )
    return carryover + weighted_sum.over(current_era_window)


def compute_rating_trend_slopes(reviews: DataFrame) -> DataFrame:
    """Compute the least-squares slope of stars over time for businesses rated on at least two days."""
    slope = regr_slope("stars", unix_date("day")) * DAYS_PER_YEAR
    return (
        get_dated_events(reviews, "business_id", "stars")
        .groupBy("business_id")
        .agg(
            count("*").alias("rating_count"),
            avg("stars").alias("average_stars"),
            when(F.abs(slope) < _FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("stars_per_year"),
            (F.min("day") < F.max("day")).alias("has_slope"),
        )
        .filter("has_slope")
        .drop("has_slope")
    )


def detect_rating_change_points(reviews: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Find the week of the most significant shift in each business's mean rating, e.g. after an ownership change.

    ``evidence`` is the absolute change in mean stars times sqrt(n1 * n2 / (n1 + n2)), where n1 and n2 are the rating
    counts on either side of the split. With a standard deviation of about 1 star, it rarely exceeds 3 by chance.
    """
    prior_window = earlier(business_week_window())
    full_window = Window.partitionBy("business_id")
    count_before = col("ratings_before")
    count_after = col("ratings_after")
    split_totals = compute_numbered_weekly_totals(
        reviews=reviews.filter(col("stars").isNotNull())
    ).select(
        "business_id",
        "week_start",
        F.sum("rating_count").over(prior_window).alias("ratings_before"),
        (
            F.sum("rating_count").over(full_window)
            - F.sum("rating_count").over(prior_window)
        ).alias("ratings_after"),
        F.sum("star_total").over(prior_window).alias("total_before"),
        (
            F.sum("star_total").over(full_window)
            - F.sum("star_total").over(prior_window)
        ).alias("total_after"),
    )
    weight = sqrt(
        count_before.cast("double") * count_after / (count_before + count_after)
    )
    scored_splits = (
        split_totals.filter(least(count_before, count_after) >= min_ratings)
        .withColumn("stars_before", mean_stars("total_before", count_before))
        .withColumn("stars_after", mean_stars("total_after", count_after))
        .withColumn(
            "evidence", F.abs(col("stars_after") - col("stars_before")) * weight
        )
        .drop("total_before", "total_after")
    )
    return get_top_n_per_group(
        scored_splits, ["business_id"], [desc("evidence"), "week_start"], 1
    ).drop("rank")


def compute_rating_checkin_correlation(
    checkins: DataFrame, reviews: DataFrame, max_lag: int = 8
) -> DataFrame:
    """Correlate each week's mean rating with the check-in count ``lag_weeks`` later, per business and lag.

    Weeks without check-ins between the first and last check-in count as 0. At least three pairs are required, and
    the correlation is null if either series is constant.
    """
    week = col("week_number")
    business_window = Window.partitionBy("business_id")
    checkin_week = when(col("checkin_count") > 0, week)
    lags = range(-max_lag, max_lag + 1)
    coefficient = covar_pop("rating", "visits") / sqrt(
        var_pop("rating") * var_pop("visits")
    )
    has_variance = (F.min("rating") < F.max("rating")) & (
        F.min("visits") < F.max("visits")
    )
    correlation = when(
        has_variance,
        when(F.abs(coefficient) < _FLAT_SLOPE_TOLERANCE, 0.0).otherwise(coefficient),
    )
    return (
        compute_numbered_weekly_totals(checkins, reviews)
        .select(
            "business_id",
            round_rating(mean_stars()).alias("rating"),
            (F.min(checkin_week).over(business_window) - week).alias("least_lag"),
            (F.max(checkin_week).over(business_window) - week).alias("greatest_lag"),
            array(
                *(
                    trailing_sum("checkin_count", weeks=1, weeks_ago=-lag)
                    for lag in lags
                )
            ).alias("around"),
        )
        .filter(col("rating").isNotNull())
        .select("*", posexplode("around").alias("index", "visits"))
        .withColumn("lag_weeks", col("index") - max_lag)
        .filter(col("lag_weeks").between(col("least_lag"), col("greatest_lag")))
        .groupBy("business_id", "lag_weeks")
        .agg(count("*").alias("pair_count"), correlation.alias("correlation"))
        .filter(col("pair_count") >= 3)
    )


def get_rating_as_of_checkin(checkins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each business's rating as of each check-in timestamp, using only strictly earlier reviews.

    The as-of join is implemented with running totals over the union of both event types, avoiding an actual join.
    """
    events = get_timestamped_events(
        build_activity_events(checkins, reviews.filter(col("stars").isNotNull())),
        "business_id",
    )
    running_totals = with_running_aggregates(
        sum_measures_by(events.drop("review_count"), "business_id", "time"),
        {
            "rating_count": (F.sum, "rating_count"),
            "star_total": (F.sum, "star_total"),
            "last_review_time": (F.max, when(col("rating_count") > 0, col("time"))),
        },
        keys=["business_id"],
        block=month_number("time"),
        order=["time"],
        frame=earlier,
    )
    return running_totals.filter(col("checkin_count") > 0).select(
        "business_id",
        col("time").alias("checkin_time"),
        "checkin_count",
        coalesce("rating_count", lit(0)).alias("rating_count"),
        mean_stars().alias("average_stars"),
        "last_review_time",
    )


def count_checkins_around_reviews(
    checkins: DataFrame, reviews: DataFrame, days: int = 28
) -> DataFrame:
    """Count a business's check-ins in the ``days`` days before and after each of its review dates."""
    day_window = Window.partitionBy("business_id").orderBy("day_number")

    def sum_checkins_between(start: int, end: int) -> Column:
        return coalesce(
            F.sum("checkin_count").over(day_window.rangeBetween(start, end)), lit(0)
        )

    return (
        sum_measures_by(
            get_dated_events(build_activity_events(checkins, reviews), "business_id"),
            "business_id",
            "day",
        )
        .withColumn("day_number", unix_date("day"))
        .select(
            "business_id",
            col("day").alias("review_day"),
            "review_count",
            mean_stars().alias("average_stars"),
            sum_checkins_between(-days, -1).alias("checkins_before"),
            sum_checkins_between(1, days).alias("checkins_after"),
        )
        .filter(col("review_count") > 0)
    )
