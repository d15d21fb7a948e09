"""Detect weeks in which a business's rating may have been manipulated.

A review campaign shows up as more reviews than check-ins explain and ratings that deviate from the business's
baseline, often from users who are friends or have new accounts. The score is intended for manual review and is
not a probability.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from venuepulse.functions.dates import parse_date, week_start
from venuepulse.functions.stars import mean_stars, is_valid_rating
from venuepulse.graph.influence import shared_visits
from venuepulse.operators.skew import salted_join
from venuepulse.plans.events import get_dated_events
from venuepulse.plans.trends import compute_numbered_weekly_totals, trailing_sum
from venuepulse.plans.versions import get_latest_reviews
from venuepulse.runtime.scratch import materialize

_WEEK_KEYS = ["business_id", "week_start"]
_BASELINE_WEEKS = 26
_NEW_ACCOUNT_DAYS = 30
# Approximate standard deviation of a single business's star ratings.
_STARS_STDDEV = 1.0
# A business's baseline rating is shrunk toward the market mean, which is weighted as this many ratings.
_MARKET_PRIOR_WEIGHT = 2
# Cap each signal at this many standard deviations, so that flagging a week requires at least two signals.
_MAX_SIGNAL_SCORE = 5.0
_SUSPICIOUS_SCORE_THRESHOLD = 4.0
_MIN_REVIEWS = 3


def score_review_bursts(
    reviews: DataFrame, user_profiles: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Return the manipulation signals and their combined score for each business and week with reviews.

    Reviews are deduplicated to their latest version. The ``*_surprise`` columns are z-scores. The four signals are
    combined as in Stouffer's method, so a missing signal does not mask the others.
    """
    stars = when(is_valid_rating("stars"), col("stars")).alias("stars")
    latest_reviews = get_latest_reviews(reviews.withColumn("text", lit("")))
    ratings = materialize(
        latest_reviews.select("user_id", "business_id", "date", stars)
    )
    weekly_signals = _compute_weekly_anomaly_scores(checkins, ratings).join(
        _compute_author_shares(ratings, user_profiles), _WEEK_KEYS, "left"
    )

    excess_volume = greatest(
        col("volume_surprise") - greatest("checkin_surprise", lit(0.0)), lit(0.0)
    )
    # A proportion over n samples has a standard deviation of at most 1 / (2 * sqrt(n)).
    share_scores = (
        2 * sqrt("review_count") * col(share_col)
        for share_col in ("tied_share", "newcomer_share")
    )
    signals = [excess_volume, F.abs("star_surprise"), *share_scores]
    score = (
        sum(least(signal, lit(_MAX_SIGNAL_SCORE)) for signal in signals)
        / len(signals) ** 0.5
    )
    return (
        weekly_signals.fillna(0.0, ["star_surprise", "tied_share", "newcomer_share"])
        .withColumn("burst_score", score)
        .withColumn(
            "suspicious",
            (col("burst_score") >= _SUSPICIOUS_SCORE_THRESHOLD)
            & (col("review_count") >= _MIN_REVIEWS),
        )
    )


def _compute_weekly_anomaly_scores(
    checkins: DataFrame, reviews: DataFrame
) -> DataFrame:
    business_window = Window.partitionBy("business_id")
    history_weeks = col("week_number") - F.min("week_number").over(business_window)

    def compute_z_score(count_col: str) -> Column:
        baseline = trailing_sum(count_col, _BASELINE_WEEKS, weeks_ago=1) / least(
            history_weeks + 1, lit(_BASELINE_WEEKS)
        )
        # The Anscombe transform stabilizes variance, giving counts of any size a standard deviation of about 1.
        return 2 * (sqrt(col(count_col) + 3 / 8) - sqrt(baseline + 3 / 8))

    def sum_other_weeks(measure: str) -> Column:
        return F.sum(measure).over(business_window) - col(measure)

    market_mean = lit(reviews.agg(avg("stars")).first()[0]).cast("double")
    weight = sum_other_weeks("rating_count") + _MARKET_PRIOR_WEIGHT
    baseline_stars = (
        sum_other_weeks("star_total") + _MARKET_PRIOR_WEIGHT * market_mean
    ) / weight
    variance = try_divide(lit(1), "rating_count") + 1 / weight
    return (
        compute_numbered_weekly_totals(checkins, reviews)
        .select(
            *_WEEK_KEYS,
            "review_count",
            mean_stars().alias("average_stars"),
            baseline_stars.alias("usual_stars"),
            compute_z_score("review_count").alias("volume_surprise"),
            compute_z_score("checkin_count").alias("checkin_surprise"),
            ((mean_stars() - baseline_stars) / (_STARS_STDDEV * sqrt(variance))).alias(
                "star_surprise"
            ),
        )
        .filter(col("review_count") > 0)
    )


def _compute_author_shares(reviews: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Compute two shares of review authors for each business and week.

    ``tied_share`` covers authors with a friend among the others, and ``newcomer_share`` covers new or unknown accounts.
    """
    authors = materialize(
        get_dated_events(reviews, "user_id", "business_id")
        .select("user_id", "business_id", week_start("day").alias("week_start"))
        .distinct()
    )
    connected_author_counts = (
        shared_visits(user_profiles, authors, _WEEK_KEYS)
        .select(*_WEEK_KEYS, explode(array("user_id", "friend_id")).alias("user_id"))
        .groupBy(*_WEEK_KEYS)
        .agg(count_distinct("user_id").alias("tied"))
    )
    signup_dates = user_profiles.groupBy("user_id").agg(
        F.min(parse_date("member_since")).alias("since")
    )
    is_established = datediff("week_start", "since") > _NEW_ACCOUNT_DAYS
    return (
        salted_join(authors, signup_dates, ["user_id"], "left")
        .groupBy(*_WEEK_KEYS)
        .agg(count("*").alias("authors"), count_if(is_established).alias("established"))
        .join(connected_author_counts, _WEEK_KEYS, "left")
        .select(
            *_WEEK_KEYS,
            (col("tied") / col("authors")).alias("tied_share"),
            (1 - col("established") / col("authors")).alias("newcomer_share"),
        )
    )
