"""Predict which businesses have closed from the recency and frequency of their activity."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    lit,
    log1p,
    percentile,
    unix_date,
    when,
)

from venuepulse.models.folds import business_fold
from venuepulse.models.logistic import fit_scorer
from venuepulse.operators.combine import union_by_name
from venuepulse.plans.events import build_activity_events, get_dated_events
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import map_concurrently

_NUM_FOLDS = 3
# The reference date is this quantile of the businesses' last activity dates, which makes it robust to outliers.
_REFERENCE_DATE_QUANTILE = 0.95
# Added to every activity span to avoid an inflated event rate for a business active on only one day.
_MIN_SPAN_DAYS = 30


def closed_business_scores(
    businesses: DataFrame, checkins: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the ``closed`` label and an out-of-fold ``closed_score`` for each listed business."""
    examples = _build_training_examples(businesses, checkins, reviews)

    def score_fold(fold: int) -> DataFrame:
        is_held_out = business_fold(_NUM_FOLDS) == fold
        train_df = examples.filter(~is_held_out & F.col("label").isNotNull())
        return fit_scorer(train_df, "closed_score", regularization=0.01, iterations=15)(
            examples.filter(is_held_out)
        )

    predictions = union_by_name(
        map_concurrently(businesses.sparkSession, score_fold, range(_NUM_FOLDS))
    )
    return predictions.select(
        "business_id", F.col("label").alias("closed"), "closed_score"
    )


def _build_training_examples(
    businesses: DataFrame, checkins: DataFrame, reviews: DataFrame
) -> DataFrame:
    is_closed = F.max(when(F.col("is_open") == 0, 1).when(F.col("is_open") == 1, 0))
    epoch_day = unix_date("day")
    activity_stats = (
        get_dated_events(build_activity_events(checkins, reviews), "business_id")
        .groupBy("business_id")
        .agg(
            count("*").alias("events"),
            F.min(epoch_day).alias("first_day"),
            F.max(epoch_day).alias("last_day"),
        )
    )
    examples = materialize(
        businesses.groupBy("business_id")
        .agg(is_closed.alias("label"))
        .join(activity_stats, "business_id", "left")
    )
    reference_day = (
        examples.agg(percentile("last_day", _REFERENCE_DATE_QUANTILE)).first()[0] or 0.0
    )

    days_inactive = greatest(reference_day - F.col("last_day"), lit(0))
    span_days = F.col("last_day") - F.col("first_day") + _MIN_SPAN_DAYS
    expected_missed_events = days_inactive * F.col("events") / span_days
    never_active = F.col("events").isNull().cast("int")
    feature_cols = [
        days_inactive,
        expected_missed_events,
        F.col("events"),
        never_active,
    ]
    features = array_to_vector(
        array(*(log1p(coalesce(col, lit(0))) for col in feature_cols))
    )
    return examples.select("business_id", "label", features.alias("features"))
