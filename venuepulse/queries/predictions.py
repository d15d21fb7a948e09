"""Model queries that return predictions, with held-out ground truth where available."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from venuepulse.models import (
    categories,
    closures,
    forecast,
    offsets,
    recommendations,
    review_bursts,
    sentiment,
    topics,
    visit_patterns,
)
from venuepulse.sources.tables import Tables

TRAINING_CUTOFF = date(2022, 1, 1)
FORECAST_START = date(2022, 10, 3)


def debiased_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust ratings for per-user rating bias."""
    return offsets.debiased_ratings(Tables(spark, data_dir).reviews)


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual ratings on or after the cutoff, training on earlier ratings."""
    return offsets.predict_ratings(Tables(spark, data_dir).reviews, cutoff)


def recommend_businesses(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten businesses to each user, excluding those they had reviewed by the cutoff."""
    return recommendations.recommend_businesses(Tables(spark, data_dir).reviews, cutoff)


def review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the sentiment of all tips and of reviews from the cutoff onward."""
    tables = Tables(spark, data_dir)
    return sentiment.predict_review_sentiment(tables.reviews, tables.tips, cutoff)


def checkin_forecast(
    spark: SparkSession, data_dir: str, first_monday: date = FORECAST_START
) -> DataFrame:
    """Forecast twelve weeks of check-ins per business and include the actual counts."""
    return forecast.checkin_forecast(Tables(spark, data_dir).checkins, first_monday)


def closed_business_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each business has closed and include its listed status."""
    tables = Tables(spark, data_dir)
    return closures.closed_business_scores(
        tables.businesses, tables.checkins, tables.reviews
    )


def visit_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into four clusters by hourly check-in pattern."""
    return visit_patterns.cluster_visit_patterns(Tables(spark, data_dir).checkins)


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each business from its review text."""
    tables = Tables(spark, data_dir)
    return categories.suggest_categories(tables.reviews, tables.businesses)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics per business and year, along with the business's rating."""
    return topics.extract_review_topics(Tables(spark, data_dir).reviews)


def suspicious_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each business and week with reviews for signs of rating manipulation."""
    tables = Tables(spark, data_dir)
    return review_bursts.score_review_bursts(
        tables.reviews, tables.user_profiles, tables.checkins
    )
