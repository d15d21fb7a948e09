"""Queries for each business's weekly time series and derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from venuepulse.plans import ratings, trends, weekly
from venuepulse.queries.workspace import (
    build_facts_from_tables,
    stringify_array_columns,
)
from venuepulse.sources.tables import Tables


def weekly_business_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-in counts and forward-filled ratings per business and week, with name, state and categories."""
    return stringify_array_columns(build_facts_from_tables(Tables(spark, data_dir)))


def weekly_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per business and week."""
    return weekly.compute_weekly_checkins(Tables(spark, data_dir).checkins)


def weekly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per business and week."""
    return weekly.compute_weekly_ratings(Tables(spark, data_dir).reviews)


def weekly_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-in counts and forward-filled ratings per business and week, without listing attributes."""
    tables = Tables(spark, data_dir)
    return weekly.build_weekly_series(tables.checkins, tables.reviews)


def sort_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged weekly series with a global row number across all businesses."""
    return weekly.with_export_position(weekly_merged(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows in ``sort_weekly`` order."""
    return weekly.preview(weekly_merged(spark, data_dir))


def weekly_stats_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly facts by ISO week."""
    tables = Tables(spark, data_dir)
    facts = weekly.build_iso_weekly_facts(
        tables.checkins, tables.reviews, tables.businesses
    )
    return facts.select(
        "business_id",
        "week",
        "week_end",
        "checkin_count",
        "average_stars",
        "name",
        "state",
    )


def weekly_stats_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled weekly series, with the age of each forward-filled rating."""
    tables = Tables(spark, data_dir)
    return trends.build_dense_weekly_series(tables.checkins, tables.reviews)


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling check-in totals and their year-over-year growth."""
    return trends.compute_rolling_activity(Tables(spark, data_dir).checkins)


def checkin_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which check-ins far exceed the business's baseline."""
    return trends.detect_checkin_spikes(Tables(spark, data_dir).checkins)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive active weeks and the gaps between them."""
    tables = Tables(spark, data_dir)
    return trends.find_activity_streaks(tables.checkins, tables.reviews)


def cumulative_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and recency-weighted ratings by week."""
    return ratings.compute_cumulative_rating(Tables(spark, data_dir).reviews)


def rating_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of each business's rating trend."""
    return ratings.compute_rating_trend_slopes(Tables(spark, data_dir).reviews)


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week of the strongest change point in each business's ratings."""
    return ratings.detect_rating_change_points(Tables(spark, data_dir).reviews)


def rating_at_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business's rating as of each check-in."""
    tables = Tables(spark, data_dir)
    return ratings.get_rating_as_of_checkin(tables.checkins, tables.reviews)


def checkins_around_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins in the four weeks before and after each review date."""
    tables = Tables(spark, data_dir)
    return ratings.count_checkins_around_reviews(tables.checkins, tables.reviews)


def rating_checkin_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between each business's weekly ratings and check-ins."""
    tables = Tables(spark, data_dir)
    return ratings.compute_rating_checkin_correlation(tables.checkins, tables.reviews)
