"""Market analysis queries that compare businesses, categories and states."""

from pyspark.sql import DataFrame, SparkSession

from venuepulse.plans import (
    attributes,
    competitors,
    estimates,
    listings,
    reports,
    similarity,
    visiting_hours,
)
from venuepulse.queries.workspace import create_scratch_lake
from venuepulse.sources.lake import Zone
from venuepulse.sources.tables import Tables


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each active day to its week key, chart date, label and ISO week."""
    tables = Tables(spark, data_dir)
    return reports.build_week_calendar(tables.checkins, tables.reviews)


def category_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly statistics per category."""
    tables = Tables(spark, data_dir)
    return reports.compute_category_weekly_stats(
        tables.checkins, tables.reviews, tables.businesses
    )


def state_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by state and month, with yearly, state and grand totals."""
    tables = Tables(spark, data_dir)
    return reports.build_state_period_rollup(
        tables.checkins, tables.reviews, tables.tips, tables.businesses
    )


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by check-in count for each state and category."""
    tables = Tables(spark, data_dir)
    return reports.get_top_businesses(
        tables.checkins, tables.reviews, tables.businesses
    )


def branch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch of a chain with the other branches."""
    tables = Tables(spark, data_dir)
    return reports.compare_branches(tables.checkins, tables.reviews, tables.businesses)


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lifetime activity per business."""
    tables = Tables(spark, data_dir)
    return reports.build_business_summary(
        tables.checkins, tables.reviews, tables.tips, tables.businesses
    )


def checkin_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's check-in distribution by weekday and hour."""
    return visiting_hours.build_checkin_hour_profile(Tables(spark, data_dir).checkins)


def checkins_outside_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins outside each business's listed opening hours."""
    tables = Tables(spark, data_dir)
    return visiting_hours.count_checkins_outside_hours(
        tables.checkins, tables.businesses
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category co-occurrence across businesses."""
    return listings.compute_category_cooccurrence(Tables(spark, data_dir).businesses)


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's competitors within one kilometre and identify the nearest."""
    return competitors.find_nearby_competitors(Tables(spark, data_dir).businesses)


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five businesses most similar to each business by reviewer overlap."""
    return similarity.find_similar_businesses(Tables(spark, data_dir).reviews)


def approx_category_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per category and year."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_category_audiences(tables.reviews, tables.businesses)


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contributors per state over a trailing 13-week window, using stored weekly sketches."""
    tables = Tables(spark, data_dir)
    sketches = estimates.build_weekly_audience_sketches(
        tables.reviews, tables.tips, tables.businesses
    )
    return estimates.estimate_rolling_audience(
        create_scratch_lake(spark).replace(
            Zone.AGGREGATED, "audience_sketches", sketches
        )
    )


def approx_checkin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weekly check-in counts for the businesses in each category."""
    tables = Tables(spark, data_dir)
    return estimates.compute_checkin_quantiles(tables.checkins, tables.businesses)


def approx_busiest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business names that account for at least 0.5% of all check-ins."""
    tables = Tables(spark, data_dir)
    return estimates.find_busiest_names(tables.checkins, tables.businesses)


def attribute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each price range and amenity per category, with the matching businesses' ratings."""
    tables = Tables(spark, data_dir)
    return attributes.compute_attribute_ratings(
        tables.read_as_stored("businesses"), tables.reviews
    )
