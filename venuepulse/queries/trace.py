"""Intermediate results of the weekly pipeline, for tracing an unexpected value to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    count,
    trim,
    weekofyear,
    year,
)

from venuepulse.functions.dates import chart_date, iso_week_key, week_key, week_label
from venuepulse.functions.stars import UNRATED, round_rating
from venuepulse.plans import drilldown, events, lookups, weekly
from venuepulse.plans.cleaning import clean
from venuepulse.plans.listings import select_listing_attributes
from venuepulse.queries.workspace import (
    build_facts_from_tables,
    stringify_array_columns,
)
from venuepulse.sources.tables import Tables


def trimmed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's delimited category string before and after trimming."""
    businesses = Tables(spark, data_dir).businesses
    return businesses.select(
        "business_id", "categories", trim("categories").alias("trimmed")
    )


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's parsed categories and their count."""
    listings = _load_listings(spark, data_dir)
    return stringify_array_columns(
        listings.select(
            "business_id", "categories", array_size("categories").alias("item_count")
        )
    )


def unrepeated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each listing's categories as the lookup tables do, keeping the first occurrence."""
    distinct_categories = array_distinct("categories").alias("categories")
    return stringify_array_columns(
        _load_listings(spark, data_dir).select("business_id", distinct_categories)
    )


def listed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing columns included in the weekly facts."""
    return stringify_array_columns(_load_listings(spark, data_dir))


def listed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from all listed businesses, including those with no activity."""
    return lookups.build_category_dimension(listed_category_links(spark, data_dir))


def listed_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business-category bridge table from all listed businesses, including those with no activity."""
    return lookups.build_business_category_bridge(Tables(spark, data_dir).businesses)


def checkin_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cleaned check-ins into one row per timestamp, including unparseable values."""
    return events.explode_checkins(clean("checkin", Tables(spark, data_dir).checkins))


def daily_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw items and valid check-ins per business and day. A null day has a check-in count of 0."""
    checkin_events = events.with_day(
        events.explode_checkins(Tables(spark, data_dir).checkins)
    )
    counts = [count("*").alias("item_count"), count("day").alias("checkin_count")]
    return checkin_events.groupBy("business_id", "day").agg(*counts)


def review_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw date string and parsed date."""
    return _load_reviews(spark, data_dir).select("review_id", "date", "day")


def review_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's calendar year, the first component of its week key."""
    return _load_reviews(spark, data_dir).select(
        "review_id", "day", year("day").alias("year")
    )


def review_week_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's ISO week number, the second component of its week key."""
    return _load_reviews(spark, data_dir).select(
        "review_id", "day", weekofyear("day").alias("week_of_year")
    )


def review_week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's published week key and ISO week key."""
    keys = [week_key("day").alias("week"), iso_week_key("day").alias("iso_week")]
    return _load_reviews(spark, data_dir).select("review_id", "day", *keys)


def keyed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full review records with the date parsed and the week key added."""
    return (
        _load_reviews(spark, data_dir)
        .withColumns({"date": col("day"), "week": week_key("day")})
        .drop("day")
    )


def unrounded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean rating per business and week."""
    return (
        keyed_reviews(spark, data_dir)
        .groupBy("business_id", "week")
        .agg(avg("stars").alias("mean_stars"))
    )


def rounded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly mean ratings before and after rounding for publication."""
    return unrounded_ratings(spark, data_dir).withColumn(
        "average_stars", round_rating("mean_stars")
    )


def aligned_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine weekly check-in counts and ratings, with null where either is missing for a week."""
    tables = Tables(spark, data_dir)
    return weekly.align_weekly_metrics(tables.checkins, tables.reviews)


def uncarried_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly series without forward-filling ratings, replacing missing metrics with zero."""
    return aligned_weeks(spark, data_dir).fillna(
        {"checkin_count": 0, "average_stars": UNRATED}
    )


def carried_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's rating and the forward-filled value that is published."""
    filled_rating = weekly.forward_fill_rating("average_stars").alias("carried_stars")
    return aligned_weeks(spark, data_dir).select(
        "business_id", "week", "average_stars", filled_rating
    )


def listed_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly check-ins to listings to show the effect of duplicate or missing listings."""
    tables = Tables(spark, data_dir)
    return stringify_array_columns(
        weekly.with_listings(
            weekly.compute_weekly_checkins(tables.checkins), tables.businesses
        )
    )


def running_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running check-in total per business name for each weekly fact row."""
    facts = build_facts_from_tables(Tables(spark, data_dir)).select(
        "name", "business_id", "week", "checkin_count"
    )
    return drilldown.with_trend(facts, ["name"])


def chart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly check-ins with the date used to plot each week."""
    return weekly.compute_weekly_checkins(Tables(spark, data_dir).checkins).withColumn(
        "date", chart_date("week")
    )


def chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly check-ins with their chart date and axis label."""
    return chart_dates(spark, data_dir).withColumn("week_label", week_label("date"))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_listing_attributes(Tables(spark, data_dir).businesses)


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.with_day(Tables(spark, data_dir).reviews)
