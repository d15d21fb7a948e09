"""Table maintenance queries for late-arriving, duplicate and updated records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from venuepulse.functions.text import join_list
from venuepulse.jobs.aggregate import (
    Inputs,
    aggregate,
    audit_published,
    publish,
    published_outputs,
)
from venuepulse.jobs.backfill import RatingsByYear
from venuepulse.jobs.clean import store_cleaned
from venuepulse.jobs.erase import erase
from venuepulse.jobs.refresh import WeeklySeriesTable
from venuepulse.jobs.upsert import CurrentListings
from venuepulse.operators.combine import union_by_name
from venuepulse.plans import listings, quality, versions
from venuepulse.plans.weekly import SERIES_COLUMNS
from venuepulse.queries.workspace import (
    LAST_QUARTER_START,
    MID_YEAR,
    NEW_YEAR,
    build_batch_filters,
    landed_before,
    create_scratch_lake,
)
from venuepulse.runtime.scratch import new_scratch_folder
from venuepulse.runtime.session import map_concurrently
from venuepulse.sources.lake import Zone
from venuepulse.sources.schemas import DATASETS, WEEKLY_FACTS
from venuepulse.sources.tables import Tables


def incremental_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly series incrementally from three batches and report each row's change since the first."""
    tables = Tables(spark, data_dir)
    series = WeeklySeriesTable(spark, new_scratch_folder(spark, "series"))
    batches = _with_retried_batch(build_batch_filters(MID_YEAR, LAST_QUARTER_START))
    for label, batch_filter in batches:
        series.add_delivery(
            tables.checkins.filter(batch_filter),
            tables.reviews.filter(batch_filter),
            label,
        )
    first_label, _ = batches[0]
    return series.changes_since(first_label)


def year_backfill(
    spark: SparkSession, data_dir: str, years: Iterable[int] = (2021, 2022)
) -> DataFrame:
    """Build weekly ratings as of ``NEW_YEAR``, then backfill the given years from all reviews."""
    reviews = Tables(spark, data_dir).reviews
    table = RatingsByYear(spark, new_scratch_folder(spark, "ratings"))
    table.build(reviews.filter(landed_before(NEW_YEAR)))
    table.backfill(reviews, years)
    return table.read()


def business_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listing updates in two batches and return the current row for each business."""
    tables = Tables(spark, data_dir)
    current_listings = CurrentListings(spark, new_scratch_folder(spark, "listings"))
    current_listings.start(tables.businesses)
    for label, batch_filter in _with_retried_batch(build_batch_filters(MID_YEAR)):
        current_listings.add_delivery(
            tables.business_updates.filter(batch_filter), label
        )
    return current_listings.read()


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users with a null or empty name, then return the stored users, reviews, tips and weekly facts."""
    tables = Tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    table_names = dict(
        zip(
            DATASETS,
            ["businesses", "checkins", "reviews", "tips", "user_profiles"],
            strict=True,
        )
    )
    map_concurrently(
        spark,
        lambda dataset: store_cleaned(lake, dataset, tables.read(table_names[dataset])),
        table_names,
    )
    aggregate(lake)
    erase(lake, tables.user_profiles.filter("name IS NULL OR name = ''"))
    outputs = {
        "user": lake.read(Zone.CLEANED, "user").select(
            "user_id", join_list("friends").alias("friends")
        ),
        "review": lake.read(Zone.CLEANED, "review").select(
            "review_id", "user_id", "business_id"
        ),
        "tip": lake.read(Zone.CLEANED, "tip").select("user_id", "business_id"),
        WEEKLY_FACTS: published_outputs(lake)[WEEKLY_FACTS].select(*SERIES_COLUMNS),
    }
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in outputs.items()
    )


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each listing, with the check-in count for each version."""
    tables = Tables(spark, data_dir)
    return versions.build_business_history(tables.business_updates, tables.checkins)


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review."""
    return versions.get_latest_reviews(Tables(spark, data_dir).reviews)


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses listed under multiple IDs."""
    return listings.find_duplicate_listings(Tables(spark, data_dir).businesses)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category spelling variants and their canonical spelling."""
    return listings.find_category_spelling_variants(Tables(spark, data_dir).businesses)


def checkin_reconciliation(
    spark: SparkSession, data_dir: str, published_on: str = LAST_QUARTER_START
) -> DataFrame:
    """Find businesses whose published check-in counts as of ``published_on`` differ from the current source data."""
    tables = Tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    as_of_filter = landed_before(published_on)
    publish(
        lake,
        Inputs(
            tables.checkins.filter(as_of_filter),
            tables.reviews.filter(as_of_filter),
            tables.businesses,
        ),
    )
    return audit_published(lake, tables.checkins)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in weeks between event time and arrival time for each table."""
    tables = Tables(spark, data_dir)
    return quality.compute_delivery_lateness(
        tables.checkins, tables.reviews, tables.tips
    )


def _with_retried_batch(parts: list[Column]) -> list[tuple[str, Column]]:
    """Label each batch filter and repeat the last one to simulate a retry."""
    batches = [
        (f"delivery-{index}", batch_filter) for index, batch_filter in enumerate(parts)
    ]
    return [*batches, batches[-1]]
