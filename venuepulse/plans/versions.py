"""Deduplication and version history for edited reviews and updated listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, struct

from venuepulse.functions.dates import month_number
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.operators.ordered import (
    earlier,
    get_max_row_per_key,
    with_running_aggregates,
)
from venuepulse.plans.events import (
    build_activity_events,
    get_timestamped_events,
    sum_measures_by,
)

# An update overwrites all of these columns together, even where the new value is null.
LISTING_VALUE_COLUMNS = ("name", "state", "categories", "is_open")


def get_rows_to_upsert(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return source rows that have a new key or greater ``version_columns`` than the target row.

    Both inputs must be unique on ``keys``. ``superseded`` holds the target row's ``version_columns``, if any.
    """
    target_versions = target_df.select(
        *keys, struct(*version_columns).alias("superseded")
    )
    should_upsert = col("superseded").isNull() | (
        struct(*version_columns) > col("superseded")
    )
    return source_df.join(target_versions, list(keys), "left").filter(should_upsert)


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review by ``landed_at``, with its delivery count and first arrival time."""
    return get_max_row_per_key(
        reviews.select(
            "review_id", "user_id", "business_id", "stars", "date", "text", "landed_at"
        ),
        ["review_id"],
        ["landed_at", "stars", "business_id", "user_id", "date", "text"],
        count("*").alias("delivery_count"),
        F.min("landed_at").alias("first_landed_at"),
    )


def get_listing_versions(updates: DataFrame) -> DataFrame:
    """Drop no-op updates and return ``business_id``, ``valid_from`` and the ``listing`` struct."""
    deduplicated = get_max_row_per_key(
        updates.select(
            "business_id",
            "changed_at",
            "update_id",
            struct(*LISTING_VALUE_COLUMNS).alias("listing"),
        ),
        ["business_id", "changed_at"],
        ["update_id"],
    )
    with_previous = with_running_aggregates(
        deduplicated,
        {"previous": (F.max, struct("changed_at", "listing"))},
        keys=["business_id"],
        block=col("changed_at").cast("date"),
        order=["changed_at"],
        frame=earlier,
    )
    has_changed = ~col("listing").eqNullSafe(col("previous.listing"))
    return with_previous.filter(has_changed).select(
        "business_id", col("changed_at").alias("valid_from"), "listing"
    )


def build_business_history(updates: DataFrame, checkins: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each listing, with the check-in count for each validity interval.

    After the union, a version and its check-ins share the same ``valid_to`` (the start of the next version).
    Grouping on that column avoids a range join.
    """
    versions = get_listing_versions(updates).withColumn("time", col("valid_from"))
    since_first_change = col("time") >= updates.agg(F.min("changed_at")).scalar()
    checkin_counts = sum_measures_by(
        get_timestamped_events(build_activity_events(checkins)).filter(
            since_first_change
        ),
        "business_id",
        "time",
    )
    timeline = with_running_aggregates(
        union_by_name([versions, checkin_counts]),
        {"valid_to": (F.min, "valid_from")},
        keys=["business_id"],
        block=-month_number("time"),
        # Time is descending and check-ins sort first on ties, so a check-in at the exact time of a
        # change is assigned to the new version.
        order=[desc("time"), asc_nulls_first("valid_from")],
        frame=earlier,
    )
    return (
        timeline.groupBy("business_id", "valid_to")
        .agg(
            F.max("valid_from").alias("valid_from"),
            F.max("listing").alias("listing"),
            *sum_columns("checkin_count")
        )
        .filter(col("valid_from").isNotNull())
        .select("business_id", "valid_from", "valid_to", "listing.*", "checkin_count")
    )
