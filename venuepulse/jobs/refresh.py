"""Refresh the weekly series incrementally with each delivery, without rereading raw history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from venuepulse.functions.dates import week_key
from venuepulse.functions.stars import mean_stars, round_rating
from venuepulse.operators.combine import union_by_name
from venuepulse.plans.events import (
    build_activity_events,
    get_dated_events,
    sum_measures_by,
)
from venuepulse.plans.weekly import SERIES_COLUMNS, forward_fill_rating
from venuepulse.sources.keyed_table import KeyedTable

_KEYS = ["business_id", "week"]
# Store the sum and count with each mean so that late-arriving reviews can be merged into it.
_SCHEMA = """
    business_id string, week int, checkin_count bigint, average_stars double,
    rating_count bigint, star_total double
"""


class WeeklySeriesTable:
    """Check-in counts and forward-filled ratings per business and week, from events with a business id and a date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS, lookup=["business_id"])

    def add_delivery(self, checkins: DataFrame, reviews: DataFrame, label: str) -> None:
        """Merge a delivery, including any late-arriving events. Skip it if its label was already processed."""
        self.add_events(build_activity_events(checkins, reviews), label)

    def add_events(self, events: DataFrame, label: str) -> None:
        """Merge the output of ``plans.events.build_activity_events``, with the same semantics as ``add_delivery``."""
        arrived = sum_measures_by(
            get_dated_events(events, "business_id"),
            "business_id",
            week_key("day").alias("week"),
        )
        self._table.merge(arrived.drop("review_count"), label, _changed_weeks)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current series, or its snapshot immediately after the delivery ``as_of``."""
        return self._table.read(as_of=as_of).select(*SERIES_COLUMNS)

    def changes_since(self, label: str) -> DataFrame:
        """Return the series with each row's ``change`` since the given delivery: inserted, updated or unchanged."""
        values = struct("checkin_count", "average_stars")
        previous_snapshot = self.read(as_of=label).select(*_KEYS, values.alias("then"))
        change_type = (
            when(col("then").isNull(), "inserted")
            .when(col("then") != values, "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(previous_snapshot, _KEYS, "left")
            .select(*SERIES_COLUMNS, change_type.alias("change"))
        )


def _changed_weeks(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the weeks with new events, and later weeks whose forward-filled rating changed as a result."""
    # Both inputs are already weekly totals, so one shuffle by business serves both the aggregation and the window.
    combined = union_by_name(
        [stored, arrived.withColumn("arrived", lit(True))]
    ).repartition("business_id")
    weekly_totals = sum_measures_by(
        combined,
        *_KEYS,
        stored_stars=F.max("average_stars"),
        arrived=bool_or("arrived")
    )
    forward_filled = weekly_totals.withColumn(
        "average_stars", forward_fill_rating(round_rating(mean_stars()))
    )
    return forward_filled.filter(
        col("arrived") | (col("average_stars") != col("stored_stars"))
    )
