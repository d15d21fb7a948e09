"""Check-ins, reviews and tips as individual events with additive measures.

Analyses start by aggregating events per business and period. That step is pre-aggregated before its
shuffle, and reduces even the busiest business to one row per period, so downstream windows and joins by
business are bounded by the number of periods.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode

from venuepulse.functions.columns import ColumnOrName, all_not_null, evaluate_once
from venuepulse.functions.dates import parse_date, parse_timestamp, week_start
from venuepulse.functions.text import (
    list_chunks,
    estimate_list_length,
    untrimmed_list_items,
)
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.runtime.session import shuffle_partitions

MEASURES = ("checkin_count", "review_count", "tip_count", "rating_count", "star_total")

# Parsing this many check-in timestamps takes a task about 100 ms.
_VISITS_PER_CHUNK = 100_000
_BYTES_PER_VISIT = len("2020-01-31 12:00:00, ")


def explode_checkins(checkins: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode timestamp lists into one row per check-in: ``business_id``, any ``extra_cols`` and the ``date`` string.

    One row can hold a large share of all check-ins, so oversized rows are chunked and repartitioned before parsing.
    Finding them takes a second scan, which is cheaper than shuffling all the other rows along with them.
    """
    is_oversized = (
        estimate_list_length(checkins, "date", _BYTES_PER_VISIT) > _VISITS_PER_CHUNK
    )
    chunks = posexplode(
        list_chunks(checkins, "date", _VISITS_PER_CHUNK, _BYTES_PER_VISIT)
    ).alias("chunk", "date")
    chunked = (
        checkins.filter(is_oversized)
        .select("business_id", *extra_cols, chunks)
        .repartition(shuffle_partitions(checkins.sparkSession), "business_id", "chunk")
    )
    combined = union_by_name(
        df.select("business_id", *extra_cols, "date")
        for df in (checkins.filter(~is_oversized), chunked)
    )
    return combined.withColumn("date", explode(untrimmed_list_items(checkins, "date")))


def with_day(events: DataFrame) -> DataFrame:
    """Add a ``day`` column parsed from the ``date`` string, null where parsing fails."""
    return events.withColumn("day", evaluate_once(parse_date("date")))


def get_dated_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``day`` and drop events where it or any required column is null."""
    return with_day(events).filter(all_not_null("day", *required_cols))


def get_timestamped_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``time`` with second precision and drop events where it or any required column is null."""
    return events.withColumn("time", evaluate_once(parse_timestamp("date"))).filter(
        all_not_null("time", *required_cols)
    )


def build_activity_events(
    checkins: DataFrame | None = None,
    reviews: DataFrame | None = None,
    tips: DataFrame | None = None,
) -> DataFrame:
    """Union the given sources into one row per event: ``business_id``, ``date`` and those sources' ``MEASURES``."""
    sources = []
    if checkins is not None:
        sources.append(
            _select_measures(explode_checkins(checkins), checkin_count=lit(1))
        )
    if reviews is not None:
        is_rated = col("stars").isNotNull().cast("int")
        sources.append(
            _select_measures(
                reviews,
                review_count=lit(1),
                rating_count=is_rated,
                star_total=col("stars"),
            )
        )
    if tips is not None:
        sources.append(_select_measures(tips, tip_count=lit(1)))
    return union_by_name(sources)


def sum_measures_by(
    events: DataFrame, *keys: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Sum the measures of events or pre-aggregated totals by ``keys``, with any additional named aggregates."""
    measures = [measure for measure in MEASURES if measure in events.columns]
    named_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return events.groupBy(*keys).agg(*sum_columns(*measures), *named_aggregates)


def compute_weekly_totals(
    checkins: DataFrame | None = None, reviews: DataFrame | None = None
) -> DataFrame:
    """Sum the measures per ``business_id`` and ``week_start``, for weeks with at least one event."""
    events = get_dated_events(build_activity_events(checkins, reviews), "business_id")
    return sum_measures_by(events, "business_id", week_start("day").alias("week_start"))


def union_contributions(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Union reviews and tips, keeping ``user_id``, ``business_id`` and the ``date`` string."""
    return union_by_name(
        df.select("user_id", "business_id", "date") for df in (reviews, tips)
    )


def _select_measures(events: DataFrame, **measures: Column) -> DataFrame:
    return events.select(
        "business_id", "date", *(value.alias(name) for name, value in measures.items())
    )
