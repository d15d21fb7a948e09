"""The weekly facts: check-ins and a carried rating for each business and active week.

Nothing is dropped on the way. Events with an unreadable date form a row with a null week, which keeps
bad deliveries visible, and activity of an unlisted business stays with null attributes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, coalesce, col, count, desc, last, lit, when

from venuepulse.functions.columns import ColumnOrName, all_not_null, as_column
from venuepulse.functions.dates import iso_week_end, iso_week_key, week_key
from venuepulse.functions.stars import UNRATED, round_rating
from venuepulse.operators.ordered import so_far, with_global_row_number
from venuepulse.operators.skew import salted_join
from venuepulse.plans.events import build_activity_events, explode_checkins, with_day
from venuepulse.plans.listings import select_listing_attributes

WeekKey = Callable[[ColumnOrName], Column]

SERIES_COLUMNS = ("business_id", "week", "checkin_count", "average_stars")
FACT_COLUMNS = (*SERIES_COLUMNS, "name", "state", "categories")


def compute_weekly_checkins(checkins: DataFrame, key: WeekKey = week_key) -> DataFrame:
    """``checkin_count`` per business and week. Unreadable items give a null week with a count of 0."""
    visits = with_day(explode_checkins(checkins))
    return visits.groupBy("business_id", key("day").alias("week")).agg(
        count("day").alias("checkin_count")
    )


def compute_weekly_ratings(reviews: DataFrame, key: WeekKey = week_key) -> DataFrame:
    """The rounded ``average_stars`` per business and week, null if no review of the week has stars."""
    by_week = with_day(reviews).groupBy("business_id", key("day").alias("week"))
    return by_week.agg(round_rating(avg("stars")).alias("average_stars"))


def align_weekly_metrics(
    checkins: DataFrame, reviews: DataFrame, key: WeekKey = week_key
) -> DataFrame:
    """``weekly_checkins`` beside ``weekly_ratings``, with null for the side that lacks a week.

    This equals their full outer join, but takes one aggregation and no sort. As in a join, a check-in
    row and a review row never merge on a null business or week.
    """
    is_checkin = col("checkin_count").isNotNull()
    return (
        with_day(build_activity_events(checkins, reviews))
        .withColumn("week", key("day"))
        .groupBy(
            "business_id",
            "week",
            (is_checkin & ~all_not_null("business_id", "day")).alias("apart"),
        )
        .agg(
            F.sum(when(is_checkin, all_not_null("day").cast("int"))).alias(
                "checkin_count"
            ),
            round_rating(avg("star_total")).alias("average_stars"),
        )
        .drop("apart")
    )


def forward_fill_rating(rating: ColumnOrName) -> Column:
    """A business's latest non-null weekly rating up to the row's ``week``, however old; else 0.0."""
    in_order = Window.partitionBy("business_id").orderBy("week", as_column(rating))
    return coalesce(last(rating, ignorenulls=True).over(so_far(in_order)), lit(UNRATED))


def build_weekly_series(
    checkins: DataFrame, reviews: DataFrame, key: WeekKey = week_key
) -> DataFrame:
    """``checkin_count`` and the carried ``average_stars`` for every week in which a business was active."""
    aligned = align_weekly_metrics(checkins, reviews, key).fillna({"checkin_count": 0})
    return aligned.withColumn("average_stars", forward_fill_rating("average_stars"))


def with_listings(series: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``name``, ``state`` and ``categories`` from every listing of the row's business.

    An id listed twice doubles its rows; an unlisted one gets nulls.
    """
    joined = salted_join(
        select_listing_attributes(businesses), series, ["business_id"], "right"
    )
    return joined.select(*series.columns, "name", "state", "categories")


def build_weekly_facts(
    checkins: DataFrame,
    reviews: DataFrame,
    businesses: DataFrame,
    key: WeekKey = week_key,
) -> DataFrame:
    """The ``weekly_series`` of all businesses with their listings."""
    return with_listings(build_weekly_series(checkins, reviews, key), businesses)


def build_iso_weekly_facts(
    checkins: DataFrame, reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """The weekly facts on true ISO weeks, with each week's Sunday as ``week_end``."""
    facts = build_weekly_facts(checkins, reviews, businesses, iso_week_key)
    return facts.withColumn("week_end", iso_week_end("week"))


def with_export_position(series: DataFrame) -> DataFrame:
    """Add each row's ``position`` in one order over all businesses, for exports and paging."""
    return with_global_row_number(series, _export_order()).select(
        "position", *series.columns
    )


def preview(series: DataFrame, row_count: int = 20) -> DataFrame:
    """The first rows in export order. Each partition offers its own first rows; nothing is fully sorted."""
    return series.orderBy(*_export_order()).limit(row_count)


def _export_order() -> list[Column]:
    return [
        asc("business_id"),
        asc("week"),
        desc("average_stars"),
        desc("checkin_count"),
    ]
