"""Check-in patterns by weekday and time of day. Timestamps are used without time zone conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    exists,
    hour,
    minute,
    pmod,
    posexplode,
    regexp_extract,
    row_number,
    struct,
    weekday,
    when,
)

from venuepulse.plans.events import (
    build_activity_events,
    get_timestamped_events,
    sum_measures_by,
)
from venuepulse.sources.schemas import WEEKDAYS

_MINUTES_PER_DAY = 24 * 60
_MINUTES_PER_WEEK = 7 * _MINUTES_PER_DAY
_TIME_PATTERN = r"([01]?\d|2[0-3]):([0-5]?\d)"
_OPENING_HOURS_PATTERN = rf"^{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def build_checkin_hour_profile(checkins: DataFrame) -> DataFrame:
    """Count check-ins per business, weekday (1 is Monday) and hour, with each slot's share and a peak flag."""
    slot_columns = [(weekday("time") + 1).alias("weekday"), hour("time").alias("hour")]
    business_window = Window.partitionBy("business_id")
    rank_window = business_window.orderBy(desc("checkin_count"), "weekday", "hour")
    return sum_measures_by(
        get_timestamped_events(build_activity_events(checkins)),
        "business_id",
        *slot_columns,
    ).withColumns(
        {
            "share": col("checkin_count")
            / F.sum("checkin_count").over(business_window),
            "is_peak": row_number().over(rank_window) == 1,
        }
    )


def parse_opening_hours(businesses: DataFrame) -> DataFrame:
    """Return one row per business and opening interval: ``opens`` (minute of the week) and ``minutes`` (duration).

    Hours have the format ``9:0-18:30``. A closing time at or before the opening time falls on the next day.
    """
    hours = col("day_hours")
    time_parts = [
        regexp_extract(hours, _OPENING_HOURS_PATTERN, group).try_cast("int")
        for group in range(1, 5)
    ]
    open_minute = time_parts[0] * 60 + time_parts[1]
    close_minute = time_parts[2] * 60 + time_parts[3]
    weekly_hours = array(*(col("hours")[day] for day in WEEKDAYS))
    return (
        businesses.select(
            "business_id", posexplode(weekly_hours).alias("weekday", "day_hours")
        )
        .filter(hours.rlike(_OPENING_HOURS_PATTERN))
        .groupBy(
            "business_id",
            (col("weekday") * _MINUTES_PER_DAY + open_minute).alias("opens"),
        )
        .agg(
            F.max(pmod(close_minute - open_minute - 1, _MINUTES_PER_DAY) + 1).alias(
                "minutes"
            )
        )
    )


def count_checkins_outside_hours(
    checkins: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count check-ins outside each business's listed hours. A high count suggests the hours are wrong."""
    # Opening intervals and check-ins are both aggregated to at most one row per business and minute of the week.
    spans = collect_list(struct("opens", "minutes")).alias("spans")
    schedules = parse_opening_hours(businesses).groupBy("business_id").agg(spans)
    minute_of_week = (
        weekday("time") * _MINUTES_PER_DAY + hour("time") * 60 + minute("time")
    )
    is_open = exists(
        "spans",
        lambda span: pmod(col("minute") - span.opens, _MINUTES_PER_WEEK) < span.minutes,
    )
    checkin_counts = sum_measures_by(
        get_timestamped_events(build_activity_events(checkins)),
        "business_id",
        minute_of_week.alias("minute"),
    )
    outside_count = F.sum(when(is_open, 0).otherwise(col("checkin_count")))
    return sum_measures_by(
        checkin_counts.join(schedules, "business_id"),
        "business_id",
        outside_count=outside_count,
    )
