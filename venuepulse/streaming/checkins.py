"""Streaming check-in aggregations: business totals, sliding windows per category and sessions.

Each micro-batch is pre-aggregated to a few rows per business before it is combined with stored state or
listings. This avoids skew, so a high-volume business is as cheap to update as any other.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    inline,
    min_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from venuepulse.functions.dates import to_interval, week_start
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.operators.spans import merge_intervals
from venuepulse.plans.events import (
    build_activity_events,
    get_dated_events,
    get_timestamped_events,
    sum_measures_by,
    compute_weekly_totals,
)
from venuepulse.plans.listings import explode_business_categories
from venuepulse.runtime.scratch import materialize
from venuepulse.sources.keyed_table import KeyedTable
from venuepulse.streaming.job import StreamingJob

WINDOW_WEEKS = 4
SESSION_GAP = timedelta(minutes=30)


class BusinessTotals(StreamingJob):
    """Running totals per business: check-in count, first and last check-in date, active weeks and peak week."""

    def start(self, checkins_df: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(checkins_df, self._add)]

    def read(self) -> DataFrame:
        return self._scoreboards.read().drop("weeks")

    def _add(self, checkins_df: DataFrame, batch_label: str) -> None:
        events_df = get_dated_events(build_activity_events(checkins_df)).withColumn(
            "week_start", week_start("day")
        )
        batch_df = sum_measures_by(
            events_df,
            "business_id",
            "week_start",
            first_day=F.min("day"),
            last_day=F.max("day"),
        )
        self._scoreboards.merge(batch_df, batch_label, self._updated_scoreboards)

    @staticmethod
    def _updated_scoreboards(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        existing_weeks_df = existing_df.select(
            "business_id", "first_day", "last_day", inline("weeks")
        )
        date_range_aggs = [
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        ]
        return (
            union_by_name([existing_weeks_df, batch_df])
            .repartition("business_id")
            .groupBy("business_id", "week_start")
            .agg(*sum_columns("checkin_count"), *date_range_aggs)
            .groupBy("business_id")
            .agg(
                F.sum("checkin_count").alias("checkin_total"),
                *date_range_aggs,
                count("*").alias("active_weeks"),
                min_by("week_start", struct(-col("checkin_count"), "week_start")).alias(
                    "best_week"
                ),
                F.max("checkin_count").alias("best_week_count"),
                collect_list(struct("week_start", "checkin_count")).alias("weeks"),
            )
        )

    @property
    def _scoreboards(self) -> KeyedTable:
        # A late check-in can make any week the peak week, so each row keeps one count per calendar week.
        schema = """
            business_id string, checkin_total bigint, first_day date, last_day date, active_weeks bigint,
            best_week date, best_week_count bigint, weeks array<struct<week_start: date, checkin_count: bigint>>
        """
        return self._table("scoreboards", schema, ["business_id"])


class CategoryWindows(StreamingJob):
    """Check-in counts per category in four-week sliding windows that start every Monday."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._categories = materialize(explode_business_categories(businesses))

    def start(self, checkins_df: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(checkins_df, self._add)]

    def read(self) -> DataFrame:
        return self._windows.read()

    def _add(self, checkins_df: DataFrame, batch_label: str) -> None:
        keys = self._windows.keys
        weekly_df = sum_measures_by(
            compute_weekly_totals(checkins_df).join(self._categories, "business_id"),
            "category",
            "week_start",
        )
        window_starts = array(
            *(
                date_sub("week_start", 7 * week_offset)
                for week_offset in range(WINDOW_WEEKS)
            )
        )
        batch_df = weekly_df.select(
            "category", explode(window_starts).alias("window_start"), "checkin_count"
        )
        self._windows.merge(
            batch_df,
            batch_label,
            lambda existing_df, new_df: sum_measures_by(
                union_by_name([existing_df, new_df]), *keys
            ),
        )

    @property
    def _windows(self) -> KeyedTable:
        schema = "category string, window_start date, checkin_count bigint"
        return self._table("windows", schema, ["category", "window_start"])


class CheckinSessions(StreamingJob):
    """Sessions of at least two check-ins at a business, each within 30 minutes of the previous one.

    Spark's session windows would send all of a business's rows to one task and drop late check-ins. Instead,
    sessions are stored per business and week, so a late check-in updates only its week, and sessions that cross
    a week boundary are merged on read. The gap allows at most 336 sessions a week, which bounds the row size.
    """

    def start(self, checkins_df: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(checkins_df, self._add)]

    def read(self) -> DataFrame:
        sessions_df = self._weeks.read().select("business_id", inline("spells"))
        gap = to_interval(SESSION_GAP)
        may_span_weeks = week_start(col("first_time") - gap) != week_start(
            col("last_time") + gap
        )
        merged_df = merge_intervals(
            sessions_df.filter(may_span_weeks),
            ["business_id"],
            SESSION_GAP,
            *sum_columns("checkin_count"),
        )
        return union_by_name([sessions_df.filter(~may_span_weeks), merged_df]).filter(
            col("checkin_count") >= 2
        )

    def _add(self, checkins_df: DataFrame, batch_label: str) -> None:
        counts_df = sum_measures_by(
            get_timestamped_events(build_activity_events(checkins_df)),
            "business_id",
            col("time").alias("first_time"),
        )
        batch_df = counts_df.withColumns(
            {"last_time": col("first_time"), "week_start": week_start("first_time")}
        )
        self._weeks.merge(batch_df, batch_label, self._updated_weeks)

    def _updated_weeks(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        keys = self._weeks.keys
        sessions_df = union_by_name(
            [existing_df.select(*keys, inline("spells")), batch_df]
        )
        session_struct = struct("first_time", "last_time", "checkin_count")
        merged_df = merge_intervals(
            sessions_df, keys, SESSION_GAP, *sum_columns("checkin_count")
        )
        return merged_df.groupBy(*keys).agg(
            collect_list(session_struct).alias("spells")
        )

    @property
    def _weeks(self) -> KeyedTable:
        schema = """
            business_id string, week_start date,
            spells array<struct<first_time: timestamp_ntz, last_time: timestamp_ntz, checkin_count: bigint>>
        """
        return self._table("spells", schema, ["business_id", "week_start"])
