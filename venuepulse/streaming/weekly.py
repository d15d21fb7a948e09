"""Streaming jobs for weekly check-in counts, ratings and the combined time series per business."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, date_add, when
from pyspark.sql.streaming import StreamingQuery

from venuepulse.functions.dates import week_start
from venuepulse.functions.stars import round_rating
from venuepulse.jobs.refresh import WeeklySeriesTable
from venuepulse.plans.events import build_activity_events, get_dated_events
from venuepulse.plans.weekly import compute_weekly_checkins
from venuepulse.sources.keyed_table import KeyedTable
from venuepulse.streaming.job import StreamingJob

# Measured from the start of the week (Monday): the week itself plus a seven-day grace period.
ALLOWED_LATENESS_DAYS = 14


class WeeklyCheckins(StreamingJob):
    """Maintain weekly check-in counts by applying ``plans.weekly.compute_weekly_checkins`` to a stream."""

    def start(self, checkins: DataFrame) -> list[StreamingQuery]:
        return [self._mirror(compute_weekly_checkins(checkins), self._counts)]

    def read(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> KeyedTable:
        return self._table(
            "counts",
            "business_id string, week int, checkin_count bigint",
            ["business_id", "week"],
        )


class WeeklyRatings(StreamingJob):
    """Maintain weekly ratings that are final after the grace period. Late reviews are counted and stored separately.

    Lateness is based on each row's ``landed_at``. A watermark would make it depend on batch boundaries.
    """

    def start(self, reviews: DataFrame) -> list[StreamingQuery]:
        reviews_with_week = (
            get_dated_events(reviews, "business_id")
            .withColumn("week_start", week_start("day"))
            .drop("day")
        )
        is_late = col("landed_at").cast("date") >= date_add(
            "week_start", ALLOWED_LATENESS_DAYS
        )
        ratings = reviews_with_week.groupBy("business_id", "week_start").agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
            round_rating(avg(when(~is_late, col("stars")))).alias("average_stars"),
        )
        late_writer = (
            reviews_with_week.filter(is_late)
            .writeStream.format("parquet")
            .option("path", self._late_folder)
        )
        return [self._mirror(ratings, self._ratings), self._launch(late_writer, "late")]

    def read(self) -> DataFrame:
        return self._ratings.read()

    def late_reviews(self) -> DataFrame:
        """Return the full records of reviews that arrived after their week's grace period."""
        return self.spark.read.parquet(self._late_folder)

    @property
    def _late_folder(self) -> str:
        return f"{self.folder}/late"

    @property
    def _ratings(self) -> KeyedTable:
        schema = "business_id string, week_start date, on_time_count bigint, late_count bigint, average_stars double"
        return self._table("ratings", schema, ["business_id", "week_start"])


class WeeklySeries(StreamingJob):
    """Maintain weekly check-ins with forward-filled ratings. A late review also updates later forward-filled weeks."""

    def start(self, checkins: DataFrame, reviews: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                build_activity_events(checkins, reviews), self._series.add_events
            )
        ]

    def read(self) -> DataFrame:
        return self._series.read()

    @property
    def _series(self) -> WeeklySeriesTable:
        return WeeklySeriesTable(self.spark, f"{self.folder}/series")
