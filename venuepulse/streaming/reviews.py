"""Streaming jobs for reviews and tips that handle redelivered and updated records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    current_timestamp,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from venuepulse.functions.dates import to_interval, week_number
from venuepulse.functions.stars import mean_stars
from venuepulse.operators.combine import union_by_name
from venuepulse.operators.ordered import get_max_row_per_key
from venuepulse.operators.skew import tiled_join
from venuepulse.plans.events import get_timestamped_events, sum_measures_by
from venuepulse.plans.versions import get_rows_to_upsert
from venuepulse.runtime.session import cached
from venuepulse.sources.batch_folder import BatchPartitionedTable
from venuepulse.sources.keyed_table import KeyedTable
from venuepulse.streaming.job import StreamingJob

# Must not exceed one week, because the join only matches events in the same or adjacent calendar weeks.
MAX_PAIR_GAP = timedelta(hours=168)


class CorrectedRatings(StreamingJob):
    """Maintain the review count and average rating per business, using the latest version of each review."""

    _RECENCY = ("landed_at", "stars", "business_id")

    def start(self, reviews: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(reviews.select("review_id", *self._RECENCY), self._add)
        ]

    def read(self) -> DataFrame:
        ratings = self._ratings.read().filter(col("review_count") > 0)
        return ratings.select(
            "business_id", "review_count", mean_stars().alias("average_stars")
        )

    def _add(self, reviews: DataFrame, batch_label: str) -> None:
        keys = self._versions.keys
        existing_df = self._versions.read(matching=reviews.select(*keys).distinct())
        incoming_df = get_max_row_per_key(reviews, keys, self._RECENCY)
        with cached(
            get_rows_to_upsert(incoming_df, existing_df, keys, self._RECENCY)
        ) as updates_df:
            # Write ratings first so that a replay after a failure between the writes still sees the old versions.
            self._ratings.merge(
                self._corrections(updates_df),
                batch_label,
                lambda old, new: sum_measures_by(
                    union_by_name([old, new]), "business_id"
                ),
            )
            self._versions.upsert(updates_df, batch_label)

    @staticmethod
    def _corrections(updates_df: DataFrame) -> DataFrame:
        """Compute rating deltas per business by adding new review versions and subtracting superseded ones."""
        signed_reviews = updates_df.selectExpr(
            "stack(2, business_id, stars, 1, superseded.business_id, superseded.stars, -1)"
            " AS (business_id, stars, sign)"
        )
        sign = col("sign")
        deltas = signed_reviews.filter(col("business_id").isNotNull()).select(
            "business_id",
            sign.alias("review_count"),
            when(col("stars").isNotNull(), sign).alias("rating_count"),
            (sign * col("stars")).alias("star_total"),
        )
        return sum_measures_by(deltas, "business_id")

    @property
    def _versions(self) -> KeyedTable:
        schema = "review_id string, landed_at timestamp_ntz, stars double, business_id string"
        return self._table("versions", schema, ["review_id"])

    @property
    def _ratings(self) -> KeyedTable:
        schema = "business_id string, review_count bigint, rating_count bigint, star_total double"
        return self._table("ratings", schema, ["business_id"])


class DeduplicatedTips(StreamingJob):
    """Deduplicate tips, regardless of how late a duplicate arrives.

    ``dropDuplicates`` would shuffle every copy of a tip to one task. An aggregation combines duplicates
    before the shuffle. A tip is new if its earliest and latest batch timestamps are equal.
    """

    _SCHEMA = "user_id string, business_id string, date string, text string"

    def start(self, tips: DataFrame) -> list[StreamingQuery]:
        distinct_tips = (
            # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
            tips.withColumn("batch_time", current_timestamp())
            .groupBy("user_id", "business_id", "date", "text")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        return [
            self._for_each_batch(
                distinct_tips.filter("is_new").drop("is_new"),
                self._tips.append,
                "update",
            )
        ]

    def read(self) -> DataFrame:
        return self._tips.read()

    @property
    def _tips(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.folder}/tips", self._SCHEMA)


class ReviewTipPairs(StreamingJob):
    """Join reviews to tips that the same user left at the same business within a week.

    Every distinct event is stored by user, business and week, so matches are found however late they arrive.
    Each batch is joined only to events in the same or adjacent weeks, rather than a user's full history.
    """

    _PLACE = ("user_id", "business_id", "week")

    def start(self, reviews: DataFrame, tips: DataFrame) -> list[StreamingQuery]:
        columns = ["user_id", "business_id", "date"]
        # review_id is null for tips, so it also identifies the event type.
        events = get_timestamped_events(
            union_by_name(
                [reviews.select(*columns, "review_id"), tips.select(*columns)]
            ),
            *columns,
        )
        return [
            self._for_each_batch(
                events.withColumn("week", week_number("time")).drop("date"), self._add
            )
        ]

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _add(self, events: DataFrame, batch_label: str) -> None:
        if self._events.has(batch_label):
            return
        existing_df = self._events.read(
            matching=_explode_adjacent_weeks(events.select(*self._PLACE).distinct())
        )
        combined_df = union_by_name(
            [
                events.withColumn("is_new", lit(True)),
                existing_df.withColumn("is_new", lit(False)),
            ]
        )
        with cached(
            combined_df.groupBy(*self._events.keys).agg(
                bool_and("is_new").alias("is_new")
            )
        ) as candidate_events:
            # Write pairs first so that a replay after a failure between the writes flags the same events as new.
            self._pairs.append(self._new_pairs(candidate_events), batch_label)
            self._events.upsert(candidate_events.filter("is_new"), batch_label)

    def _new_pairs(self, events: DataFrame) -> DataFrame:
        is_tip = col("review_id").isNull()
        reviews = events.filter(~is_tip).withColumnRenamed("time", "review_time")
        tips = (
            events.filter(is_tip)
            .drop("review_id")
            .withColumnsRenamed({"time": "tip_time", "is_new": "new_tip"})
        )
        review_time = col("review_time")
        max_gap = to_interval(MAX_PAIR_GAP)
        return (
            tiled_join(reviews, _explode_adjacent_weeks(tips), self._PLACE)
            .filter(col("is_new") | col("new_tip"))
            .filter(
                col("tip_time").between(review_time - max_gap, review_time + max_gap)
            )
            .select("review_id", "user_id", "business_id", "review_time", "tip_time")
        )

    @property
    def _events(self) -> KeyedTable:
        schema = "user_id string, business_id string, week int, time timestamp_ntz, review_id string"
        return self._table(
            "events", schema, [*self._PLACE, "time", "review_id"], lookup=self._PLACE
        )

    @property
    def _pairs(self) -> BatchPartitionedTable:
        schema = """
            review_id string, user_id string, business_id string,
            review_time timestamp_ntz, tip_time timestamp_ntz
        """
        return BatchPartitionedTable(self.spark, f"{self.folder}/pairs", schema)


def _explode_adjacent_weeks(events: DataFrame) -> DataFrame:
    week = col("week")
    return events.withColumn("week", explode(array(week - 1, week, week + 1)))
