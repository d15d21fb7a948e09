"""Streaming queries that replay historical data in two batches, restarting the job between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from venuepulse.queries.workspace import MID_YEAR, build_batch_filters
from venuepulse.runtime.scratch import new_scratch_folder
from venuepulse.sources.tables import Tables
from venuepulse.streaming.checkins import (
    BusinessTotals,
    CategoryWindows,
    CheckinSessions,
)
from venuepulse.streaming.clean import ContinuousCleaning
from venuepulse.streaming.inbox import Inbox
from venuepulse.streaming.job import StreamingJob
from venuepulse.streaming.reviews import (
    CorrectedRatings,
    ReviewTipPairs,
    DeduplicatedTips,
)
from venuepulse.streaming.weekly import WeeklyCheckins, WeeklyRatings, WeeklySeries


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming cleaning on the five datasets and return the outcome for each raw line."""
    # Raw lines have no arrival time, so split them into two batches by hash.
    in_first_batch = xxhash64("line_id") < 0
    job = ContinuousCleaning(spark, _new_job_folder(spark))
    return _replay_batches(
        job, Tables(spark, data_dir).raw_lines, parts=[in_first_batch, ~in_first_batch]
    )


def stream_weekly_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed check-ins per business and week."""
    return _replay_batches(
        WeeklyCheckins(spark, _new_job_folder(spark)), Tables(spark, data_dir).checkins
    )


def stream_weekly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly ratings, finalized seven days after the week ends, and count reviews that arrived too late."""
    return _replay_batches(
        WeeklyRatings(spark, _new_job_folder(spark)), Tables(spark, data_dir).reviews
    )


def stream_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streaming weekly series with forward-filled ratings."""
    tables = Tables(spark, data_dir)
    reviews = tables.reviews.select("business_id", "stars", "date", "landed_at")
    return _replay_batches(
        WeeklySeries(spark, _new_job_folder(spark)), tables.checkins, reviews
    )


def stream_business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per business from the check-in stream."""
    return _replay_batches(
        BusinessTotals(spark, _new_job_folder(spark)), Tables(spark, data_dir).checkins
    )


def stream_category_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed check-ins per category in sliding four-week windows."""
    tables = Tables(spark, data_dir)
    return _replay_batches(
        CategoryWindows(spark, _new_job_folder(spark), tables.businesses),
        tables.checkins,
    )


def stream_checkin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the check-in stream for each business."""
    return _replay_batches(
        CheckinSessions(spark, _new_job_folder(spark)), Tables(spark, data_dir).checkins
    )


def stream_review_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's running rating using only the latest version of each review."""
    reviews = Tables(spark, data_dir).reviews.select(
        "review_id", "business_id", "stars", "landed_at"
    )
    return _replay_batches(CorrectedRatings(spark, _new_job_folder(spark)), reviews)


def stream_unique_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tip stream."""
    return _replay_batches(
        DeduplicatedTips(spark, _new_job_folder(spark)), Tables(spark, data_dir).tips
    )


def stream_review_tip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews and tips written by the same user for the same business within a week of each other."""
    tables = Tables(spark, data_dir)
    columns = ["user_id", "business_id", "date", "landed_at"]
    job = ReviewTipPairs(spark, _new_job_folder(spark))
    return _replay_batches(
        job, tables.reviews.select("review_id", *columns), tables.tips.select(*columns)
    )


def _new_job_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "stream")


def _replay_batches(
    job: StreamingJob, *tables: DataFrame, parts: Sequence[Column] | None = None
) -> DataFrame:
    """Replay the tables in batches, resuming the job from its checkpoint to process each one."""
    inboxes = [
        Inbox(job.spark, new_scratch_folder(job.spark, "inbox"), df.schema)
        for df in tables
    ]
    for batch_filter in parts or build_batch_filters(MID_YEAR):
        for inbox, df in zip(inboxes, tables, strict=True):
            inbox.deliver(df.filter(batch_filter))
        job.run(*(inbox.stream() for inbox in inboxes))
    return job.read()
