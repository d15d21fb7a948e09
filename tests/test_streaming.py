"""Tests for streaming jobs with out-of-order input and failures injected after each write."""

import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import create_dataframe
from venuepulse.queries import live
from venuepulse.queries.crosscheck import get_crosscheck_sql
from venuepulse.sources.batch_folder import BatchPartitionedTable
from venuepulse.sources.keyed_table import KeyedTable
from venuepulse.sources.schemas import TABLE_SCHEMAS
from venuepulse.sources.tables import Tables
from venuepulse.streaming.checkins import (
    BusinessTotals,
    CategoryWindows,
    CheckinSessions,
)
from venuepulse.streaming.clean import ContinuousCleaning
from venuepulse.streaming.inbox import Inbox
from venuepulse.streaming.reviews import (
    CorrectedRatings,
    ReviewTipPairs,
    DeduplicatedTips,
)
from venuepulse.streaming.weekly import WeeklyCheckins, WeeklyRatings, WeeklySeries

JOBS = {
    ContinuousCleaning: (live.stream_clean, ["raw_lines"]),
    WeeklyCheckins: (live.stream_weekly_checkins, ["checkins"]),
    WeeklyRatings: (live.stream_weekly_ratings, ["reviews"]),
    WeeklySeries: (live.stream_weekly_stats, ["checkins", "reviews"]),
    BusinessTotals: (live.stream_business_totals, ["checkins"]),
    CategoryWindows: (live.stream_category_checkins, ["checkins"]),
    CheckinSessions: (live.stream_checkin_sessions, ["checkins"]),
    CorrectedRatings: (live.stream_review_corrections, ["reviews"]),
    DeduplicatedTips: (live.stream_unique_tips, ["tips"]),
    ReviewTipPairs: (live.stream_review_tip_pairs, ["reviews", "tips"]),
}
INJECTED_FAILURE_MESSAGE = "crash planned by the test"
CHECKINS_SCHEMA = "business_id string, date string"


@pytest.fixture
def crashes(monkeypatch) -> set[str]:
    """Make each table fail once, right after writing the second batch. Return the set of failed table paths."""
    failed_paths, lock = set(), threading.Lock()

    def inject_failure(write):
        def write_then_fail(table, *args):
            write(table, *args)
            with lock:
                if args[-1] == "batch-1" and table.path not in failed_paths:
                    failed_paths.add(table.path)
                    raise OSError(INJECTED_FAILURE_MESSAGE)

        return write_then_fail

    monkeypatch.setattr(KeyedTable, "_add_part", inject_failure(KeyedTable._add_part))
    monkeypatch.setattr(
        BatchPartitionedTable, "append", inject_failure(BatchPartitionedTable.append)
    )
    return failed_paths


def run_until_done(job, inboxes):
    while True:
        try:
            return job.run(*(inbox.stream() for inbox in inboxes))
        except StreamingQueryException as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise


def create_populated_inbox(df, base_path) -> Inbox:
    inbox = Inbox(df.sparkSession, str(base_path / "inbox"), df.schema)
    inbox.deliver(df)
    return inbox


@pytest.mark.parametrize("kind", JOBS)
def test_job_matches_sql_after_out_of_order_batches_and_failures(
    spark, odd_tables, tmp_path, crashes, kind
):
    tables, (query, table_names) = Tables(spark, odd_tables), JOBS[kind]
    job = kind(
        spark,
        str(tmp_path / "job"),
        *([tables.businesses] if kind is CategoryWindows else []),
    )
    inboxes = [
        Inbox(spark, str(tmp_path / name), TABLE_SCHEMAS[name]) for name in table_names
    ]
    for batch_id in range(3):
        for name, inbox in zip(table_names, inboxes, strict=True):
            inbox.deliver(
                create_dataframe(
                    spark, TABLE_SCHEMAS[name], tables.read(name).collect()[batch_id::3]
                )
            )
        run_until_done(job, inboxes)

    assert crashes
    assert not spark.streams.active
    assert_matches_sql(job.read(), get_crosscheck_sql(query), odd_tables)


def test_late_reviews_are_stored_separately_with_all_columns(
    spark, odd_tables, tmp_path
):
    reviews = Tables(spark, odd_tables).reviews
    job = WeeklyRatings(spark, str(tmp_path / "job"))
    job.run(
        create_populated_inbox(reviews.repartition(2), tmp_path).stream(
            max_files_per_batch=1
        )
    )
    late_reviews = job.late_reviews()
    assert late_reviews.count() == job.read().agg(F.sum("late_count")).first()[0] > 0
    assert late_reviews.select(*reviews.columns).exceptAll(reviews).isEmpty()


def test_job_with_trigger_interval_publishes_as_batches_arrive(spark, tmp_path):
    batch_df = create_dataframe(
        spark, "business_id string, date string", [("b", "2021-01-04, 2021-01-05")]
    ).coalesce(1)
    inbox = create_populated_inbox(batch_df, tmp_path)
    job = BusinessTotals(spark, str(tmp_path / "job"), "100 milliseconds")
    [query] = job.start(inbox.stream())
    try:
        query.processAllAvailable()
        assert_rows(job.read().select("checkin_total"), [(2,)])
        inbox.deliver(batch_df)
        query.processAllAvailable()
        assert_rows(job.read().select("checkin_total"), [(4,)])
    finally:
        query.stop()


def test_only_interval_trigger_writes_changelog_and_checkpoints_resume_across_triggers(
    spark, tmp_path
):
    def list_state_files(version: int) -> set[str]:
        return {
            file.name
            for file in tmp_path.glob(f"job/_checkpoints/main/state/0/*/{version}.*")
        }

    # The unparseable dates are intentional test data.
    batch_df = create_dataframe(
        spark,
        CHECKINS_SCHEMA,
        [("b", "2021-01-04, 2021-01-04,,soon"), (None, "2021-01-05"), ("c", None)],
    )
    inbox = create_populated_inbox(batch_df, tmp_path)
    job_path = str(tmp_path / "job")
    catch_up_job = WeeklyCheckins(spark, job_path)
    interval_job = WeeklyCheckins(spark, job_path, "100 milliseconds")
    catch_up_job.run(inbox.stream())
    assert "1.zip" in list_state_files(1)
    assert "1.changelog" not in list_state_files(1)

    inbox.deliver(batch_df)
    [query] = interval_job.start(inbox.stream())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert "2.changelog" in list_state_files(2)

    inbox.deliver(batch_df)
    catch_up_job.run(inbox.stream())
    assert_rows(
        catch_up_job.read(), [("b", 202101, 6), ("b", None, 0), (None, 202101, 3)]
    )


def test_weekly_counts_batch_writes_one_file_per_bucket(spark, tmp_path):
    businesses = [None, *(f"business{i}" for i in range(40))]
    inbox = create_populated_inbox(
        create_dataframe(
            spark,
            CHECKINS_SCHEMA,
            [(business, "2021-01-04,") for business in businesses],
        ),
        tmp_path,
    )
    job = WeeklyCheckins(spark, str(tmp_path / "job"))
    job.run(inbox.stream())
    assert {
        len(list(bucket.glob("*.parquet")))
        for bucket in tmp_path.glob("job/counts/rows/*/bucket=*")
    } == {1}
    assert_rows(
        job.read(),
        [
            (business, *week)
            for business in businesses
            for week in [(202101, 1), (None, 0)]
        ],
    )
