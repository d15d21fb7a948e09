"""Tests for table maintenance with late, duplicate and out-of-order batches."""

from datetime import datetime
from itertools import permutations

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from venuepulse.jobs.backfill import RatingsByYear
from venuepulse.jobs.refresh import WeeklySeriesTable
from venuepulse.jobs.upsert import CurrentListings
from venuepulse.queries.upkeep import erase_users
from venuepulse.sources.schemas import TABLE_SCHEMAS

CHECKINS_SCHEMA = "business_id string, date string"
REVIEWS_SCHEMA = "business_id string, date string, stars double"


def test_late_review_rewrites_only_affected_weeks(spark, tmp_path):
    series = WeeklySeriesTable(spark, str(tmp_path))
    checkins = create_dataframe(
        spark,
        CHECKINS_SCHEMA,
        [("b", "2021-01-04, 2021-01-18, 2021-02-01"), ("other", "2021-01-18")],
    )
    series.add_delivery(
        checkins,
        create_dataframe(
            spark, REVIEWS_SCHEMA, [("b", "2021-01-11", 5.0), ("b", "2021-01-25", 3.0)]
        ),
        "first",
    )
    for _ in range(2):
        series.add_delivery(
            checkins.limit(0),
            create_dataframe(spark, REVIEWS_SCHEMA, [("b", "2021-01-12", 2.0)]),
            "late",
        )

    expected = [
        ("b", 202101, 1, 0.0, "unchanged"),
        ("b", 202102, 0, 3.5, "updated"),
        ("b", 202103, 1, 3.5, "updated"),
        ("b", 202104, 0, 3.0, "unchanged"),
        ("b", 202105, 1, 3.0, "unchanged"),
        ("other", 202103, 1, 0.0, "unchanged"),
    ]
    assert_rows(series.changes_since("first"), expected)
    assert_rows(
        spark.read.parquet(str(max(tmp_path.glob("rows/part=*")))).select("week"),
        [(202102,), (202103,)],
    )


def test_current_listings_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    def make_update(update_id, business_id, name, day):
        return {
            "update_id": update_id,
            "business_id": business_id,
            "name": name,
            "changed_at": datetime(2022, 1, day),
        }

    businesses = create_dataframe(
        spark,
        TABLE_SCHEMAS["businesses"],
        [("a", "Old"), ("b", "Ant"), ("b", "Bee"), ("b", None)],
    )
    batches = [
        [make_update(9, "a", "Older", 1), make_update(3, "c", "Lost tie", 5)],
        [make_update(1, "a", None, 2), make_update(4, "c", "New", 5)],
    ]
    for run_id, (first, second) in enumerate(permutations(batches)):
        listings = CurrentListings(spark, str(tmp_path / str(run_id)))
        listings.start(businesses)
        for batch_id, rows in enumerate([first, second, first]):
            listings.add_delivery(
                create_dataframe(spark, TABLE_SCHEMAS["business_updates"], rows),
                str(batch_id),
            )
        actual = listings.read().select("business_id", "name", "update_id")
        assert_rows(actual, [("a", None, 1), ("b", "Bee", None), ("c", "New", 4)])


def test_backfill_overwrites_only_selected_years_including_those_without_data(
    spark, tmp_path
):
    def get_2019_file_mtimes():
        return {
            file.name: file.stat().st_mtime_ns
            for file in (tmp_path / "year=2019").iterdir()
        }

    table = RatingsByYear(spark, str(tmp_path))
    table.build(
        create_dataframe(
            spark,
            REVIEWS_SCHEMA,
            [("b", f"{year}-01-09", 1.0) for year in (2019, 2020, 2021)],
        )
    )
    mtimes_before = get_2019_file_mtimes()
    for _ in range(2):
        table.backfill(
            create_dataframe(
                spark,
                REVIEWS_SCHEMA,
                [("b", f"{year}-01-09", 5.0) for year in (2019, 2020)],
            ),
            [2020, 2021],
        )
    assert_rows(
        table.read(), [("b", 201902, 2019, 1, 1.0), ("b", 202002, 2020, 1, 5.0)]
    )
    assert get_2019_file_mtimes() == mtimes_before
