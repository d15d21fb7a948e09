"""Edge case tests for the weekly series."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from venuepulse.plans import ratings, reports, trends, weekly

CHECKINS_SCHEMA = "business_id string, date string"
REVIEWS_SCHEMA = "business_id string, date string, stars double"


def test_unparseable_dates_do_not_join_and_can_seed_forward_filled_rating(spark):
    checkins = create_dataframe(
        spark, CHECKINS_SCHEMA, [("b", "junk,, 2020-06-08"), ("silent", None)]
    )
    reviews = create_dataframe(
        spark, REVIEWS_SCHEMA, [("b", None, 2.0), ("b", "2020-06-15", None)]
    )
    expected = [
        ("b", None, 0, 0.0),
        ("b", None, 0, 2.0),
        ("b", 202024, 1, 2.0),
        ("b", 202025, 0, 2.0),
    ]
    assert_rows(weekly.build_weekly_series(checkins, reviews), expected)


def test_null_business_ids_do_not_join_across_sources(spark):
    checkins = create_dataframe(spark, CHECKINS_SCHEMA, [(None, "2020-06-08")])
    reviews = create_dataframe(spark, REVIEWS_SCHEMA, [(None, "2020-06-08", 3.0)])
    assert_rows(
        weekly.build_weekly_series(checkins, reviews),
        [(None, 202024, 1, 0.0), (None, 202024, 0, 3.0)],
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.lists(st.dates() | st.none())), min_size=3
    ),
    st.randoms(),
)
def test_weekly_counts_sum_to_valid_date_count_in_any_order(spark, records, rng):
    def shuffle_and_join(days):
        return ", ".join(str(day) for day in rng.sample(days, len(days)))

    counts = weekly.compute_weekly_checkins(
        create_dataframe(
            spark,
            CHECKINS_SCHEMA,
            [(business, shuffle_and_join(days)) for business, days in records],
        )
    )
    rows = counts.collect()
    assert sum(row.checkin_count for row in rows) == sum(
        day is not None for _, days in records for day in days
    )
    assert len({(row.business_id, row.week) for row in rows}) == len(rows)


@pytest.mark.parametrize(("visits", "is_spike"), [(8, False), (9, True)])
def test_spike_requires_count_strictly_above_threshold(spark, visits, is_spike):
    # Alternating weeks of 4 and 0 check-ins have mean 2 and standard deviation 2, so the threshold is 8.
    baseline = [date.fromisocalendar(2021, week, 1) for week in range(1, 13, 2)] * 4
    latest = date.fromisocalendar(2021, 13, 1)
    checkins = create_dataframe(
        spark,
        CHECKINS_SCHEMA,
        [("b", ",".join(map(str, baseline + [latest] * visits)))],
    )
    assert_rows(
        trends.detect_checkin_spikes(checkins),
        [("b", latest, visits, 2.0, 2.0)] * is_spike,
    )


def test_decayed_rating_handles_extreme_date_gaps(spark):
    mondays = [date(1, 1, 1), date(1969, 6, 2), date(1970, 6, 1), date(9999, 12, 27)]
    reviews = create_dataframe(
        spark,
        REVIEWS_SCHEMA,
        [
            ("b", str(day), stars)
            for day, stars in zip(mondays, [3, 1, 4, 2], strict=True)
        ],
    )
    decayed = ratings.compute_cumulative_rating(reviews).select(
        "week_start", "decayed_stars"
    )
    assert_rows(
        decayed, zip(mondays, [3.0, 1.0, (0.5 * 1 + 4) / 1.5, 2.0], strict=True)
    )


def test_change_point_is_highest_scoring_split_with_enough_ratings_on_both_sides(spark):
    ratings_by_week = {
        "2021-01-04": [5, 5],
        "2021-01-11": [5, 3],
        "2021-02-01": [1, 2, None],
        "2021-02-08": [1, 2],
    }
    rows = [
        ("b", day, stars)
        for day, week_ratings in ratings_by_week.items()
        for stars in week_ratings
    ]
    reviews = create_dataframe(
        spark,
        REVIEWS_SCHEMA,
        [*rows, ("few", "2021-01-04", 5.0), ("few", "2021-02-01", 1.0)],
    )
    assert_rows(
        ratings.detect_rating_change_points(reviews, 2),
        [("b", date(2021, 2, 1), 4, 4, 4.5, 1.5, 3 * 2**0.5)],
    )


def test_branch_is_compared_only_with_other_branches(spark):
    businesses = create_dataframe(
        spark,
        "business_id string, name string",
        zip("aabcd", ["Chain"] * 4 + ["Solo"], strict=True),
    )
    checkins = create_dataframe(
        spark,
        CHECKINS_SCHEMA,
        [("a", "2021-01-04," * 3), ("b", "2021-01-04"), ("d", "2021-01-04")],
    )
    reviews = create_dataframe(
        spark,
        REVIEWS_SCHEMA,
        [("a", "2021-01-04", 5.0), ("b", "2021-01-04", 1.0), ("b", "2021-01-04", 3.0)],
    )
    expected = [
        ("a", 3, 3, 0.75, 5.0, 2.0),
        ("b", 3, 1, 0.25, 2.0, 5.0),
        ("c", 3, 0, 0.0, None, 3.0),
    ]
    assert_rows(
        reports.compare_branches(checkins, reviews, businesses),
        [("Chain", *row) for row in expected],
    )
