"""Tests comparing pruned neighbour searches with brute-force, all-pairs SQL."""

import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import create_dataframe
from tests.odd_tables import write_tables
from venuepulse.plans import similarity
from venuepulse.plans.similarity import find_similar_businesses
from venuepulse.queries import market
from venuepulse.queries.crosscheck import get_crosscheck_sql
from venuepulse.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("eager_splitting")

VISITS_SCHEMA = "user_id string, business_id string"


@pytest.mark.parametrize("prolific_from", [1, 20, 70, 1000])
def test_similarity_is_exact_for_any_prolific_user_threshold(
    spark, tmp_path, prolific_from
):
    rng = random.Random(2)
    review_counts = [80, 60, 40, 25, *(rng.randrange(1, 6) for _ in range(90))]
    reviews = [
        {"user_id": f"user{user}", "business_id": f"business{business}"}
        for user, count in enumerate(review_counts)
        for business in rng.sample(range(80), count)
    ]
    write_tables(tmp_path, {"reviews": reviews})
    similar_df = find_similar_businesses(
        Tables(spark, str(tmp_path)).reviews, prolific_from=prolific_from
    )
    assert_matches_sql(
        similar_df, get_crosscheck_sql(market.similar_businesses), tmp_path
    )


def test_prunes_candidate_pairs_when_all_users_are_prolific(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    candidate_dfs = []
    find_candidates = similarity._worth_comparing
    user_groups = [rng.sample(range(70), 8) for _ in range(30)]
    reviews = [
        {"user_id": f"user{user}", "business_id": f"business{business}"}
        for business in range(600)
        for user in rng.sample(user_groups[business % 30], 7)
    ]

    def capture_candidates(*dfs):
        candidate_dfs.append(find_candidates(*dfs))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_worth_comparing", capture_candidates)
    write_tables(tmp_path, {"reviews": reviews})
    similar_df = find_similar_businesses(
        Tables(spark, str(tmp_path)).reviews, prolific_from=1
    )
    assert_matches_sql(
        similar_df, get_crosscheck_sql(market.similar_businesses), tmp_path
    )
    assert candidate_dfs[0].count() < 0.1 * sum(
        count**2 for count in Counter(row["user_id"] for row in reviews).values()
    )


def test_pairs_are_shuffled_once_on_numeric_keys(spark, tmp_path, stored_plans):
    reviews_df = create_dataframe(
        spark, VISITS_SCHEMA, [(user, business) for user in "uv" for business in "abc"]
    )
    find_similar_businesses(reviews_df).write.parquet(str(tmp_path / "similar"))
    pair_shuffle_pattern = (
        r"Exchange hashpartitioning\(business_id#\d+(L?), other_id#\d+(L?),"
    )
    # Spark plans mark LongType columns with an L suffix.
    assert re.findall(pair_shuffle_pattern, "".join(stored_plans)) == [("L", "L")]


@pytest.mark.parametrize("prolific_from", [1, 5, 500])
def test_breaks_ties_by_code_point_and_ignores_nulls_and_duplicates(
    spark, prolific_from
):
    ids = ["", "B", "￮", "😀"]
    shared_visits = [
        (user, business) for user in ("", "u") for business in reversed(ids)
    ]
    edge_cases = [
        (None, "B"),
        (None, "😀"),
        ("", None),
        ("u", None),
        ("u", "lone"),
        ("u", "lone"),
        (None, "lone"),
    ]
    expected = [
        (business, rank, other, 2, 1.0)
        for business in ids
        for rank, other in enumerate(
            [other for other in ids if other != business][:2], 1
        )
    ]
    assert_rows(
        find_similar_businesses(
            create_dataframe(spark, VISITS_SCHEMA, shared_visits * 2 + edge_cases),
            2,
            prolific_from,
        ),
        expected,
    )


@pytest.mark.parametrize("visits", [[], [(None, None)], [("u", "a"), ("u", "b")]])
def test_similarity_requires_two_shared_users(spark, visits):
    assert_rows(
        find_similar_businesses(create_dataframe(spark, VISITS_SCHEMA, visits)), []
    )


def test_competitors_match_sql_in_dense_area_with_duplicate_coordinates(
    spark, tmp_path
):
    rng = random.Random(4)
    coordinates = [
        (48.0 + rng.uniform(0, 0.03), 11.0 + rng.uniform(0, 0.05)) for _ in range(150)
    ]
    businesses = [
        {
            "business_id": f"business{i}",
            "latitude": latitude,
            "longitude": longitude,
            "categories": ", ".join(
                rng.sample(["Bars", "Cafes", "Food", "Gyms"], rng.randrange(4))
            ),
        }
        for i, (latitude, longitude) in enumerate(coordinates + [(48.01, 11.02)] * 75)
    ]
    write_tables(tmp_path, {"businesses": businesses})
    competitors_df = market.nearby_competitors(spark, str(tmp_path))
    assert_matches_sql(
        competitors_df, get_crosscheck_sql(market.nearby_competitors), tmp_path
    )
