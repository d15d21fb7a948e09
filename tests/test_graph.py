"""Test graph algorithms against brute force on a synthetic graph with a hub, a long chain and dirty friend lists."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from venuepulse.graph import hops as hop_search
from venuepulse.graph.communities import friend_communities
from venuepulse.graph.components import friend_components
from venuepulse.graph.hops import friend_hops
from venuepulse.graph.pagerank import friend_pagerank
from venuepulse.graph.triangles import friend_triangles

pytestmark = pytest.mark.usefixtures("eager_splitting", "checked_writes")

RNG = random.Random(5)
RANDOM_GRAPH_USERS = [f"crowd{i}" for i in range(40)] + ["Z", "é", "😀", "￮"]
CHAIN = RNG.sample([f"chain{i}" for i in range(40)], 40)
CLIQUE = list("abcde")
USERS = ["hub", "alone", *RANDOM_GRAPH_USERS, *CHAIN, *CLIQUE]
ELITE = {"😀", "￮", "crowd7", "alone", CHAIN[0], CHAIN[26]}
EDGES = {
    *((user, "hub") for user in RANDOM_GRAPH_USERS[::2]),
    *(tuple(RNG.sample(RANDOM_GRAPH_USERS, 2)) for _ in range(70)),
    *pairwise(CHAIN),
    *combinations(CLIQUE, 2),
    ("b", "a"),
}
FRIEND_LISTS = {
    user: sorted(target for source, target in EDGES if source == user) for user in USERS
}
FRIENDS = {
    user: {other for other in USERS if {(user, other), (other, user)} & EDGES}
    for user in USERS
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [("alone", None, None)]
    for user, friends in FRIEND_LISTS.items():
        rows.append(
            (
                user,
                " ,\t".join([*friends[:2], user, "stranger", ""]),
                "2019, x" if user in ELITE else "20,20",
            )
        )
        rows.append((user, ", ".join(friends[1:]) or "None", "None"))
    return create_dataframe(spark, "user_id string, friends string, elite string", rows)


def distances_from(start: str) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for user in queue:
        for friend in FRIENDS[user] - distances.keys():
            distances[friend] = distances[user] + 1
            queue.append(friend)
    return distances


def test_connected_components_match_brute_force(profiles):
    reachable_by_user = {user: distances_from(user) for user in USERS}
    assert_rows(
        friend_components(profiles),
        [
            (user, min(component), len(component))
            for user, component in reachable_by_user.items()
        ],
    )


def test_hops_to_nearest_elite_match_brute_force(profiles):
    def find_nearest_elite(user):
        reachable_elites = [
            (hops, other)
            for other, hops in distances_from(user).items()
            if other in ELITE
        ]
        return min(reachable_elites, default=(None, None))

    assert_rows(
        friend_hops(profiles), [(user, *find_nearest_elite(user)) for user in USERS]
    )


def test_hop_search_limits_materializations_on_long_chain(spark, monkeypatch):
    chain = [(f"user{i}", f"user{i + 1}", "" if i else "2020") for i in range(60)]
    monkeypatch.setattr(
        hop_search, "materialize", materialize_spy := Mock(wraps=hop_search.materialize)
    )
    hops_df = friend_hops(
        create_dataframe(spark, "user_id string, friends string, elite string", chain)
    )
    assert_rows(hops_df, [(f"user{i}", i, "user0") for i in range(60)])
    assert materialize_spy.call_count <= 16


def test_pagerank_matches_brute_force(profiles):
    scores = dict.fromkeys(USERS, 1.0)
    for _ in range(20):
        contributions = Counter()
        for user, score in scores.items():
            targets = FRIEND_LISTS[user] or USERS
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {user: 0.15 + 0.85 * contributions[user] for user in USERS}
    assert sum(scores.values()) == pytest.approx(len(USERS))
    assert_rows(friend_pagerank(profiles), scores.items())


def test_label_propagation_matches_brute_force(profiles):
    labels = {user: user for user in USERS}
    for _ in range(10):
        label_counts = {
            user: Counter(labels[node] for node in FRIENDS[user] | {user})
            for user in USERS
        }
        labels = {
            user: min((-count, label) for label, count in label_counts[user].items())[1]
            for user in USERS
        }
    sizes = Counter(labels.values())
    assert_rows(
        friend_communities(profiles),
        [(user, label, sizes[label]) for user, label in labels.items()],
    )


def test_triangle_counts_match_brute_force(profiles):
    def compute_triangle_stats(user):
        is_triangle = [a in FRIENDS[b] for a, b in combinations(FRIENDS[user], 2)]
        return (
            len(FRIENDS[user]),
            sum(is_triangle),
            sum(is_triangle) / max(len(is_triangle), 1),
        )

    assert_rows(
        friend_triangles(profiles),
        [(user, *compute_triangle_stats(user)) for user in USERS],
    )
