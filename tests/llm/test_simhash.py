"""Test SimHash fingerprints, the trie join and connected components against brute-force implementations."""

import random
import re
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from tests.llm.corpus import documents, read_sample_rows, generate_text
from venuepulse.llm import queries
from venuepulse.llm.components import connected_components
from venuepulse.llm.hamming_trie import hamming_pairs
from venuepulse.llm.simhash import drop_near_duplicates, simhash
from venuepulse.runtime.session import default_conf


def naive_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def naive_hamming_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def naive_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints(seed: int, flippable_bits: range) -> set[int]:
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(4)))
        for _ in range(600)
    )
    return {((rng.choice(centres) ^ mask) + 2**63) % 2**64 - 2**63 for mask in masks}


@pytest.mark.parametrize(
    "text", ["", "One", "one TWO", "a b c d", "É é x\x1cy\vz", "la " * 70_000]
)
def test_simhash_matches_naive_implementation(text):
    assert simhash(text.encode(), 3) % 2**64 == naive_simhash(text)


@pytest.mark.parametrize(
    ("distance", "flippable", "task_rows"),
    [
        (0, range(64), 1000),
        (1, range(64), 1000),
        (2, range(64), 1000),
        (5, range(64), 1000),
        (2, range(30, 46), 40),
    ],
)
def test_hamming_pairs_match_brute_force(spark, distance, flippable, task_rows):
    fingerprints = generate_clustered_fingerprints(distance, flippable)
    pairs_df = hamming_pairs(
        create_dataframe(spark, "fingerprint long", zip(fingerprints)),
        distance,
        task_rows=task_rows,
    )
    assert {tuple(sorted(pair)) for pair in pairs_df.collect()} == naive_hamming_pairs(
        fingerprints, distance
    )


def test_connected_components_handles_chain_star_and_pairs_across_partitions(spark):
    chain = random.Random(1).sample(range(-(10**9), 0), 300)
    edges = [
        *pairwise(chain),
        *((0, leaf) for leaf in range(1, 300)),
        *((n, n + 1) for n in range(1000, 1100, 2)),
    ]
    with default_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = connected_components(
            create_dataframe(spark, "first long, second long", edges)
        ).collect()
    expected = naive_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(assignments) == len(expected)
    assert naive_connected_components(expected, assignments) == expected
    assert len({component_id for _, component_id in assignments}) == len(
        set(expected.values())
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_corpus"])
def test_query_matches_brute_force(spark, request, tables, eager_splitting):
    data_dir = request.getfixturevalue(tables)
    rows = [
        (row["doc_id"], naive_simhash(row["text"]))
        for row in read_sample_rows(data_dir)
    ]
    fingerprints = [fingerprint for _, fingerprint in rows]
    components = naive_connected_components(
        fingerprints, naive_hamming_pairs(fingerprints, 2)
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 5000)
    expected = [
        (3, f"{long_text} end", "en", "a", 1),
        (7, generate_text(2), "de", "a", 1),
    ]
    expected += [
        (doc_id, text, None, None, None)
        for doc_id, text in [(7, generate_text(3)), (8, None), (None, generate_text(4))]
    ]
    duplicates = [
        (4, long_text),
        (None, long_text),
        (5, long_text.upper()),
        (7, generate_text(2), "fr", "a", 1),
        (9, " "),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, duplicates + expected + expected)),
        expected,
    )
