"""Tests for text quality rules and host-level filtering."""

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import create_dataframe
from tests.llm.corpus import documents, create_documents, generate_text
from venuepulse.llm import queries
from venuepulse.llm.host_rules import (
    METRIC_COLUMNS,
    fit_beta_prior,
    extract_host,
    evaluate_host_rules,
)

pytestmark = pytest.mark.usefixtures("checked_writes")


def test_metrics_match_hand_computed_values(spark):
    metrics_by_text = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "é😀 #*$%&|<>!\xa0": (2, 12, 8, 0, 0),
        "x\n \nx\n \nx\r\nx": (4, 4, 0, 2, 4),
        None: (0, 0, 0, 0, 0),
    }
    result = evaluate_host_rules(
        create_documents(spark, metrics_by_text), carry=["text"]
    ).select("text", *METRIC_COLUMNS)
    assert_rows(
        result, [(text, *expected) for text, expected in metrics_by_text.items()]
    )


def test_values_exactly_at_thresholds_pass(spark):
    def build_text(num_words: int, num_repeated: int) -> str:
        return " ".join(
            ["r"] * num_repeated + [f"w{i}" for i in range(num_words - num_repeated)]
        )

    result = evaluate_host_rules(
        create_documents(
            spark,
            [
                build_text(50, 0),
                build_text(49, 0),
                build_text(60, 30),
                build_text(60, 31),
            ],
        )
    )
    assert_rows(
        result.select("doc_id", "base_failed", "kept"),
        [(n, n % 2 == 1, n % 2 == 0) for n in range(4)],
    )


def test_rejects_passing_pages_from_low_quality_host_unless_sample_is_small(spark):
    counts_by_host = {"farm": (4, 60), "small": (1, 2), None: (1, 30)} | {
        f"fine{n}": (38, 2) for n in range(8)
    }
    rows = [
        (0, text, "en", host)
        for host, (num_good, num_bad) in counts_by_host.items()
        for text in [generate_text(1)] * num_good + ["buy"] * num_bad
    ]
    passing = (
        evaluate_host_rules(documents(spark, rows))
        .filter("NOT base_failed")
        .select("host", "kept")
        .distinct()
    )
    assert_rows(passing, [(host, host != "farm") for host in counts_by_host])


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 200, 3000)
    counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(3, 9, 3000)).tolist(),
        strict=True,
    )
    prior = fit_beta_prior(
        create_dataframe(spark, "documents long, failures long", counts)
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = create_dataframe(
        spark,
        "url string",
        [("https://WWW.Example.org:8080/a?b",), ("no url",), (None,)],
    )
    assert_rows(urls.select(extract_host("url")), [("example.org",), (None,), (None,)])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.rule_verdicts(spark, data_dir), queries.RULE_VERDICTS_SQL, data_dir
    )
