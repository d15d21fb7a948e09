"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from venuepulse.llm import queries
from venuepulse.llm.mixing import mix_sources, poisson_quantile

pytestmark = pytest.mark.usefixtures("checked_writes")

SOURCES = ["web"] * 6000 + ["books"] * 1500 + [None] * 500 + ["spam"] * 100
ROWS = [
    (doc_id, "x" * (39 if source == "books" else 9), "en", source)
    for doc_id, source in enumerate(SOURCES)
]


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(uniform: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform)

    cases = [
        (uniform, mean)
        for uniform in (1e-9, 0.2, 0.5, 0.9, 0.999999)
        for mean in (0.01, 1.0, 7.5, 3000.0)
    ]
    df = create_dataframe(spark, "uniform double, mean double", [*cases, (0.9, 0.0)])
    result = df.select("*", poisson_quantile(col("uniform"), col("mean")))
    assert_rows(
        result, [*((*case, compute_quantile(*case)) for case in cases), (0.9, 0.0, 0)]
    )


def test_mix_matches_source_weights_with_poisson_counts_and_shuffled_order(spark):
    mixed_rows = mix_sources(
        documents(spark, ROWS), {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2
    ).collect()
    source_sizes = Counter()
    for row in mixed_rows:
        source_sizes[row.source] += len(row.text) + 1
    assert source_sizes.total() == pytest.approx(2 * 126_000, rel=0.03)
    proportions = {
        source: size / source_sizes.total() for source, size in source_sizes.items()
    }
    assert proportions == pytest.approx(
        {"web": 0.2, "books": 0.5, None: 0.3}, abs=0.015
    )

    copy_counts = np.bincount([row.doc_id for row in mixed_rows])[:6000]
    assert (copy_counts.mean(), copy_counts.var()) == pytest.approx(
        (0.84, 0.84), rel=0.06
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        {row.shuffle_key for row in mixed_rows}
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.03
    )


def test_mix_depends_on_seed_but_not_input_order_or_partitioning(spark):
    rows = ROWS[::40]
    mixed_rows = mix_sources(documents(spark, rows)).collect()
    assert (
        mix_sources(documents(spark, rows[::-1]).repartition(5)).collect() == mixed_rows
    )
    assert mix_sources(documents(spark, rows), seed=1).collect() != mixed_rows


def test_single_document_can_be_upsampled_to_half_the_mix(spark):
    mixed = mix_sources(
        documents(spark, [*ROWS[:6000], (-1, "x" * 9, "en", "rare")]),
        {"web": 1, "rare": 1},
    )
    copy_indexes = sorted(row["copy"] for row in mixed.filter("doc_id = -1").collect())
    assert copy_indexes == list(range(len(copy_indexes))) and len(
        copy_indexes
    ) == pytest.approx(3000, rel=0.1)


def test_edge_case_rows_are_copied_unchanged(spark):
    mixed = mix_sources(
        documents(spark, EDGE_CASE_ROWS), temperature=1, epochs=12, annotate=False
    )
    assert set(map(tuple, mixed.collect())) == set(EDGE_CASE_ROWS)


def test_zero_weights_return_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(documents(spark, ROWS[:5]), {"web": 0}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, ROWS[:5]), {"web": -1})


def test_query_rates_scale_with_inverse_square_root_of_source_size(
    spark, medium_tables
):
    source_sizes = defaultdict(int)
    for row in read_sample_rows(medium_tables):
        source_sizes[row["source"]] += len(row["text"].encode()) + 1
    scale = sum(source_sizes.values()) / sum(map(math.sqrt, source_sizes.values()))
    rates = (
        queries.source_mix(spark, medium_tables)
        .select("source", "repetition_rate")
        .distinct()
    )
    assert_rows(
        rates,
        [(source, scale / math.sqrt(size)) for source, size in source_sizes.items()],
    )
