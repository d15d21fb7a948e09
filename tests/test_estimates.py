"""Test sketch-based approximate distinct counts against exact counts."""

import pytest

from tests.comparison import fetch
from tests.frames import create_dataframe
from venuepulse.plans.estimates import (
    estimate_rolling_audience,
    build_weekly_audience_sketches,
)
from venuepulse.queries import market
from venuepulse.queries.crosscheck import load_sql_statement


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (market.approx_category_reviewers, "exact_category_audiences"),
        (market.approx_rolling_audience, "exact_rolling_audience"),
    ],
)
def test_estimates_are_within_five_percent(spark, request, tables, query, exact):
    data_dir = request.getfixturevalue(tables)
    estimates = {row[:-1]: row[-1] for row in query(spark, data_dir).collect()}
    exact_counts = {
        row[:-1]: row[-1] for row in fetch(data_dir, load_sql_statement(exact))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_sketch_is_compact_and_within_five_percent(spark):
    reviews_df = spark.range(200_000).selectExpr(
        "string(id) AS user_id", "'b' AS business_id", "'2021-01-04' AS date"
    )
    businesses_df = create_dataframe(
        spark, "business_id string, state string", [("b", "AV")]
    )
    sketches_df = build_weekly_audience_sketches(reviews_df, reviews_df, businesses_df)
    assert len(sketches_df.first().users) < 20_000
    assert estimate_rolling_audience(
        sketches_df
    ).first().audience_estimate == pytest.approx(200_000, rel=0.05)
