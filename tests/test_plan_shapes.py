"""Physical plan scalability tests that supplement the checks run on every query."""

import re

import pytest

from venuepulse.queries import market, weeks
from venuepulse.runtime.session import default_conf


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain_query(query) -> str:
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with default_conf(spark, conf):
            query(spark, small_tables).explain()
        return capsys.readouterr().out

    return explain_query


def count_full_shuffles(plan: str) -> int:
    """Count shuffles, excluding the one that only redistributes chunks of oversized check-in rows."""
    return len(re.findall(r"Exchange (?!.*chunk#)", plan))


def test_weekly_stats_prune_columns_and_reuse_partitioning(plan_of):
    plan = plan_of(weeks.weekly_business_stats)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "business_id:string,date:string",
        "business_id:string,stars:double,date:string",
        "business_id:string,name:string,state:string,categories:string",
    }
    # One shuffle each for the weekly aggregation, the window, and the listings side of the join.
    assert count_full_shuffles(plan) == 3


@pytest.mark.parametrize(
    "query", [weeks.rolling_activity, weeks.checkin_spikes, weeks.cumulative_rating]
)
def test_dates_are_parsed_once_and_all_windows_share_a_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("regexp_extract(") == 1
    assert count_full_shuffles(plan) == 2


def test_rankings_apply_partial_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of(market.top_businesses))
