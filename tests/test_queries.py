"""Tests comparing catalog queries with their reference SQL on regular and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.odd_tables import LOW_SKEW_THRESHOLDS
from tests.plans import assert_scalable
from venuepulse.queries.catalog import QUERIES
from venuepulse.queries.crosscheck import get_crosscheck_sql
from venuepulse.runtime.session import default_conf

pytestmark = pytest.mark.usefixtures("checked_writes")

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := get_crosscheck_sql(query))
}


@pytest.fixture(scope="class")
def outcomes(request, check):
    """Submit the class's ``check`` for each selected query. Checks run concurrently since small queries mostly wait."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def run_checked_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    return result_df


def sql_check(spark, data_dir):
    return lambda name: assert_matches_sql(
        run_checked_query(spark, name, data_dir), STATEMENTS[name], data_dir
    )


class TestOnGivenTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, medium_tables):
        return sql_check(spark, medium_tables)

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestOnOddRowsWithHotKeysSplit:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, odd_tables):
        with default_conf(spark, LOW_SKEW_THRESHOLDS):
            yield sql_check(spark, odd_tables)

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()
