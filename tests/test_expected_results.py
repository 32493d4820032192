"""Tests that compare each query expressible in plain SQL with its reference SQL run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.expected import expected_sql, has_expected_sql
from fleetlens.queries import QUERIES
from tests.support import assert_same_rows, collect_sorted, run_sql, session_settings

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]


def run_queries_concurrently(request, spark, folder):
    """Run the queries of the selected tests that use the requesting fixture, and return futures by query name.

    The queries run concurrently to keep all cores busy.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, collect_sorted(result_df)

    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_fleet(request, spark, fleet):
    return run_queries_concurrently(request, spark, fleet)


@pytest.fixture(scope="module")
def on_rough_fleet(request, spark, rough_fleet):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with session_settings(spark, settings):
        return run_queries_concurrently(request, spark, rough_fleet)


@pytest.fixture(scope="module")
def on_empty_fleet(request, spark, empty_fleet):
    return run_queries_concurrently(request, spark, empty_fleet)


def assert_result_matches_expected(futures, folder, name):
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(folder, expected_sql(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    return rows


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_matches_expected_sql_on_fleet_data(on_fleet, fleet, name):
    assert assert_result_matches_expected(
        on_fleet, fleet, name
    ), "an empty result proves nothing"


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITH_EXPECTED_SQL if not name.startswith("stream_")],
)
def test_matches_expected_sql_on_dirty_data_with_shuffle_joins_and_non_utc_time_zone(
    on_rough_fleet, rough_fleet, name
):
    assert_result_matches_expected(on_rough_fleet, rough_fleet, name)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_matches_expected_sql_on_empty_tables(on_empty_fleet, empty_fleet, name):
    assert_result_matches_expected(on_empty_fleet, empty_fleet, name)
