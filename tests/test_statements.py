"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokewise.plans.catalog import QUERIES
from tests.sql_comparison import STATEMENTS, assert_same_rows, run_sql

TABLE_FIXTURES = ("sample_tables", "odd_tables", "barren_tables")
LOOKUP_QUERIES = (
    "rides_with_weather",
    "rides_asof_weather",
    "route_duration_outliers",
    "undocked_nearest_station",
)


def compare(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_equals_its_statement
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(
            compare, spark.newSession(), name, request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_equals_its_statement(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_lookup_query_matches_sql_without_broadcast_joins(
    shuffling_spark, odd_tables, name
):
    compare(shuffling_spark, name, odd_tables)
