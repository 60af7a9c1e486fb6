"""Check that each query with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from kinlake.catalog import get_all_queries
from kinlake.sql_definitions import load_definition, list_definitions
from tests.support import assert_same_rows, rows_of, run_duckdb_query

QUERIES = get_all_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definitions()]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Queries run concurrently because Spark is mostly idle on tables this small."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return result_df.columns, rows_of(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            inheritable_thread_target(spark)(run_query),
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(results, request, name, tables):
    expected_columns, expected_rows = run_duckdb_query(
        request.getfixturevalue(tables), load_definition(name)
    )
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
