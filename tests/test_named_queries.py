"""Compare every named query with its reference SQL on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from duebook.queries import named_queries
from tests.awkward_tables import make_edge_case_records, write_input_tables
from tests.helpers import (
    LARGE_TABLE_SETTINGS,
    assert_same_table,
    get_physical_plan,
    run_sql,
    session_settings,
    get_reference_sql,
    written_plans,
)

QUERIES = named_queries()
CONCURRENT_QUERIES = 6
SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow"

parametrize_queries = pytest.mark.parametrize("name", QUERIES)


@dataclass(frozen=True)
class QueryRun:
    """A query's result, its physical plan, and the result of its reference SQL, if any."""

    result: pa.Table
    plan: str
    expected: pa.Table | None

    def check(self) -> pa.Table:
        """Assert that the result matches the reference SQL, if any, and return it.

        Queries without reference SQL only have to run here; their quality is tested separately.
        """
        if self.expected is not None:
            assert_same_table(self.result, self.expected)
        return self.result


@pytest.fixture(scope="module")
def plans_written():
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def run_all(spark, request, plans_written):
    """Run the selected queries concurrently. Each query's failure is raised in its own test."""
    tests = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec for item in tests if hasattr(item, "callspec"))
    names = dict.fromkeys(case.params["name"] for case in cases)

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        sql = get_reference_sql(QUERIES[name])
        return QueryRun(
            result.toArrow(), get_physical_plan(result), sql and run_sql(sql, data_dir)
        )

    def run_selected(data_dir):
        with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
            return {
                name: pool.submit(run_query, name, data_dir)
                for name in names or QUERIES
            }

    return run_selected


@pytest.fixture(scope="module")
def sample_runs(run_all, data_root):
    return run_all(f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def awkward_runs(run_all, spark, tmp_path_factory):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        return run_all(
            write_input_tables(
                tmp_path_factory.mktemp("awkward"), make_edge_case_records()
            )
        )


@pytest.fixture(scope="module")
def empty_runs(run_all, tmp_path_factory):
    return run_all(write_input_tables(tmp_path_factory.mktemp("empty"), {}))


@parametrize_queries
def test_sample_tables(sample_runs, name):
    assert sample_runs[name].result().check().num_rows > 0


@parametrize_queries
def test_edge_case_tables_with_large_table_settings(awkward_runs, name):
    assert awkward_runs[name].result().check().num_rows > 0


@parametrize_queries
def test_empty_tables(empty_runs, name):
    empty_runs[name].result().check()


@parametrize_queries
def test_query_plans_have_no_cross_joins_or_python_udfs(
    sample_runs, awkward_runs, name
):
    for runs in (sample_runs, awkward_runs):
        assert not re.search(SLOW_OPERATOR_PATTERN, runs[name].result().plan)


def test_write_plans_have_no_cross_joins_or_python_udfs(
    sample_runs, awkward_runs, plans_written
):
    assert any("Join" in plan for plan in plans_written)
    assert not [
        plan for plan in plans_written if re.search(SLOW_OPERATOR_PATTERN, plan)
    ]
